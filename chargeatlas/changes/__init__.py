"""Jobs that apply the change feeds in batches: merges, upserts and history."""
