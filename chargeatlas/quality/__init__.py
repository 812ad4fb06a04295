"""Data quality checks, quarantines, audits and repairs."""
