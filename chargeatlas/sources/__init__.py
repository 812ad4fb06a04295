"""Read source tables and files, and write results."""
