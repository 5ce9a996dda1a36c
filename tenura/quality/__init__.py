"""Data quality checks and the jobs that report on or enforce them."""
