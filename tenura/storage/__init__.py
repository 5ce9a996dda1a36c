"""Output storage: scratch directories, crash-safe Parquet tables and the catalog."""
