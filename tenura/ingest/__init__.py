"""Account ingestion: loading dealer CSV files and deduplicating customers."""
