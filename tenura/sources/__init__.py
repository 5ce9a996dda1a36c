"""Read source tables with declared schemas from Parquet, a catalog or a relational database."""
