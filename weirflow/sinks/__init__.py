"""Data sinks: Parquet, catalog and SQL tables, keyed tables, CSV folders and the console."""
