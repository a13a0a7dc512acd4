"""Data sources: directories of Parquet tables, relational databases and HTTP services."""
