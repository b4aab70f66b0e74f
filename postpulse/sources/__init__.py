"""Table schemas, readers and the Parquet stores the jobs write."""
