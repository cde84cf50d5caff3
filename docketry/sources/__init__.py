"""Data sources: the paginated feed, its recorded responses and Parquet extracts."""
