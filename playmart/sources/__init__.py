"""Input sources: JSON files under a path prefix, and Parquet history and archive tables."""
