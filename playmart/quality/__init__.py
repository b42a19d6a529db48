"""Data quality checks for source data, catalogue matching and warehouse tables."""
