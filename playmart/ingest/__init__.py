"""Load raw JSON into the staging tables and maintain the raw files."""
