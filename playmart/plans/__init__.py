"""Transformations from staging to the star schema, and the load job that populates its tables."""
