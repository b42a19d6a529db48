"""A star-schema warehouse for music listening logs, built on PySpark."""
