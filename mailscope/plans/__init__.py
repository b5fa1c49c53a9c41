"""End-to-end queries.  Each takes ``(spark, archive)`` and returns a DataFrame."""
