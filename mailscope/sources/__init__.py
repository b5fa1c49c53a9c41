"""Readers: archive tables in Parquet, XML load files, text files, hand-off files."""
