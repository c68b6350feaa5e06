"""Predefined queries over a credit dataset.

Each query takes a Spark session and the dataset directory, and returns a DataFrame. Queries that
write tables also take ``output_dir``, which defaults to a new directory in the shared scratch
space. Each module has a ``*_sql`` counterpart with DuckDB reference queries, used to validate the
results independently.
"""
