"""Ready-to-run jobs and reports over a directory of input tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame. Reference times and thresholds are keyword arguments
with defaults in :mod:`tillhouse.queries.defaults`. Functions that write tables also take ``output_dir``; if it is
omitted, the tables are written to a new folder in the shared checkpoint directory and kept until the application ends.

Each ``*_sql`` module defines the expected results of its sibling module in DuckDB SQL, and the tests compare the two.
"""
