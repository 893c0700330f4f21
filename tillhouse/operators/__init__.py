"""Generic table operators: deduplication, temporal joins, history tracking, merges and tests."""
