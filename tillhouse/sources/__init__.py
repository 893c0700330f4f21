"""Readers and writers for input tables, CSV files, the landing area and the warehouse."""
