"""Warehouse models and reports, defined as DataFrame transformations."""
