"""Tillhouse: a daily batch data warehouse for retail transactions, built and monitored with PySpark."""
