"""Helpers for inspecting a DataFrame's physical plan."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def get_formatted_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output. Capturing stdout would be unsafe while jobs run on other threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_plan_details(df: DataFrame, label: str) -> str:
    """Return all plan lines that start with ``label``, such as ``PushedFilters``."""
    return "\n".join(
        re.findall(rf"^{label}: .*$", get_formatted_plan(df), re.MULTILINE)
    )


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_formatted_plan(df), re.MULTILINE))
