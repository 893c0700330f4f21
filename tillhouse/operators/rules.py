"""Row-level data quality rules. Rules are evaluated as a projection, which never shuffles or drops rows."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, concat_ws, explode, split, when


@dataclass(frozen=True)
class Rule:
    """A rule that fails a row with ``reason`` when ``fails`` is true. Null means unknown and is not a failure."""

    reason: str
    flag: str
    fails: Column


def fails_any(rules: Sequence[Rule]) -> Column:
    """Return whether a row fails at least one rule. The result is never null."""
    return reduce(operator.or_, (rule.fails for rule in rules)).eqNullSafe(True)


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a nullable boolean flag per rule, and ``dq_reason``: the failure reasons joined with ``|``, or null."""
    reasons = concat_ws("|", *(when(rule.fails, rule.reason) for rule in rules))
    return df.withColumns(
        {
            **{r.flag: r.fails for r in rules},
            "dq_reason": when(fails_any(rules), reasons),
        }
    )


def explode_reasons(dq_reason: Column) -> Column:
    """Explode ``dq_reason`` into one row per failed rule."""
    return explode(array_remove(split(dq_reason, r"\|"), ""))
