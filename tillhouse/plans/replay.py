"""What a merge after every load would have taken and lost, worked out from raw in one pass.

The runs need not be executed one by one. The newest update is always taken, so each run's watermark is known from raw
alone, and it never falls. An arriving row is therefore taken by one unbroken series of runs: from its own, if it is
inside that run's lookback, until the lookback moves past it. Counting where such series start and stop gives every run.

No window here is large: those without a partition hold one row per load, and a transaction's holds at most as many.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    stack,
    to_date,
    when,
)

from tillhouse.functions.keys import key_suffix
from tillhouse.operators.merge import LOOKBACK
from tillhouse.plans.lateness import parse_arrivals, compute_load_watermarks
from tillhouse.plans.transactions import KEY
from tillhouse.sources.scratch import materialize

# A run number after every real one.
_NEVER_EXPIRES = 2**31 - 1


def replay_merges(
    raw: DataFrame, lookback: timedelta = LOOKBACK, cap_watermark: bool = False
) -> DataFrame:
    """Per load: what an incremental merge run after it takes, inserts, holds and is missing.

    With ``cap_watermark``, a run looks back from its own time if the watermark is later.
    """
    runs = materialize(_build_runs(raw, lookback, cap_watermark))
    newest_per_load = (
        parse_arrivals(raw)
        .groupBy(KEY, "ingestion_ts")
        .agg(F.max("updated_at").alias("updated_at"))
    )
    series = _with_expiry(newest_per_load.join(runs, "ingestion_ts"), runs)
    so_far = Window.orderBy("run").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        runs.join(_changes_per_run(series), "run", "left")
        .fillna(0)
        .select(
            col("ingestion_ts").alias("run_at"),
            "watermark",
            F.sum("more_taken").over(so_far).alias("taken"),
            "inserted",
            F.sum("inserted").over(so_far).alias("target_rows"),
            F.sum(col("arrived") - col("inserted")).over(so_far).alias("missing"),
        )
    )


def _build_runs(raw: DataFrame, lookback: timedelta, cap_watermark: bool) -> DataFrame:
    """Per load: its ``run`` number, its watermark, and the ``start`` of its lookback.

    A run without a watermark takes everything. It gets a nominal start just before the first real one.
    """
    origin = least("watermark", "ingestion_ts") if cap_watermark else col("watermark")
    start = when(col("watermark").isNotNull(), origin - lookback)
    nominal = F.min(start).over(Window.partitionBy()) - timedelta(seconds=1)
    number = row_number().over(Window.orderBy("ingestion_ts"))
    return compute_load_watermarks(raw).withColumns(
        {"run": number, "start": coalesce(start, nominal)}
    )


def _with_expiry(arrived: DataFrame, runs: DataFrame) -> DataFrame:
    """Per arrival its ``run`` and ``expiry``, the first run that no longer takes it. Null if no run takes it.

    Each run gives up the update times between the previous start and its own. These spans are disjoint and are joined
    through their days, so a row meets only the few spans that touch its day.
    """
    previous = lag("start").over(Window.orderBy("run"))
    spans = (
        runs.select(
            col("run").alias("given_up_by"),
            previous.alias("span_from"),
            col("start").alias("span_to"),
        )
        .filter(col("span_from") < col("span_to"))
        .withColumn(
            "span_day", explode(sequence(to_date("span_from"), to_date("span_to")))
        )
    )
    is_taken = col("watermark").isNull() | (col("updated_at") >= col("start"))
    at = greatest("updated_at", "start")
    inside = (
        (to_date(at) == col("span_day"))
        & (at >= col("span_from"))
        & (at < col("span_to"))
    )
    expiry = when(is_taken, coalesce("given_up_by", lit(_NEVER_EXPIRES)))
    return arrived.join(spans, inside, "left").select(
        KEY, "run", expiry.alias("expiry")
    )


def _changes_per_run(series: DataFrame) -> DataFrame:
    """Per run: the transactions that first arrived in it, those it first took, and how many more it took than the last.

    Series of one transaction overlap, so each counts only from where the earlier ones stop.
    """
    earlier = (
        Window.partitionBy(key_suffix(KEY), KEY)
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    described = series.select(
        "run",
        "expiry",
        F.max("expiry").over(earlier).alias("covered_until"),
        F.max("run").over(earlier).isNull().alias("is_new"),
    )
    alike = described.groupBy(*described.columns).count()

    rows = col("count")
    nothing = lit(None).cast("long")
    counts_from = greatest("run", "covered_until")
    counted = when(col("expiry") > counts_from, rows)
    first_taken = when(col("expiry").isNotNull() & col("covered_until").isNull(), rows)
    changes = stack(
        lit(3),
        *(col("run"), when(col("is_new"), rows), first_taken, nothing),
        *(counts_from, nothing, nothing, counted),
        *(col("expiry"), nothing, nothing, -counted),
    )
    names = ("arrived", "inserted", "more_taken")
    return (
        alike.select(changes.alias("run", *names))
        .groupBy("run")
        .agg(*(F.sum(name).alias(name) for name in names))
    )
