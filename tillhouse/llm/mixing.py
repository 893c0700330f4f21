"""Mixing sources to target weights by Pareto order sampling.

See Rosén, "On Sampling with Probability Proportional to Size" (1997). Every document first gets one guaranteed copy
for each whole multiple of its source's size in the target. For the remainder, documents are ranked by the ratio of
random odds to inclusion odds and selected in that order until the sample size is reached. Sample size is measured in
words, not documents, so each source is within half a document of its target.

Everything here runs as Spark SQL expressions. Only sizes and ranks are aggregated; each document's copy count is then
derived by joining to a plan with one row per source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.columns import (
    ROW_COLUMN,
    pack_rows,
    text_or_empty,
    deterministic_uniform,
    unpack_rows,
    word_count,
)
from tillhouse.llm.joins import salted_join
from tillhouse.llm.repeats import resolve_hash_collisions
from tillhouse.sources.scratch import materialize

# Use a broadcast join for up to this many sources, and a salted join above that.
_BROADCAST_SOURCES = 100_000

# Sizes are first aggregated into this many rank bins per source. Only the bin containing the cutoff is sorted.
_RANK_BINS = 2**12

SourceJoiner = Callable[[DataFrame, DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(float(default)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources in code point order, with the null source last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return array(*(lit(float(weight)) for weight in weights))[
        source_index % len(weights)
    ]


def length_priority(size: Column) -> Column:
    """Return a log-scaled sampling priority that mildly favours full texts over fragments."""
    return log2(size + 2)


def plan_copies(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    most_copies: int = 1,
    size: Column | None = None,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    A total of ``budget`` times the corpus size is allocated to sources by ``weight``, an expression over ``source``.
    Each target is capped at ``most_copies`` times the source size, and the excess is redistributed by weight. ``size``
    defaults to the word count. Within a source, a document's inclusion probability is proportional to ``priority``,
    capped at 1. ``priority`` defaults to ``length_priority``; pass a quality score, or a constant for uniform sampling.
    Results are deterministic for a given ``seed``.

    A null source is treated like any other source. Null text has size 0, and a null or negative weight, size or priority
    counts as 0. Every row gets its own random draw, including duplicates and rows with a null or shared id, so a sample
    may include some duplicates and exclude others. Empty input returns an empty result.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    # Wrap the source in a struct to make the join key null-safe.
    sampling_cols = {"origin": struct("source"), "doc_id": col("doc_id"), "size": size}
    packed = pack_rows(
        docs, **sampling_cols, **({} if priority is None else {"priority": priority})
    )
    priority = (
        length_priority(col("size"))
        if priority is None
        else col("priority").cast("double")
    )
    rows, doc_metadata = _with_random_draws(
        packed.withColumn("priority", greatest(priority, lit(0.0))), seed
    )

    targets = materialize(
        _compute_source_targets(doc_metadata, weight, budget, most_copies)
    )
    join_sources = (
        _broadcast_join_sources
        if targets.count() <= _BROADCAST_SOURCES
        else _salted_join_sources
    )
    plan = materialize(
        targets.join(
            _compute_rank_cutoffs(doc_metadata, targets, join_sources), "origin", "left"
        )
    )

    is_sampled = _pareto_rank() < coalesce("cutoff", lit(0.0))
    copies = col("certain_copies") + is_sampled.cast("long")
    output_cols = {name: col(name) for name in ("size", "source_size", "target")}
    return unpack_rows(join_sources(rows, plan), **output_cols, copies=copies)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    most_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, replicated according to its copy count from ``plan_copies``."""
    packed = pack_rows(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )
    planned = plan_copies(packed, weight, budget, most_copies, seed=seed)
    return unpack_rows(
        planned.select(
            explode(array_repeat(ROW_COLUMN, col("copies").cast("int"))).alias(
                ROW_COLUMN
            )
        )
    )


def _with_random_draws(packed: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a random ``draw`` column, and a materialized projection without the caller's columns.

    Draws are derived from the id and size. The rest of the row is used only to resolve collisions.
    """

    def materialize_metadata(rows: DataFrame) -> DataFrame:
        return materialize(rows.drop(ROW_COLUMN, "doc_id"))

    rows = packed.withColumn("ticket", xxhash64("doc_id", "size"))
    doc_metadata = materialize_metadata(rows)
    collisions = materialize(doc_metadata.groupBy("ticket").count().filter("count > 1"))
    if not collisions.isEmpty():
        rows = resolve_hash_collisions(rows, "ticket", collisions)
        doc_metadata = materialize_metadata(rows)
    draw = deterministic_uniform(seed, "ticket")
    return rows.withColumn("draw", draw), doc_metadata.withColumn("draw", draw)


def _broadcast_join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return rows.join(broadcast(sources), "origin")


def _salted_join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return salted_join(rows, sources, "origin", "draw")


def _compute_source_targets(
    doc_metadata: DataFrame, weight: Column, budget: float, most_copies: int
) -> DataFrame:
    """Compute each source's target by water-filling. The unpartitioned windows process only one row per source.

    Sources saturate in order of capacity per unit of weight. Each source yields a candidate fill level by assuming that
    all preceding sources are saturated, and the actual level is the maximum of these candidates.
    """
    # Sum as decimals for deterministic results, since floating-point sums depend on row order.
    weighted_size = F.sum((col("priority") * col("size")).cast("decimal(28, 8)")).cast(
        "double"
    )
    sources = (
        doc_metadata.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), weighted_size.alias("mass"))
        .withColumn("source", col("origin.source"))
        .withColumns(
            {
                "weight": greatest(weight, lit(0.0)),
                "room": most_copies * col("source_size"),
            }
        )
    )
    saturation_order = Window.orderBy(
        try_divide("room", "weight").asc_nulls_last(), "source"
    )
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    global_window = saturation_order.rowsBetween(first, last)
    preceding_window = saturation_order.rowsBetween(first, -1)

    def sum_preceding(col_name: str) -> Column:
        return coalesce(F.sum(col_name).over(preceding_window), lit(0))

    remaining_budget = budget * F.sum("source_size").over(
        global_window
    ) - sum_preceding("room")
    level = when(
        col("weight") > 0,
        try_divide(
            remaining_budget,
            F.sum("weight").over(global_window) - sum_preceding("weight"),
        ),
    )
    target = least(
        col("room"),
        col("weight") * coalesce(F.max("level").over(global_window), lit(0.0)),
    )
    return (
        sources.withColumn("level", level)
        .withColumn("target", target)
        .withColumn(
            "certain_copies", floor(col("target") / greatest("source_size", lit(1)))
        )
        .withColumn(
            "sample_size", col("target") - col("certain_copies") * col("source_size")
        )
        .withColumn(
            "chance_per_priority", coalesce(try_divide("sample_size", "mass"), lit(0.0))
        )
        .select(
            "origin",
            "source_size",
            "target",
            "certain_copies",
            "sample_size",
            "chance_per_priority",
        )
    )


def _pareto_rank() -> Column:
    """Return the ratio q of random odds to inclusion odds as q / (1 + q), which preserves order and lies in [0, 1].

    Documents with inclusion probability 1 have rank 0. Those with probability 0 sort last, with random ranks from 1 to 2.
    """
    draw = col("draw")
    inclusion_prob = least(col("priority") * col("chance_per_priority"), lit(1.0))
    numerator = draw * (1 - inclusion_prob)
    return when(
        inclusion_prob > 0, numerator / (numerator + (1 - draw) * inclusion_prob)
    ).otherwise(1 + draw)


def _compute_rank_cutoffs(
    doc_metadata: DataFrame, targets: DataFrame, join_sources: SourceJoiner
) -> DataFrame:
    """Compute ``cutoff``, the exclusive upper bound on sampled ranks, for each source that needs sampling."""

    def rank_documents(sources: DataFrame) -> DataFrame:
        with_rank = join_sources(doc_metadata, sources).withColumn(
            "rank", _pareto_rank()
        )
        return with_rank.withColumn("bin", floor(col("rank") * _RANK_BINS))

    def compute_cumulative_sizes(
        rows: DataFrame, order_col: str, *extra_cols: str
    ) -> DataFrame:
        group_sizes = rows.groupBy("origin", "sample_size", order_col, *extra_cols).agg(
            F.sum("size").alias("size")
        )
        running_total = F.sum("size").over(
            Window.partitionBy("origin").orderBy(order_col)
        )
        return group_sizes.withColumn("before", running_total - col("size"))

    bins = compute_cumulative_sizes(
        rank_documents(targets.filter("sample_size > 0")), "bin"
    )
    cutoff_bins = bins.filter("before < sample_size AND before + size >= sample_size")
    cutoff_bins = materialize(
        targets.join(
            cutoff_bins.selectExpr("origin", "bin AS last_bin", "before AS full"),
            "origin",
        )
    )

    cutoff_bin_ranks = compute_cumulative_sizes(
        rank_documents(cutoff_bins).filter("bin = last_bin"), "rank", "last_bin", "full"
    )
    is_excluded = col("full") + col("before") + col("size") / 2 > col("sample_size")
    cutoff = F.min(
        when(is_excluded, col("rank")).otherwise((col("last_bin") + 1) / _RANK_BINS)
    )
    return cutoff_bin_ranks.groupBy("origin").agg(cutoff.alias("cutoff"))
