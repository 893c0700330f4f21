"""Pack documents into training sequences using best-fit decreasing with conflict constraints.

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Only documents longer than a sequence are
split. Bins are sorted by remaining capacity, and each tracks its sources and duplicate clusters in two bitmasks. The
search for each piece starts at the tightest bin that fits it and stops at the first compatible one.

Each source is hashed into small chunks, chunks are assigned to pools of bounded size, and each task packs whole pools.
This spreads a very large source or cluster across all pools, while the pieces of a small source stay colocated and can
fill a bin that allows few sources. No text is shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Collection, Hashable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.columns import (
    END_TOKEN,
    document_key,
    let,
    text_or_empty,
    word_count,
    words,
)
from tillhouse.llm.joins import salted_join
from tillhouse.llm.repeats import replicate_rows
from tillhouse.operators.skew import with_group_aggregate
from tillhouse.sources.scratch import materialize

_PIECE_COLUMNS = ("doc_id", "text_hash", "copy", "source", "cluster", "start", "length")

# Fewer, larger chunks fill bins better but increase skew in pool sizes.
_CHUNKS_PER_POOL = 32

# Each pool uses whichever sort order needs fewer bins. Longest-first works well for long pieces. With short pieces,
# bins reach their source limit long before they are full, which sorting by source avoids.
_SORT_ORDERS = (
    [("length", "descending"), ("source", "ascending")],
    [("source", "ascending"), ("length", "descending")],
)


@dataclass(frozen=True)
class PackingRules:
    """Per-sequence limits: at most ``capacity`` tokens and ``most_sources`` sources, and no source pair in ``apart``.

    Two pieces from the same duplicate cluster never share a sequence, since the model could copy one from the other.
    """

    capacity: int = 2048
    most_sources: int = 4
    apart: Collection[tuple[str | None, str | None]] = ()

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.most_sources < 1:
            raise ValueError("a sequence must hold at least one token of one source")


def pack_documents(
    docs: DataFrame,
    rules: PackingRules = PackingRules(),
    length: Column | None = None,
    cluster: Column | None = None,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Return one row per piece: ``length`` tokens of a document from ``start``, placed at ``offset`` in bin ``bin_id``.

    The other output columns are ``doc_id``, ``text_hash``, ``source``, the hashed ``cluster``, and ``copy``, a
    zero-based index over duplicate rows. ``length`` defaults to the word count plus one end token; pass a tokenizer's
    count to use that instead. ``cluster`` defaults to the text and can be a near-duplicate component id. Bin ids are
    unique but not consecutive.

    Every token is placed exactly once. A long document is split into full bins and one shorter remainder. A null or
    empty text counts as just the end token, while a null or non-positive ``length`` produces no pieces. A null source
    is treated as a regular source, and a null cluster never conflicts. Results are deterministic: ties between bins go
    to the oldest, and pieces of equal length are ordered by the remaining columns. Other input columns are ignored.
    Empty input returns an empty DataFrame.
    """
    length = word_count(text_or_empty()) + 1 if length is None else length.cast("long")
    cluster = col("text") if cluster is None else cluster
    cluster_hash = when(cluster.isNotNull(), xxhash64(cluster))
    doc_metadata = docs.select(
        document_key().alias("document"),
        "source",
        cluster_hash.alias("cluster"),
        length.alias("tokens"),
    ).select("document.*", "source", "cluster", "tokens")
    doc_counts = materialize(
        doc_metadata.groupBy(*doc_metadata.columns).count()
    ).filter("tokens > 0")
    pieces = (
        replicate_rows(doc_counts)
        .withColumn(
            "start", explode(sequence(lit(0), col("tokens") - 1, lit(rules.capacity)))
        )
        .withColumn("length", least(col("tokens") - col("start"), lit(rules.capacity)))
        .select(*_PIECE_COLUMNS)
    )
    num_pools = max(math.ceil(pieces.count() / pool_pieces), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool_id = pool["pool"][0].as_py()
        pool, placements = min(
            (_pack_in_order(pool, order, rules) for order in _SORT_ORDERS),
            key=lambda result: max(result[1])[0],
        )
        bin_ids = pa.array(
            [bin_index * num_pools + pool_id for bin_index, _ in placements], pa.int64()
        )
        offsets = pa.array([offset for _, offset in placements], pa.int64())
        return pa.table(
            [*pool.select(_PIECE_COLUMNS).columns, bin_ids, offsets],
            [*_PIECE_COLUMNS, "bin_id", "offset"],
        )

    schema = pieces.schema.toNullable().add("bin_id", "long").add("offset", "long")
    pooled = _assign_pools(
        pieces, num_pools, lot_pieces=max(pool_pieces / _CHUNKS_PER_POOL, 1)
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, schema)


def pack_sequences(
    docs: DataFrame, tokens: Column, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Pack ``docs`` by their ``tokens``, such as ``token_ids``, and return the output of ``assemble_sequences``.

    Each text is tokenized once. Rows with null or empty tokens are dropped. Empty input returns an empty DataFrame.
    """
    # Downstream steps only compare texts for equality, so replace each with its digest.
    tokenized = materialize(
        docs.select(
            "doc_id", "source", sha2("text", 256).alias("text"), tokens.alias("tokens")
        )
    )
    pieces = pack_documents(tokenized, rules, length=array_size("tokens"))
    return assemble_sequences(tokenized, pieces, tokens=col("tokens"))


def assemble_sequences(
    docs: DataFrame,
    pieces: DataFrame,
    end_token: str = END_TOKEN,
    tokens: Column | None = None,
) -> DataFrame:
    """Return each ``bin_id`` with its ``tokens`` and the start ``offsets`` of its pieces, for attention masks.

    ``tokens`` must match the lengths used to pack ``docs`` into ``pieces``, and defaults to the words and ``end_token``.
    The join key is the id and text hash, so ids may be null or non-unique. Salting spreads duplicate rows across tasks.
    """
    placement = struct("bin_id", "offset", "start", "length")
    pieces_by_copy = pieces.groupBy(
        struct("doc_id", "text_hash").alias("document"), "source", "copy"
    )
    placements = materialize(pieces_by_copy.agg(collect_list(placement).alias("at")))
    # Raw text is smaller than its word array, so split it only after the shuffle.
    content = text_or_empty() if tokens is None else tokens
    content_tokens = (
        array_append(words(col("content")), end_token)
        if tokens is None
        else col("content")
    )
    texts = docs.select(
        document_key().alias("document"), content.alias("content")
    ).dropDuplicates(["document"])

    def slice_pieces(doc_tokens: Column) -> Column:
        return transform(
            "at",
            lambda piece: piece.withField(
                "tokens",
                F.slice(
                    doc_tokens, piece.start.cast("int") + 1, piece.length.cast("int")
                ),
            ),
        )

    joined = salted_join(placements, texts, "document", struct("source", "copy"))
    piece_tokens = joined.select(inline(let(content_tokens, slice_pieces)))
    sorted_pieces = sort_array(collect_list(struct("offset", "tokens")))
    return piece_tokens.groupBy("bin_id").agg(
        flatten(sorted_pieces.tokens).alias("tokens"),
        sorted_pieces.offset.alias("offsets"),
    )


def pack_best_fit(
    lengths: Sequence[int],
    sources: Sequence[str | None],
    clusters: Sequence[Hashable],
    rules: PackingRules,
) -> Iterator[tuple[int, int]]:
    """Assign each piece in order to the tightest compatible bin, or a new one, and yield its (bin index, offset)."""
    source_bits = _build_bitmasks(sources)
    cluster_bits = _build_bitmasks(clusters) | {None: 0}
    conflict_masks = dict.fromkeys(source_bits, 0)
    for source_a, source_b in rules.apart:
        if source_a in source_bits and source_b in source_bits:
            conflict_masks[source_a] |= source_bits[source_b]
            conflict_masks[source_b] |= source_bits[source_a]

    open_bins: list[tuple[int, int]] = []
    bin_sources: list[int] = []
    bin_clusters: list[int] = []

    def is_compatible(bin_index: int, source: str | None, cluster: Hashable) -> bool:
        if (
            bin_clusters[bin_index] & cluster_bits[cluster]
            or bin_sources[bin_index] & conflict_masks[source]
        ):
            return False
        return (
            bin_sources[bin_index] | source_bits[source]
        ).bit_count() <= rules.most_sources

    previous_piece, previous_bin = None, None
    for piece in zip(lengths, sources, clusters, strict=True):
        length, source, cluster = piece
        # A bin that rejected a piece also rejects its duplicates, so resume the previous search instead of rescanning.
        position = bisect_left(
            open_bins,
            (
                previous_bin
                if piece == previous_piece and cluster is not None
                else (length, 0)
            ),
        )
        while position < len(open_bins) and not is_compatible(
            open_bins[position][1], source, cluster
        ):
            position += 1
        if position == len(open_bins):
            open_bins.append((rules.capacity, len(bin_sources)))
            bin_sources.append(0)
            bin_clusters.append(0)
        previous_piece = piece
        previous_bin = open_bins.pop(position)
        remaining_capacity, bin_index = previous_bin
        bin_sources[bin_index] |= source_bits[source]
        bin_clusters[bin_index] |= cluster_bits[cluster]
        if remaining_capacity > length:
            insort(open_bins, (remaining_capacity - length, bin_index))
        yield bin_index, rules.capacity - remaining_capacity


def _pack_in_order(
    pool: pa.Table, order: list[tuple[str, str]], rules: PackingRules
) -> tuple[pa.Table, list[tuple[int, int]]]:
    """Sort and pack the pool, returning the sorted table and each piece's (bin index, offset)."""
    tiebreakers = [
        (name, "ascending")
        for name in ("cluster", "doc_id", "text_hash", "copy", "start")
    ]
    pool = pool.sort_by(order + tiebreakers)
    return pool, list(
        pack_best_fit(
            *(pool[name].to_pylist() for name in ("length", "source", "cluster")), rules
        )
    )


def _assign_pools(pieces: DataFrame, num_pools: int, lot_pieces: float) -> DataFrame:
    """Assign each piece a ``pool``, in same-source chunks of about ``lot_pieces``. A smaller source forms one chunk."""
    # Wrap the source in a struct so that null is treated as a regular group key.
    hashed = pieces.withColumns(
        {"origin": struct("source"), "draw": xxhash64(*_PIECE_COLUMNS)}
    )
    with_counts = with_group_aggregate(
        hashed, "origin", "draw", "source_pieces", count("*"), F.sum
    )
    chunk_id = pmod("draw", ceil(col("source_pieces") / lot_pieces))
    return with_counts.select(
        *_PIECE_COLUMNS,
        pmod(xxhash64("source", chunk_id), lit(num_pools)).alias("pool"),
    )


def _build_bitmasks(values: Sequence[Hashable]) -> dict[Hashable, int]:
    """Map each distinct value to its own bit, so the bitmasks have no collisions."""
    return {value: 1 << index for index, value in enumerate(dict.fromkeys(values))}
