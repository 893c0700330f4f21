"""Near-duplicate detection: LSH bands generate candidates, b-bit signatures filter them, and exact Jaccard verifies them.

Only connected components are needed, so candidate pairs are never materialized as rows. Documents are compared in tiles
of bounded size, each made of one or two blocks of a bucket. A tile skips pairs that are already connected and returns
at most one edge per document. There are three steps:

1. Collapse documents with identical shingle sets into one node. Ids only label the final components, so they need not
   be unique.
2. Compare documents that have the same minimum neighbour (the smallest node in any of their buckets). This takes linear
   work and connects nearly all of a near-duplicate group, regardless of its size.
3. Exhaustively search buckets that still span several components, skipping pairs within their largest component. Step 2
   is therefore only an optimization, and bucket size is never capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import to_matrix
from tillhouse.llm.columns import (
    ROW_COLUMN,
    document_key,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from tillhouse.llm.joins import prefilter_by_keys, salted_join, split_by_keys
from tillhouse.llm.minhash import MinHash
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import with_group_aggregate
from tillhouse.sources.scratch import materialize

_TILE_KEY_COLUMNS = ("bucket", "low_block", "high_block")

# Approximate limit on the text in a block, regardless of its document count. A tile holds one or two blocks.
_BLOCK_BYTES = 8 * 2**20


def find_near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), block_documents: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in a connected component of similar documents, and ``kept`` flags that document.
    ``block_documents`` limits how many documents a task compares at once.

    Null texts and texts without words match nothing, and long texts are not truncated. Matching depends only on text,
    so duplicate rows get the same result and different texts that share an id are evaluated separately. A row with a
    null id is matched normally; if every id in its group is null, it is kept with a null ``component_id``. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    doc_id, component_id = (
        col(name)["doc_id"].cast("long") for name in ("document", "first")
    )
    return _with_group_representative(docs, scheme, block_documents).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(doc_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), block_documents: int = 256
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``find_near_duplicates``.

    The row with the smallest id is kept. If that id is duplicated or null, a hash breaks the tie deterministically.
    """
    is_representative = col("document") == col("first")
    doc_counts = (
        _with_group_representative(docs, scheme, block_documents)
        .groupBy("document", is_representative.alias("kept"))
        .count()
    )
    duplicate_keys = materialize(doc_counts.filter("NOT kept OR count > 1"))

    candidates, unaffected = split_by_keys(
        pack_rows(docs, document=document_key()), duplicate_keys, "document"
    )
    deduplicated = (
        candidates.join(duplicate_keys.filter("kept"), "document", "left_semi")
        .groupBy("document")
        .agg(min_by(ROW_COLUMN, xxhash64(to_json(ROW_COLUMN))).alias(ROW_COLUMN))
    )
    unique_rows = unaffected.select(ROW_COLUMN).union(
        candidates.join(duplicate_keys, "document", "left_anti").select(ROW_COLUMN)
    )
    return unpack_rows(unique_rows.union(deduplicated.select(ROW_COLUMN)))


def _with_group_representative(
    docs: DataFrame, scheme: MinHash, block_documents: int
) -> DataFrame:
    """Return each row's key (``document``), its ``n_shingles``, and the key of its group's representative (``first``)."""
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    block_fraction = greatest(
        lit(1 / block_documents), least(octet_length("text") / _BLOCK_BYTES, lit(1.0))
    )
    sketched = texts.select(
        "document",
        block_fraction.alias("load"),
        scheme.sketch(col("text")).alias("sketch"),
    )
    sketches = materialize(sketched.select("document", "load", "sketch.*"))

    node_attributes = struct("document", "load", "signature", "buckets")
    # Materialize so that the generated node ids stay stable if a downstream task is retried.
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(min_by(node_attributes, _id_sort_key("document")).alias("first"))
        .select(monotonically_increasing_id().alias("node"), "fingerprint", "first.*")
    )

    def min_by_id(document: str) -> Column:
        return min_by(document, _id_sort_key(document))

    node_components = _with_component(
        nodes.select("node", "fingerprint", "document"),
        _find_component_roots(nodes, texts, scheme),
    )
    representatives = with_group_aggregate(
        node_components, "component", "node", "first", min_by_id("document"), min_by_id
    )
    joined = salted_join(
        sketches,
        representatives.select("fingerprint", "first"),
        "fingerprint",
        "document",
        "left",
    )
    return joined.select(
        "document", "n_shingles", coalesce("first", "document").alias("first")
    )


def _id_sort_key(document: str) -> Column:
    """Build a sort key that orders document keys by id (nulls last), then by text hash."""
    return struct(col(document)["doc_id"].isNull(), document)


def _find_component_roots(
    nodes: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return (node, root) for every non-root node, where the root is the smallest node in its component."""
    node_buckets = nodes.select("node", "load", explode("buckets").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("least_mate"), count("*").alias("size")
    )
    shared_buckets = materialize(bucket_stats.filter("size > 1").drop("size"))
    members = materialize(
        salted_join(
            prefilter_by_keys(node_buckets, shared_buckets, "bucket"),
            shared_buckets,
            "bucket",
            "node",
        )
    )

    min_neighbours = members.groupBy("node").agg(
        F.min("least_mate").alias("least_mate")
    )
    candidate_nodes = materialize(
        min_neighbours.join(
            prefilter_by_keys(nodes.drop("fingerprint"), members, "node"), "node"
        )
    )
    # Duplicate rows are removed map-side, in the tasks that read them.
    unique_texts = prefilter_by_keys(texts, candidate_nodes, "document").dropDuplicates(
        ["document"]
    )
    candidates = materialize(
        candidate_nodes.join(unique_texts, "document").drop("document")
    )

    roots = connected_components(
        _confirmed_links(_tiles_by_min_neighbour(candidates), scheme)
    )
    unresolved = _filter_rows_with_candidates(
        _tiles_for_unresolved_buckets(_with_component(members, roots), candidates),
        scheme,
    )
    extra_edges = _confirmed_links(
        unresolved.join(candidates.select("node", "text"), "node"), scheme
    )
    if extra_edges.isEmpty():
        return roots
    return connected_components(extra_edges.union(roots))


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        rows.join(roots, "node", "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def _random_block(num_blocks: Column, draw: int = 0) -> Column:
    return pmod(xxhash64("node", lit(draw)), num_blocks)


def _tiles_by_min_neighbour(candidates: DataFrame) -> DataFrame:
    """Build one tile per group that fits a block. In larger groups, assign each document to two blocks so they overlap."""
    groups = with_group_aggregate(
        candidates, "least_mate", "node", "group_load", F.sum("load"), F.sum
    )
    num_blocks = when(col("group_load") > 1, ceil(2 * col("group_load"))).otherwise(1)
    block = explode(
        array_distinct(
            array(_random_block(num_blocks), _random_block(num_blocks, draw=1))
        )
    )
    tile_columns = {
        "bucket": "least_mate",
        "low_block": "block",
        "high_block": "block",
        "component": "node",
    }
    # Treat the group as the only bucket its documents belong to.
    bucket_override = {"buckets": array("least_mate")}
    return groups.withColumn("block", block).withColumns(
        {name: col(source) for name, source in tile_columns.items()} | bucket_override
    )


def _tiles_for_unresolved_buckets(
    members: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Build tiles that cover each pair in a bucket once, except pairs within the bucket's largest component.

    Blocks of the other components are numbered first, and each of them is paired with every block.
    """
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    bucket_stats = component_loads.groupBy("bucket").agg(
        count("*").alias("components"),
        F.sum("load").alias("load"),
        F.max(struct("load", "component")).alias("top"),
    )
    is_large = col("load") > 1
    layout = bucket_stats.filter("components > 1").select(
        "bucket",
        when(is_large, col("top.component")).alias("settled"),
        when(is_large, ceil(col("load") - col("top.load")))
        .otherwise(1)
        .alias("open_blocks"),
        when(is_large, ceil("top.load")).otherwise(0).alias("settled_blocks"),
    )
    layout = materialize(layout)

    in_largest_component = col("component") == col("settled")
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    block = when(
        in_largest_component, open_blocks + _random_block(settled_blocks)
    ).otherwise(_random_block(open_blocks))
    num_partners = when(in_largest_component, open_blocks).otherwise(
        open_blocks + settled_blocks
    )
    return (
        salted_join(
            prefilter_by_keys(members, layout, "bucket"), layout, "bucket", "node"
        )
        .join(candidates.select("node", "signature", "buckets"), "node")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .select(
            *_TILE_KEY_COLUMNS, "block", "node", "component", "signature", "buckets"
        )
    )


def _filter_rows_with_candidates(tiles: DataFrame, scheme: MinHash) -> DataFrame:
    """Keep rows that have a candidate match in their tile. Only these need to be joined to their text."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tile), bool)
        for row, candidates in _iter_candidates(
            tile, tile["component"].to_numpy(), scheme
        ):
            has_candidate[row] = has_candidate[candidates] = True
        return tile.filter(has_candidate)

    return tiles.groupBy(*_TILE_KEY_COLUMNS).applyInArrow(filter_tile, tiles.schema)


def _confirmed_links(tiles: DataFrame, scheme: MinHash) -> DataFrame:
    """Return edges (node, peer) between the components that each tile verifies as connected."""

    def find_edges(tile: pa.Table) -> pa.Table:
        original = tile["component"].to_numpy()
        merged = _merge_similar(tile, original.copy(), scheme)
        edges = np.unique(
            np.column_stack((original, merged))[original != merged], axis=0
        )
        return pa.table({"node": edges[:, 0], "peer": edges[:, 1]})

    projected = tiles.select(
        *_TILE_KEY_COLUMNS,
        "block",
        "component",
        "signature",
        "buckets",
        col("text").cast("binary"),
    )
    return materialize(
        projected.groupBy(*_TILE_KEY_COLUMNS).applyInArrow(
            find_edges, "node long, peer long"
        )
    )


def _iter_candidates(
    tile: pa.Table, components: np.ndarray, scheme: MinHash
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the later rows that have a similar signature and are currently in another component.

    A pair that shares several buckets is a candidate only in the first of them.
    """
    signatures = to_matrix(tile["signature"])
    buckets = to_matrix(tile["buckets"])
    blocks = tile["block"].to_numpy()
    bucket, low_block, high_block = (
        tile[name][0].as_py() for name in _TILE_KEY_COLUMNS
    )
    earlier_buckets = buckets[:, : np.argmax((buckets == bucket).any(axis=0))]
    min_estimate = scheme.least_estimate
    for row in range(len(tile) - 1):
        is_eligible = (components != components[row]) & (
            (blocks != blocks[row]) | (low_block == high_block)
        )
        candidates = row + np.flatnonzero(is_eligible[row:])
        candidates = candidates[
            (earlier_buckets[candidates] != earlier_buckets[row]).all(axis=1)
        ]
        candidates = candidates[
            scheme.estimate(signatures[row], signatures[candidates]) >= min_estimate
        ]
        if len(candidates):
            yield row, candidates


def _merge_similar(
    tile: pa.Table, components: np.ndarray, scheme: MinHash
) -> np.ndarray:
    """Verify candidates by exact Jaccard similarity, and merge matching components in place under the smaller id."""
    shingle_ids: dict[tuple[bytes, ...], int] = {}
    numerator, denominator = scheme.exact_threshold.as_integer_ratio()

    @cache
    def encode_shingles(row: int) -> np.ndarray:
        shingles = set(scheme.shingles(tile["text"][row].as_py()))
        return np.array(
            [shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles],
            np.int32,
        )

    for row, candidates in _iter_candidates(tile, components, scheme):
        row_set, *candidate_sets = map(encode_shingles, [row, *candidates.tolist()])
        in_row_set = np.zeros(len(shingle_ids), bool)
        in_row_set[row_set] = True
        for candidate, candidate_set in zip(candidates, candidate_sets, strict=True):
            if components[candidate] != components[row]:
                overlap = np.count_nonzero(in_row_set[candidate_set])
                if overlap and denominator * overlap >= numerator * (
                    len(row_set) + len(candidate_set) - overlap
                ):
                    min_id, max_id = sorted((components[row], components[candidate]))
                    components[components == max_id] = min_id
    return components
