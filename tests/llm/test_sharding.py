import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    COLUMNS,
    make_document,
    make_documents_df,
    documents_from_texts,
    edge_case_documents,
    random_text,
    collect_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.comparison import values
from tests.support.environment import get_sample_dir
from tests.support.plans import count_shuffles
from tillhouse.llm.queries import splitter_shards
from tillhouse.llm.ranges import compute_key_ranges
from tillhouse.llm.sharding import assign_shards, write_shards


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["shard"], row["slot"])):
        shards[row["shard"]].append(row)
    assert all(
        [row["slot"] for row in shard] == list(range(len(shard)))
        for shard in shards.values()
    )
    return shards


def test_all_sample_documents_are_stored_in_eight_balanced_shards(spark):
    rows = collect_rows(splitter_shards(spark, get_sample_dir("sf0.01")))
    encoded_texts = {
        row["doc_id"]: row["text"].encode() for row in read_sample_rows("documents")
    }
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    )
    sizes = {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in group_by_shard(rows).items()
    }
    assert sizes == pytest.approx(
        dict.fromkeys(range(8), sum(sizes.values()) / 8), rel=0.1
    )


def test_splits_skewed_key_and_preserves_key_order(spark):
    docs_df = documents_from_texts(
        spark,
        [random_text(0, 20) if n % 2 else random_text(n, 20) for n in range(3000)],
    )
    sharded_df = assign_shards(docs_df, 5, key=col("text"))
    assert count_shuffles(sharded_df) == 1
    shards = group_by_shard(collect_rows(sharded_df))
    texts = [row["text"] for shard in shards.values() for row in shard]
    assert texts == sorted(texts)
    sizes = [sum(len(row["text"]) + 1 for row in shard) for shard in shards.values()]
    assert sizes == pytest.approx([sum(sizes) / 5] * 5, rel=1 / 32)


@pytest.mark.parametrize("doc_id", [7, None])
def test_shards_stay_balanced_with_heavily_duplicated_row(spark, doc_id):
    input_rows = [
        (
            make_document(n, random_text(n, 20))
            if n % 3
            else make_document(doc_id, random_text(0, 20))
        )
        for n in range(3000)
    ]
    results = [
        collect_rows(
            assign_shards(
                make_documents_df(spark, input_rows).repartition(partitions), 8
            )
        )
        for partitions in (1, 5)
    ]
    assert Counter(
        tuple(row[name] for name in COLUMNS) for row in results[0]
    ) == Counter(input_rows)
    sizes = [
        sum(len(row["text"]) + 1 for row in shard)
        for shard in group_by_shard(results[0]).values()
    ]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=1 / 32)
    assert group_by_shard(results[0]) == group_by_shard(results[1])


def test_key_ranges_are_balanced_by_size_not_row_count(spark):
    keyed_df = spark.range(6000).selectExpr(
        "if(id < 2000, NULL, id) AS key", "id AS tie", "if(id < 5000, 1, 20) AS size"
    )
    ranges = compute_key_ranges(keyed_df, 50)
    assert (sum(ranges.rows), sum(ranges.sizes)) == (6000, 25_000)
    assert max(ranges.sizes) <= 2 * 25_000 / 50


def test_shard_assignments_are_independent_of_input_partitioning(spark):
    docs_df = documents_from_texts(spark, [random_text(n, n % 50) for n in range(300)])
    assignments = [
        values(
            assign_shards(docs_df.repartition(partitions), 3), "doc_id", "shard", "slot"
        )
        for partitions in (1, 7)
    ]
    assert assignments[0] == assignments[1]


def test_edge_case_rows_round_trip_in_slot_order(spark, tmp_path):
    docs_df = with_clashing_columns(make_documents_df(spark, edge_case_documents()))
    rows = collect_rows(write_shards(docs_df, str(tmp_path / "shards"), 2))
    assert Counter(tuple(row[name] for name in COLUMNS) for row in rows) == Counter(
        edge_case_documents()
    )
    assert {row[name] for row in rows for name in ("key", "size", "range", "a.b")} == {
        "the caller's"
    }
    for shard, shard_rows in group_by_shard(rows).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(shard_rows)))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(
            write_shards(make_documents_df(spark, []), str(tmp_path / "shards"), 8)
        )
        == []
    )
