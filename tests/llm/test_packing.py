import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    collect_by_id,
    make_document,
    make_documents_df,
    edge_case_documents,
    random_text,
    collect_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.comparison import values
from tests.support.environment import get_sample_dir
from tillhouse.llm.packing import (
    PackingRules,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from tillhouse.llm.queries import best_fit_packing


def is_valid_bin(chunks, constraints):
    sources = {chunk[1] for chunk in chunks}
    clusters = [chunk[2] for chunk in chunks if chunk[2] is not None]
    return (
        sum(chunk[0] for chunk in chunks) <= constraints.capacity
        and len(clusters) == len(set(clusters))
        and len(sources) <= constraints.most_sources
        and not any(sources >= set(pair) for pair in constraints.apart)
    )


def reference_best_fit(chunks, constraints):
    bins = []
    for chunk in chunks:
        bin_loads = {
            i: sum(item[0] for item in items)
            for i, items in enumerate(bins)
            if is_valid_bin([*items, chunk], constraints)
        }
        bin_id = max(bin_loads, key=bin_loads.get, default=len(bins))
        if not bin_loads:
            bins.append([])
        bins[bin_id].append(chunk)
        yield bin_id, bin_loads.get(bin_id, 0)


def validate_bins(rows, constraints):
    bins = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        bins[row["bin_id"]].append(row)
    for bin_rows in bins.values():
        assert is_valid_bin(
            [(row["length"], row["source"], row["cluster"]) for row in bin_rows],
            constraints,
        )
        assert [row["offset"] for row in bin_rows] == [
            0,
            *accumulate(row["length"] for row in bin_rows[:-1]),
        ]
    return bins


@pytest.mark.parametrize("seed", range(20))
def test_best_fit_matches_reference_implementation(seed):
    rng = random.Random(seed)
    constraints = PackingRules(20, most_sources=2, apart=[("a", None)])
    candidates = [
        (rng.randint(1, 20), rng.choice([*"abc", None]), rng.choice([*range(8), None]))
        for _ in range(25)
    ]
    chunks = sorted(
        rng.choices(candidates, k=120), key=lambda chunk: (-chunk[0], str(chunk))
    )
    assert list(pack_best_fit(*zip(*chunks, strict=True), constraints)) == list(
        reference_best_fit(chunks, constraints)
    )


def test_packs_all_sample_tokens_with_high_utilization(spark):
    rows = collect_rows(best_fit_packing(spark, get_sample_dir("sf0.01")))
    tokens_by_doc = Counter()
    for row in rows:
        tokens_by_doc[row["doc_id"]] += row["length"]
    assert tokens_by_doc == {
        row["doc_id"]: len(row["text"].encode().split()) + 1
        for row in read_sample_rows("documents")
    }
    assert tokens_by_doc.total() >= 0.95 * 2048 * len(
        validate_bins(rows, PackingRules())
    )


def test_packing_round_trips_documents_and_is_deterministic(spark):
    texts = [
        random_text(0, 9) if n % 3 == 0 else random_text(n, n % 80) for n in range(300)
    ]
    docs = make_documents_df(
        spark,
        [make_document(n, text, source=f"s{n % 7}") for n, text in enumerate(texts)],
    )
    constraints = PackingRules(32, most_sources=2, apart=[("s0", "s1")])
    chunks_df = pack_documents(docs, constraints, pool_pieces=100)
    validate_bins(collect_rows(chunks_df), constraints)
    assert values(chunks_df) == values(
        pack_documents(docs.repartition(3), constraints, pool_pieces=100)
    )

    sequences = collect_by_id(assemble_sequences(docs, chunks_df, "END"), "bin_id")
    restored = defaultdict(list)
    for chunk in sorted(collect_rows(chunks_df), key=lambda chunk: chunk["start"]):
        restored[chunk["doc_id"]] += sequences[chunk["bin_id"]]["tokens"][
            chunk["offset"] :
        ][: chunk["length"]]
    assert restored == {
        doc_id: [*text.split(), "END"] for doc_id, text in enumerate(texts)
    }


def test_packs_all_edge_case_rows_with_duplicates_in_separate_bins(spark):
    rows = collect_rows(
        pack_documents(
            with_clashing_columns(make_documents_df(spark, edge_case_documents()))
        )
    )
    validate_bins(rows, PackingRules())
    expected_token_count = sum(
        len((text or "").encode().split()) + 1 for _, text, *_ in edge_case_documents()
    )
    assert sum(row["length"] for row in rows) == expected_token_count
    assert sorted(row["copy"] for row in rows if row["doc_id"] == 7) == [0, 1]


def test_sequences_preserve_tokens_when_ids_are_null_or_duplicated(spark):
    rows = [
        *edge_case_documents(),
        make_document(None, random_text(20, 30)),
        make_document(5, random_text(21, 30)),
        *[make_document(8, "a b")] * 50,
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    sequences = collect_rows(assemble_sequences(docs, pack_documents(docs), "END"))
    expected = Counter(
        token
        for _, text, *_ in rows
        for token in [*(text or "").encode().split(), b"END"]
    )
    assert (
        Counter(
            token.encode() for sequence in sequences for token in sequence["tokens"]
        )
        == expected
    )


def test_bin_utilization_stays_high_when_source_count_exceeds_pool_size(spark):
    source_expr = "if(id % 3 = 0, 'huge', concat('site', id % 1000)) AS source"
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "string(id) AS text", source_expr, "20 + id % 157 AS tokens"
    )
    rows = collect_rows(pack_documents(docs, length=col("tokens"), pool_pieces=900))
    assert len(rows) == 60_000
    assert (
        sum(row["length"] for row in rows)
        / (2048 * len(validate_bins(rows, PackingRules())))
        >= 0.95
    )


def test_uses_custom_length_and_cluster_columns(spark):
    chunks_df = pack_documents(
        make_documents_df(spark, edge_case_documents()[:3] * 2),
        length=col("n_chars"),
        cluster=col("lang"),
    )
    assert values(chunks_df, "doc_id", "length", "offset") == [(3, 6, 0), (3, 6, 0)]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(pack_documents(make_documents_df(spark, []))) == []
