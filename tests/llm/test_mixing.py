import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    COLUMNS,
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
from tests.support.plans import get_formatted_plan
from tillhouse.llm import mixing
from tillhouse.llm.mixing import (
    mix_sources,
    weights_by_name,
    plan_copies,
    round_robin_weights,
)
from tillhouse.llm.queries import pareto_mix


def reference_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in allocations
            if allocations[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | allocations
        capped_targets |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def assert_standard_mix(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in group)
        for source, group in rows_by_source.items()
    }
    for source, target in reference_source_targets(sizes).items():
        group, min_copies = rows_by_source[source], target // max(sizes[source], 1)
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(float(target)))
            for row in group
        )
        assert {row["copies"] for row in group} <= {min_copies, min(min_copies + 1, 2)}
        assert (
            abs(sum(row["copies"] * row["size"] for row in group) - target)
            <= max(row["size"] for row in group) / 2
        )


def skewed_corpus(spark):
    sources = ["big", "big", "big", "Zed", "éa", "", None]
    rows = [
        make_document(n, random_text(n, n * 7 % 90), source=sources[n % 7])
        for n in range(700)
    ]
    return make_documents_df(
        spark,
        [
            *rows,
            make_document(700, None, source="wordless"),
            make_document(701, "one", source="tiny"),
        ],
    )


def test_every_sample_source_meets_target_size(spark):
    mix_df = pareto_mix(spark, get_sample_dir("sf0.01"))
    assert not re.search("Python|Arrow|Pandas", get_formatted_plan(mix_df))
    rows = collect_rows(mix_df)
    assert_standard_mix(rows)
    expected_sizes = sorted(
        (row["doc_id"], len(row["text"].encode().split()))
        for row in read_sample_rows("documents")
    )
    assert sorted((row["doc_id"], row["size"]) for row in rows) == expected_sizes
    assert all(row["taken"] == row["copies"] * row["size"] for row in rows)


def test_mix_is_independent_of_partitioning_and_join_strategy(spark, monkeypatch):
    plan_df = plan_copies(skewed_corpus(spark), round_robin_weights((3, 1, 2)), 1.5, 2)
    assert_standard_mix(collect_rows(plan_df))
    monkeypatch.setattr(mixing, "_BROADCAST_SOURCES", 0)
    repartitioned_plan_df = plan_copies(
        skewed_corpus(spark).repartition(3), round_robin_weights((3, 1, 2)), 1.5, 2
    )
    assert values(repartitioned_plan_df, "doc_id", "copies") == values(
        plan_df, "doc_id", "copies"
    )


@pytest.mark.parametrize("texts", [1, 300])
@pytest.mark.parametrize("doc_id", [7, None])
def test_source_meets_target_when_most_rows_share_id_and_size(spark, doc_id, texts):
    rows = [
        (
            make_document(doc_id, random_text(n % texts, 10))
            if n % 4
            else make_document(n, random_text(n, 10))
        )
        for n in range(400)
    ]
    results = [
        mix_sources(
            make_documents_df(spark, rows).repartition(n_partitions),
            lit(1.0),
            budget=0.5,
        )
        for n_partitions in (1, 5)
    ]
    first_counts, second_counts = (
        Counter(values(mixed_df, *COLUMNS)) for mixed_df in results
    )
    assert first_counts.total() == 200
    assert first_counts == second_counts <= Counter(rows)


def test_sample_has_fixed_size_and_is_weighted_by_priority(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'web' AS source", "array(NULL, 1, 3)[id % 3] AS quality"
    )
    plan_df = plan_copies(
        docs, lit(1.0), budget=0.4, size=lit(1), priority=col("quality")
    )
    copies_by_quality = dict(values(plan_df.groupBy("quality").agg(F.sum("copies"))))
    assert sum(copies_by_quality.values()) == 3600
    assert copies_by_quality == pytest.approx({None: 0, 1: 900, 3: 2700}, rel=0.06)


def test_excludes_sources_without_positive_weight_and_caps_copies(spark):
    plan_df = plan_copies(
        skewed_corpus(spark),
        weights_by_name({"Zed": 1, None: 5, "big": -1}),
        3.0,
        most_copies=2,
    )
    assert set(values(plan_df.where("copies > 0"), "source", "copies")) == {
        ("Zed", 2),
        (None, 2),
    }


def test_mixing_preserves_edge_case_rows(spark):
    docs = with_clashing_columns(make_documents_df(spark, edge_case_documents()))
    mixed_df = mix_sources(docs, lit(1.0), budget=2.0, most_copies=2)
    assert mixed_df.columns == docs.columns
    assert Counter(values(mixed_df, *COLUMNS)) == Counter(edge_case_documents() * 2)
    plan_df = plan_copies(docs, lit(1.0), budget=0.5)
    assert Counter(values(plan_df, *COLUMNS)) == Counter(edge_case_documents())
    assert set(values(plan_df, "weight")) == {"the caller's"}


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            mix_sources(make_documents_df(spark, []), round_robin_weights((3, 1, 2)))
        )
        == []
    )
