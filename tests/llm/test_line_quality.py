import random
import re

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    documents_from_texts,
    edge_case_documents,
    random_text,
    collect_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.comparison import assert_matches_sql, values
from tests.support.environment import get_sample_dir
from tests.support.plans import get_formatted_plan
from tillhouse.llm.line_quality import clean_lines
from tillhouse.llm.queries import line_quality
from tillhouse.llm.queries_sql import TEXT_MEASURES

VALID_LINE = f"{random_text(1, 60)}."

# Synthetic low-quality lines, keyed by the rule each one fails.
LOW_QUALITY_LINES = {
    "navigation": "Home | News | About us | Contact.",
    "boilerplate": "Copyright 2020 Some Shop. All rights reserved.",
    "unpunctuated": "cheap shoes best shoes buy shoes",
    "overpunctuated": "WIN!! BIG$$$ NOW!! today.",
    "stutter": "go go go go go now.",
}


def test_text_metrics_match_reference_sql(spark, tmp_path):
    parts = ["a", "b", "A", "é😀", "#|", " ", " ", " ", "\n", "\r\n", "\t", "\u00a0"]
    texts = ["".join(random.Random(seed).choices(parts, k=seed)) for seed in range(150)]
    texts += [random_text(seed, 10 + seed, vocabulary=2) for seed in range(60)]
    texts += [text for _, text, *_ in edge_case_documents()] + [
        row["text"] for row in read_sample_rows("documents")
    ]
    documents_from_texts(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = line_quality(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_formatted_plan(result_df))
    assert_matches_sql(
        result_df.drop("kept", "n_removed_lines", "lost_share"),
        str(tmp_path),
        TEXT_MEASURES,
    )


def test_length_and_repetition_threshold_boundaries(spark):
    def make_repetitive_text(n_filler_words):
        return (
            f"{random_text(1, 9)} {random_text(2, n_filler_words)}. {random_text(1, 9)}"
        )

    texts = [
        f"{random_text(1, 19)}.",
        f"{random_text(1, 20)}.",
        make_repetitive_text(42),
        make_repetitive_text(41),
        "la " * 50_000,
    ]
    assert values(
        clean_lines(documents_from_texts(spark, texts)),
        "doc_id",
        "n_words",
        "n_repeat_words",
        "kept",
    ) == [
        (0, 19, 0, False),
        (1, 20, 0, True),
        (2, 60, 18, True),
        (3, 59, 18, False),
        (4, 50_000, 50_000, False),
    ]


def test_each_rule_removes_only_the_matching_line(spark):
    cleaned = collect_by_id(
        clean_lines(
            documents_from_texts(
                spark,
                [
                    f"{VALID_LINE}\n{line}\n\n“Is it so?”"
                    for line in LOW_QUALITY_LINES.values()
                ],
            )
        )
    )
    for doc_id, rule in enumerate(LOW_QUALITY_LINES):
        row = cleaned[doc_id]
        assert (row["clean_text"], row["failed_rules"], row["kept"]) == (
            f"{VALID_LINE}\n\n“Is it so?”",
            [rule],
            True,
        )


def test_rejects_document_when_over_half_of_text_is_removed(spark):
    texts = [f"{VALID_LINE}\n{'x' * (len(VALID_LINE) + extra)}" for extra in (0, 1)]
    assert values(
        clean_lines(documents_from_texts(spark, texts)), "doc_id", "base_failed", "kept"
    ) == [
        (0, False, True),
        (1, False, False),
    ]


def test_filter_results_match_sample_quality_labels(spark):
    results = collect_by_id(line_quality(spark, get_sample_dir("sf0.01")))
    labels = [
        row
        for row in read_sample_rows("labels")
        if not results[row["doc_id"]]["base_failed"]
    ]
    high_quality_kept, low_quality_kept = (
        [results[row["doc_id"]]["kept"] for row in labels if row["quality"] == label]
        for label in (1, 0)
    )
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.1 * len(low_quality_kept)


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    cleaned_df = clean_lines(
        with_clashing_columns(make_documents_df(spark, edge_case_documents()))
    )
    assert values(cleaned_df, "n_words") == [0, 0, 0, 0, 4, 30, 30, 30, 40, 40, 30_000]
    assert set(values(cleaned_df, "kept", "added")) == {(False, "the caller's")}
    assert collect_by_id(cleaned_df)[1]["clean_text"] == ""


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(clean_lines(make_documents_df(spark, []))) == []
