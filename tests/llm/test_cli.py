"""End-to-end tests for each CLI command. The texts and the credential are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import COLUMNS, make_document, make_documents_df, tokenizer_file
from tests.support.comparison import values
from tillhouse.llm.cli import main
from tillhouse.sources.literals import create_literal_df

CLEAN_TEXT = (
    "The ferry left the harbour before dawn, and the people on the deck watched the lights of the town "
    "grow small until the fog had taken them."
)
TEXT_WITH_SECRET = "Schlüssel für später: token = q7-Zr41x_kk90"
ROWS = [
    make_document(1, f"Home\n{CLEAN_TEXT}"),
    make_document(2, CLEAN_TEXT),
    make_document(3, TEXT_WITH_SECRET, "de", "code"),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, *options, table=None):
        (make_documents_df(spark, ROWS) if table is None else table).coalesce(
            1
        ).write.parquet(str(tmp_path / "in"))
        main([command, str(tmp_path / "in"), str(tmp_path / "out"), *map(str, options)])
        return spark.read.parquet(str(tmp_path / "out"))

    return run_command


def test_dedup_keeps_first_near_duplicate(run):
    assert values(run("dedup"), "doc_id") == [1, 3]


def test_shard_partitions_output_by_shard(run, tmp_path):
    assert values(run("shard", "--shards", 2), "doc_id") == [1, 2, 3]
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("out/shard=*")) == [
        "shard=0",
        "shard=1",
    ]


def test_identify_learns_language_profiles_from_input(run):
    assert values(run("identify"), "doc_id", "lang_pred") == [
        (1, "en"),
        (2, "en"),
        (3, "de"),
    ]


def test_score_assigns_higher_bits_per_byte_to_unseen_text(run):
    bits_per_byte = dict(
        values(run("score", "--learn-where", "lang = 'en'"), "doc_id", "bits_per_byte")
    )
    assert bits_per_byte[3] > 2 * bits_per_byte[2]


def test_redact_masks_credential(run):
    assert values(run("redact").filter("doc_id = 3"), "text") == [
        "Schlüssel für später: token = [REDACTED]"
    ]


def test_extract_removes_shared_boilerplate(spark, run):
    rows = [
        (n, f"http://a.example/{n}", f"<div>Welcome</div><div>Story {n}</div>")
        for n in (1, 2)
    ]
    pages_df = create_literal_df(spark, rows, "page_id long, url string, html string")
    assert values(run("extract", table=pages_df), "text") == ["Story 1", "Story 2"]


def test_clean_writes_retained_documents_with_cleaned_text(run):
    cleaned_df = run("clean")
    assert cleaned_df.columns == COLUMNS
    assert values(cleaned_df) == [
        make_document(1, CLEAN_TEXT),
        make_document(2, CLEAN_TEXT),
    ]


def test_search_returns_nearest_neighbor_excluding_self(spark, run, tmp_path):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.5]), (3, [0.0, 1.0])]
    vectors_df = create_literal_df(spark, rows, "vec_id long, embedding array<float>")
    neighbors_df = run(
        "search", "--queries", tmp_path / "in", "-k", 1, table=vectors_df
    )
    assert values(neighbors_df, "query_id", "vec_id") == [(1, 2), (2, 1), (3, 2)]


def test_mix_applies_per_source_weights(run):
    mixed_df = run("mix", "--weights", '{"web": 0}', "--most-copies", 2)
    assert values(mixed_df, "doc_id") == [3, 3]


def test_pack_writes_one_sequence_of_three_documents(run):
    (sequence,) = run("pack", "--tokenizer", tokenizer_file()).collect()
    assert len(sequence.offsets) == sequence.tokens.count(sequence.tokens[-1]) == 3


def test_existing_output_is_not_overwritten(run, tmp_path):
    (tmp_path / "out").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        run("clean")
