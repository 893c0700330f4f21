from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    edge_case_documents,
    collect_rows,
    read_sample_rows,
    tokenizer_file,
    with_clashing_columns,
)
from tillhouse.sources.scratch import materialize

# Fake credential used only for testing.
LEAKED_CREDENTIAL = 'password = "q7-Zr41x_kk90"'


def test_each_stage_transforms_previous_stage_output(spark):
    sample = read_sample_rows("documents")[:150]
    base_doc = max(sample, key=lambda row: len(set(row["text"].split())))
    injected_rows = [
        make_document(901, base_doc["text"]),
        make_document(902, f"{base_doc['text']} And one more line."),
        make_document(
            903, "Это совсем другой язык, которого нет в корпусе.", lang=None
        ),
        make_document(
            904, f"{' '.join(reversed(base_doc['text'].split()))} {LEAKED_CREDENTIAL}"
        ),
    ]
    rows = [
        *edge_case_documents(),
        *injected_rows,
        *((row["doc_id"] + 100, *list(row.values())[1:]) for row in sample),
    ]
    docs = input_df = with_clashing_columns(make_documents_df(spark, rows))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, ""))
        results.append(collect_rows(docs))
    filtered, deduped, redacted, mixed, packed = (
        Counter(row["doc_id"] for row in result) for result in results
    )

    assert filtered.keys() >= {901, 902, 904, *(row["doc_id"] + 100 for row in sample)}
    assert filtered.keys().isdisjoint({1, 2, 3, 903})
    assert (
        deduped <= filtered
        and deduped.keys().isdisjoint({901, 902})
        and deduped[7] <= 1
    )
    assert redacted == deduped
    (secret_doc,) = (row for row in results[2] if row["doc_id"] == 904)
    assert secret_doc["text"].endswith('password = "[REDACTED]"') and secret_doc[
        "n_chars"
    ] == len(secret_doc["text"])
    assert mixed <= redacted + redacted and mixed.total() > redacted.total()
    assert packed.keys() == mixed.keys()
    assert sum(row["length"] for row in results[4]) == sum(
        len(row["text"].encode().split()) + 1 for row in results[3]
    )


def test_interrupted_run_resumes_from_checkpoint_and_redacts_secrets(
    spark, tmp_path, monkeypatch
):
    rows = [tuple(row.values()) for row in read_sample_rows("documents")[:40]]
    base_text = max(
        (text for _, text, *_ in rows), key=lambda text: len(set(text.split()))
    )
    secret_doc = make_document(
        904, f"{' '.join(reversed(base_text.split()))} {LEAKED_CREDENTIAL}"
    )
    docs = make_documents_df(
        spark, [(*row[:3], "web", row[4]) for row in (*rows, secret_doc)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    output, (*upstream_stages, last_stage) = tmp_path / "output", corpus_pipeline.STAGES

    def failing_stage(spark, docs, sf_dir):
        return docs.selectExpr("string(raise_error('stopped')) AS text")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*upstream_stages, (last_stage[0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.write_sequences(spark, str(tmp_path), str(output))
    assert {path.name for path in output.iterdir()} == {
        name for name, _ in upstream_stages
    }

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in upstream_stages), last_stage],
    )
    sequences = collect_rows(
        corpus_pipeline.write_sequences(spark, str(tmp_path), str(output))
    )
    token_counts = Counter(
        token for sequence in sequences for token in sequence["tokens"]
    )
    mixed_rows = collect_rows(spark.read.parquet(str(output / "source_mix")))
    assert token_counts == Counter(
        token for row in mixed_rows for token in [*row["text"].split(), "<|endoftext|>"]
    )
    assert (
        '"[REDACTED]"' in token_counts
        and LEAKED_CREDENTIAL.split()[-1] not in token_counts
    )

    encode = Tokenizer.from_file(tokenizer_file()).encode
    sequences = collect_rows(
        corpus_pipeline.write_token_sequences(
            spark, str(tmp_path), str(output), tokenizer_file()
        )
    )
    token_id_counts = Counter(
        token for sequence in sequences for token in sequence["tokens"]
    )
    assert token_id_counts == Counter(
        token
        for row in mixed_rows
        for token in encode(f"{row['text']}<|endoftext|>").ids
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
