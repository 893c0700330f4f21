import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    documents_from_texts,
    edge_case_documents,
    collect_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.comparison import values
from tests.support.environment import get_sample_dir
from tillhouse.llm.ppm import score_documents
from tillhouse.llm.queries import ppm_scores


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), None]


def context_symbol_pairs(text, order):
    padded = b"\xfe" * order + b" ".join(tokenize_text(text)[:-1]) + b"\xff"
    return [
        (padded[pos - order : pos], padded[pos]) for pos in range(order, len(padded))
    ]


def train_trie(texts, order):
    trie = defaultdict(Counter)
    for text in texts:
        for context, symbol in context_symbol_pairs(text, order):
            for start in range(order + 1):
                trie[context[start:]][symbol] += 1
    return trie


def probability(trie, context, symbol):
    escape_prob, excluded = 1.0, set()
    for start in range(len(context) + 1):
        counts = {
            candidate: count
            for candidate, count in trie.get(context[start:], {}).items()
            if candidate not in excluded
        }
        denominator = sum(counts.values()) + len(counts)
        if symbol in counts:
            return escape_prob * counts[symbol] / denominator
        escape_prob *= len(counts) / denominator if counts else 1
        excluded |= counts.keys()
    return escape_prob / (255 - len(excluded))


def log_probability(trie, text, order):
    return sum(
        math.log10(probability(trie, context, symbol))
        for context, symbol in context_symbol_pairs(text, order)
    )


def test_reference_probabilities_sum_to_one_per_context():
    trie = train_trie(["abracadabra", "a cab"], 3)
    for context in (b"abr", b"xra", b"xyz"):
        assert sum(
            probability(trie, context, symbol)
            for symbol in range(256)
            if symbol != 0xFE
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "broadcast_keys"), [(4, 1_000_000), (3, 200), (6, 0)]
)
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, order, broadcast_keys
):
    rows = [
        *edge_case_documents(),
        *(tuple(row.values()) for row in read_sample_rows("documents")[10:40]),
    ]
    trie = train_trie(
        [text for doc_id, text, *_ in rows if doc_id is not None and doc_id % 3], order
    )
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    scored = values(
        score_documents(docs_df, col("doc_id") % 3 != 0, order, broadcast_keys),
        "score",
        "n_tokens",
    )
    expected = sorted(
        (log_probability(trie, text, order), len(tokenize_text(text)))
        for _, text, *_ in rows
    )
    assert scored == [(pytest.approx(score), n_tokens) for score, n_tokens in expected]


def test_sample_baseline_matches_reference_unigram_model(spark):
    tokens_by_doc = {
        row["doc_id"]: tokenize_text(row["text"])
        for row in read_sample_rows("documents")
    }
    held_out = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if doc_id not in held_out
        for token in tokens
    )
    total = counts.total()
    scored = collect_by_id(
        ppm_scores(spark, get_sample_dir("sf0.01")).drop("score", "bits_per_byte")
    )
    assert scored == {
        doc_id: {
            "doc_id": doc_id,
            "held_out": doc_id in held_out,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": pytest.approx(
                sum(
                    math.log10(
                        (counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))
                    )
                    for token in tokens
                )
            ),
        }
        for doc_id, tokens in tokens_by_doc.items()
    }


def test_unseen_prose_has_lower_bits_per_byte_than_scrambled_text(spark):
    *training, unseen = (row["text"] for row in read_sample_rows("documents")[:200])
    # Scrambled on purpose for this test.
    scrambled = "".join(random.Random(0).sample(unseen, len(unseen)))
    scored = collect_by_id(
        score_documents(
            documents_from_texts(spark, [unseen, scrambled, *training]),
            col("doc_id") > 1,
        )
    )
    assert 2 * scored[0]["bits_per_byte"] < scored[1]["bits_per_byte"]


def test_byte_distribution_is_uniform_without_training_data(spark):
    (row,) = collect_rows(
        score_documents(documents_from_texts(spark, ["ab"]), lit(None).cast("boolean"))
    )
    assert (row["train_tokens"], row["n_known"], row["score"]) == (
        0,
        0,
        pytest.approx(-3 * math.log10(255)),
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(score_documents(make_documents_df(spark, []), lit(True))) == []
