import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    collect_by_id,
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
from tillhouse.llm import near_duplicates
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tillhouse.llm.queries import minhash_dedup


def shingle_set(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + 1)
    } - {()}


def brute_force_near_duplicates(texts, shingle_size):
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: doc_id for doc_id in texts}
    for (id_a, set_a), (id_b, set_b) in combinations(shingles.items(), 2):
        overlap = len(set_a & set_b)
        if (
            overlap
            and 100 * overlap >= 80 * (len(set_a) + len(set_b) - overlap)
            and components[id_a] != components[id_b]
        ):
            min_root, max_root = sorted((components[id_a], components[id_b]))
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    )


def apply_random_edits(text, edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def number_sequence_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_sample_components_match_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    assert values(
        minhash_dedup(spark, get_sample_dir("sf0.01"))
    ) == brute_force_near_duplicates(texts, 2)


def test_finds_all_near_threshold_matches_across_blocks(spark):
    texts = [
        apply_random_edits(random_text(1, 150), edits=1 + seed % 3, seed=seed)
        for seed in range(120)
    ]
    texts += [
        number_sequence_text(start, start + 100) for start in range(1000, 1200, 8)
    ]
    texts += [
        number_sequence_text(0, 104),
        number_sequence_text(0, 84),
        number_sequence_text(200, 304),
        number_sequence_text(200, 283),
    ]
    texts += [random_text(2, 50)] * 20 + [
        "Two Words",
        "two \t words",
        "words two",
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force_near_duplicates(dict(enumerate(texts)), 5)
    assert (
        values(
            find_near_duplicates(documents_from_texts(spark, texts), block_documents=4)
        )
        == expected
    )

    component_by_text = {texts[doc_id]: root for doc_id, _, root, _ in expected}
    assert (
        component_by_text[number_sequence_text(0, 104)]
        == component_by_text[number_sequence_text(0, 84)]
    )
    assert (
        component_by_text[number_sequence_text(200, 304)]
        != component_by_text[number_sequence_text(200, 283)]
    )
    assert (
        component_by_text[number_sequence_text(1000, 1100)]
        == component_by_text[number_sequence_text(1192, 1292)]
    )


def test_returns_result_for_every_edge_case_row(spark):
    rows = [
        *edge_case_documents(),
        make_document(10, apply_random_edits(random_text(4, 30_000), 50, 0)),
        make_document(None, random_text(7, 40)),
    ]
    result_df = find_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert values(result_df, "doc_id", "component_id", "kept") == [
        *((doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 5, 6, 7, 7, 9)),
        (10, 4, False),
        (None, 7, False),
        (None, None, True),
        (None, None, True),
    ]
    assert [collect_by_id(result_df)[doc_id]["n_shingles"] for doc_id in (1, 3)] == [
        0,
        0,
    ]


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = with_clashing_columns(
        make_documents_df(
            spark,
            [*edge_case_documents(), make_document(0, random_text(5, 30).upper())],
        )
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "kept") == [
        (n, "the caller's") for n in (0, 1, 2, 3, 4, 6, 7, 9, None, None)
    ]


def test_matches_on_text_only_when_ids_are_null_or_duplicated(spark):
    left_text, bridge_text, right_text = (
        number_sequence_text(start, start + 100) for start in (0, 8, 16)
    )
    text_a = random_text(1, 200)
    text_b = random_text(2, 200)
    null_id_text = random_text(3, 200)
    rows = [
        (1, left_text),
        (None, bridge_text),
        (2, right_text),
        (3, text_a),
        (4, f"{text_a} end"),
        (4, text_b),
        (5, f"{text_b} end"),
    ]
    docs = make_documents_df(
        spark,
        [
            make_document(*row)
            for row in (*rows, (None, null_id_text), (None, f"{null_id_text} end"))
        ],
    )
    assert values(find_near_duplicates(docs), "doc_id", "component_id") == [
        *((1, 1), (2, 1), (3, 3), (4, 3), (4, 4), (5, 4)),
        *((None, 1), (None, None), (None, None)),
    ]
    *rows_with_id, (last_id, last_text) = values(
        drop_near_duplicates(docs), "doc_id", "text"
    )
    assert rows_with_id == [(1, left_text), (3, text_a), (4, text_b)]
    assert last_id is None and last_text.startswith(null_id_text)


def test_tile_size_is_bounded_under_duplicate_row_and_id_skew(spark, monkeypatch):
    base_text = random_text(1, 200)
    tile_sizes = []
    original_confirmed_links = near_duplicates._confirmed_links

    def record_tile_sizes(tiles_df, minhash):
        tile_sizes.extend(
            values(
                tiles_df.groupBy("bucket", "low_block", "high_block").count(), "count"
            )
        )
        return original_confirmed_links(tiles_df, minhash)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", record_tile_sizes)
    rows = [make_document(1, base_text)] * 40
    rows += [
        make_document(doc_id, f"{base_text} end{n}")
        for n, doc_id in enumerate([2] * 40 + list(range(3, 43)))
    ]
    assert (
        values(
            find_near_duplicates(make_documents_df(spark, rows), block_documents=4),
            "component_id",
        )
        == [1] * 120
    )
    assert max(tile_sizes) < 30


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_near_duplicates(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_correct_for_hash_collisions(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    overlaps = (0, 100, 160)
    texts = [
        number_sequence_text(1000 * trial + start, 1000 * trial + stop)
        for overlap in overlaps
        for trial in range(60)
        for start, stop in ((0, 100 + overlap // 2), (100 - overlap // 2, 200))
    ]
    sketches = collect_by_id(
        documents_from_texts(spark, texts).select(
            "doc_id", minhash.sketch(col("text")).alias("sketch")
        )
    )
    signatures = np.array(
        [sketches[doc_id]["sketch"]["signature"] for doc_id in range(len(texts))]
    )
    assert signatures.shape[1] * 64 == bits * minhash.permutations
    estimates = np.array(
        [
            minhash.estimate(signatures[i], signatures[[i + 1]])
            for i in range(0, len(texts), 2)
        ]
    )
    assert estimates.reshape(3, -1).mean(axis=1) == pytest.approx(
        [0, 0.5, 0.8], abs=0.03
    )


@pytest.mark.parametrize(
    "settings",
    [{"shingle_words": 0}, {"threshold": 0}, {"permutations": 100}, {"bits": 9}],
)
def test_minhash_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
