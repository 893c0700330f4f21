from collections import Counter
from itertools import groupby

import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_document,
    make_documents_df,
    documents_from_texts,
    edge_case_documents,
    collect_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.comparison import values
from tests.support.environment import get_sample_dir
from tillhouse.llm.language import (
    identify_languages,
    filter_known_languages,
    learn_profiles,
)
from tillhouse.llm.queries import language_id

ENGLISH = (
    "The weather is fine, and they think that the other things are there with them."
)
GERMAN = "Der Schüler und die Lehrerin sprechen nicht über die schönen Geschichten."


def ranked_ngrams(texts, top_k):
    counts = Counter()
    for text in texts:
        for is_letter, chars in groupby(text.lower(), str.isalpha):
            word = f" {''.join(chars)} "
            if is_letter:
                counts.update(
                    word[i : i + size]
                    for size in (1, 2, 3)
                    for i in range(len(word) - size + 1)
                )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:top_k]


def reference_nearest_language(text, profiles, penalty):
    ngrams = ranked_ngrams([text], 300)
    distance, lang = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else penalty
                for rank, ngram in enumerate(ngrams)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, pytest.approx(1 - distance / (penalty * len(ngrams)))


@pytest.fixture(scope="module")
def profiles():
    return {"en": ranked_ngrams([ENGLISH], 1000), "de": ranked_ngrams([GERMAN], 1000)}


def test_identifies_language_of_held_out_sample_documents(spark):
    predictions = collect_by_id(language_id(spark, get_sample_dir("sf0.01")))
    held_out = [
        row
        for row in read_sample_rows("documents")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    ) >= 0.97 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_profiles_and_scores_match_reference_implementation(spark):
    rows = read_sample_rows("documents")[:40]
    docs = make_documents_df(spark, [tuple(row.values()) for row in rows])
    learned = learn_profiles(docs, ranks=400)
    languages = {row["lang"] for row in rows}
    assert learned == {
        lang: ranked_ngrams([r["text"] for r in rows if r["lang"] == lang], 400)
        for lang in languages
    }
    for row in collect_rows(identify_languages(docs, learned)):
        assert (row["lang_pred"], row["score"]) == reference_nearest_language(
            row["text"], learned, penalty=400
        )


def test_sampling_limit_preserves_rare_language(spark):
    docs = make_documents_df(
        spark,
        [
            *(make_document(doc_id, ENGLISH) for doc_id in range(500)),
            make_document(500, GERMAN, "de"),
        ],
    )
    assert learn_profiles(docs, documents_per_language=20)["de"] == ranked_ngrams(
        [GERMAN], 1000
    )


def test_non_alphabetic_text_is_undetermined_and_prediction_uses_full_text(
    spark, profiles
):
    texts = [
        None,
        "",
        "12 + 3 = ½ 😀",
        "Жук",
        f"{ENGLISH} " * 300 + f"{GERMAN} " * 30_000,
    ]
    predictions = values(
        identify_languages(documents_from_texts(spark, texts), profiles, 60),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert predictions[:4] == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "de", 0),
    ]
    assert predictions[4][1] == "de"


def test_filter_drops_unknown_scripts_and_preserves_columns(spark, profiles):
    docs = with_clashing_columns(
        documents_from_texts(
            spark, ["the other weather", "Это не тот язык", None, "123", "die Schüler"]
        )
    )
    filtered_df = filter_known_languages(docs, profiles)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "score") == [
        (0, "the caller's"),
        (4, "the caller's"),
    ]
    assert values(filter_known_languages(docs, {}), "doc_id") == [0, 1, 4]


def test_training_and_prediction_handle_edge_case_rows(spark):
    docs = with_clashing_columns(make_documents_df(spark, edge_case_documents()))
    assert Counter(
        values(identify_languages(docs, learn_profiles(docs)), "lang_pred")
    ) == {"en": 7, "und": 4}


def test_handles_empty_input_and_empty_profiles(spark):
    assert learn_profiles(make_documents_df(spark, [])) == {}
    assert collect_rows(identify_languages(make_documents_df(spark, []), {})) == []
    assert values(
        identify_languages(documents_from_texts(spark, [ENGLISH]), {}), "lang_pred"
    ) == ["und"]
