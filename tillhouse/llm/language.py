"""Language identification by rank-order profiles of character n-grams.

See Cavnar and Trenkle, "N-Gram-Based Text Categorization" (SDAIR 1994). A profile lists the most frequent n-grams of
one to three characters in space-padded, lowercased words. Each document is assigned the language whose profile has the
smallest out-of-place distance from its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, row_number

from tillhouse.llm.arrays import iter_values, iter_chunks
from tillhouse.llm.columns import (
    pack_rows,
    text_or_empty,
    deterministic_uniform,
    unpack_rows,
    with_struct_fields,
)
from tillhouse.sources.literals import create_literal_df

UNDETERMINED = "und"

# Profiles are shipped to every task, so their number is capped. A column with more labels is not a language column.
MAX_LANGUAGES = 2000

# Each n-gram is packed into one integer as three 21-bit code points, right-padded with zeros if shorter.
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")
_LETTER_PATTERN = r"\p{L}"

_NGRAMS_PER_CHUNK = 1 << 21

Profiles = Mapping[str, Sequence[str]]


def learn_profiles(
    labelled_docs: DataFrame, ranks: int = 1000, documents_per_language: int = 20_000
) -> Profiles:
    """Return the top ``ranks`` n-grams per ``lang`` by descending frequency, breaking ties by code point.

    Languages with more than ``documents_per_language`` documents are deterministically downsampled to about that many.
    Rows with a null ``lang`` or no letters contribute no n-grams. The result is JSON-serializable.
    """
    labelled_docs = labelled_docs.filter("lang IS NOT NULL")
    doc_counts = (
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sample_rates = [
        (lang, documents_per_language / n_docs) for lang, n_docs in doc_counts
    ]
    sample = (
        labelled_docs.select(
            "lang",
            text_or_empty().alias("text"),
            deterministic_uniform(0, "doc_id", "text").alias("draw"),
        )
        .join(
            broadcast(
                create_literal_df(
                    labelled_docs.sparkSession, sample_rates, "lang string, rate double"
                )
            ),
            "lang",
        )
        .filter("draw < rate")
        .select("lang", "text")
    )
    partial_counts = sample.mapInArrow(
        _count_ngrams, "lang string, ngram long, uses long"
    )
    counts = partial_counts.groupBy("lang", "ngram").agg(F.sum("uses").alias("uses"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("uses"), "ngram"))

    profiles: dict[str, list[str]] = {}
    top_ngrams = counts.select("lang", rank.alias("rank"), "ngram").filter(
        col("rank") <= ranks
    )
    for lang, _, ngram in sorted(top_ngrams.collect()):
        profiles.setdefault(lang, []).append(_decode_ngram(ngram))
    return profiles


def identify_languages(
    docs: DataFrame, profiles: Profiles, doc_profile_size: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed from the full ``text`` alone.

    Each of the document's top ``doc_profile_size`` n-grams is penalized by its rank distance in a language profile, or
    by the maximum distance if absent. ``score`` is 1 minus the ratio of the best language's mean penalty to the maximum.

    Ties between languages are broken in code point order. Text that is null or has no letters is ``UNDETERMINED`` with
    score 0, as is all text if ``profiles`` is empty. Rows are scored independently, so duplicates get the same result.
    """
    return with_struct_fields(
        docs, _make_nearest_language_udf(profiles, doc_profile_size)(text_or_empty())
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: Profiles,
    min_score: float = 0.3,
    doc_profile_size: int = 300,
) -> DataFrame:
    """Return, unchanged, the rows that ``identify_languages`` assigns a language with a score of at least ``min_score``.

    If ``profiles`` is empty, languages cannot be identified and only texts with no letters are dropped.
    """
    if not profiles:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    scored = pack_rows(
        docs,
        score=_make_nearest_language_udf(profiles, doc_profile_size)(text_or_empty())[
            "score"
        ],
    )
    return unpack_rows(
        scored.filter(col("score") >= max(min_score, np.finfo(float).tiny))
    )


def _make_nearest_language_udf(profiles: Profiles, doc_profile_size: int):
    index = _ProfileIndex(profiles, doc_profile_size)

    @arrow_udf("lang_pred string, score double")
    def nearest_language(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array(
            [index.nearest(text) for text in iter_values(texts)], result_type
        )

    return nearest_language


class _ProfileIndex:
    """An inverted index of all profile entries, sorted by n-gram so that scoring visits only matching entries."""

    def __init__(self, profiles: Profiles, doc_profile_size: int) -> None:
        self._names = sorted(profiles)
        self._document_ranks = doc_profile_size
        self._greatest_distance = max([doc_profile_size, *map(len, profiles.values())])
        entries = [
            (_encode_ngram(ngram), lang_index, rank)
            for lang_index, lang in enumerate(self._names)
            for rank, ngram in enumerate(profiles[lang])
        ]
        self._ngrams, self._languages, self._ranks = (
            np.array(sorted(entries), np.int64).reshape(-1, 3).T.copy()
        )

    def nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = np.unique(_ngrams(text), return_counts=True)
        if not (len(ngrams) and self._names):
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[: self._document_ranks]]

        ends = self._ngrams.searchsorted(top_ngrams, "right")
        match_counts = ends - self._ngrams.searchsorted(top_ngrams, "left")
        doc_ranks = np.repeat(np.arange(len(top_ngrams)), match_counts)
        entry_indices = np.repeat(
            ends - np.cumsum(match_counts), match_counts
        ) + np.arange(len(doc_ranks))

        match_scores = self._greatest_distance - np.abs(
            self._ranks[entry_indices] - doc_ranks
        )
        lang_scores = np.bincount(
            self._languages[entry_indices], match_scores, len(self._names)
        )
        best_index = lang_scores.argmax()
        return self._names[best_index], lang_scores[best_index] / (
            self._greatest_distance * len(top_ngrams)
        )


def _ngrams(text: str) -> np.ndarray:
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    characters = np.where(is_letter, code_points, _SPACE_CODE_POINT).astype(np.int64)
    unigrams = characters << 2 * _CODE_POINT_BITS
    bigrams = unigrams[:-1] | characters[1:] << _CODE_POINT_BITS
    trigrams = bigrams[:-1] | characters[2:]
    return np.concatenate(
        (
            unigrams[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        )
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk, _ in iter_chunks(
                map(_ngrams, iter_values(texts)), _NGRAMS_PER_CHUNK
            ):
                ngrams, counts = np.unique(chunk, return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "ngram": ngrams,
                        "uses": counts,
                    }
                )


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(character) << _CODE_POINT_BITS * (2 - i)
        for i, character in enumerate(ngram)
    )


def _decode_ngram(encoded: int) -> str:
    return "".join(
        chr((encoded >> _CODE_POINT_BITS * i) % 2**_CODE_POINT_BITS) for i in (2, 1, 0)
    ).rstrip("\0")
