"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

The line rules follow those published with C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023). Everything is
a per-row Spark SQL expression, so there is no shuffle and runtime is nearly linear in the text length.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.columns import (
    ROW_COLUMN,
    WORD_PATTERN,
    let,
    pack_rows,
    text_or_empty,
    with_struct_fields,
    unpack_with_text,
    word_count,
    words,
)

LineRule = Callable[[Column], Column]

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？؟।]"""
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&<>]{2,}"
_MENU_SEPARATOR_PATTERN = r"[|•·›>]| » "
_REPEATED_WORD_PATTERN = r"(?<!\S)(\S++)(?:\s++\1){4}(?!\S)"

# Patterns for lines that consist of a link or button label, and for phrases from legal and technical notices.
_MENU_ITEM_PATTERN = (
    r"(?i)^\W*+(?:home|menu|search|share|print|log ?(?:in|out)|sign (?:in|up)|read more|back to top"
    r"|skip to (?:main )?content|(?:next|previous)(?: page| post)?|page \d+ of \d+)\W*+$"
)
_BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|©|copyright (?:\(c\)|\d{4})|licensed under|spdx-license|privacy policy|cookie policy"
    r"|uses? cookies|terms of (?:use|service)|enable javascript|subscribe to our|lorem ipsum"
)

# Longer lines are treated as prose that merely mentions a boilerplate phrase.
_MAX_BOILERPLATE_LENGTH = 200


def _lacks_punctuation(line: Column) -> Column:
    return ~line.rlike(_SENTENCE_END_PATTERN)


def _exceeds_match_rate(line: Column, pattern: str, per_words: int) -> Column:
    """Check for more than one match per ``per_words`` words. Words are counted only for the few lines that match."""
    return line.rlike(pattern) & (
        regexp_count(line, lit(pattern)) * per_words > word_count(line)
    )


def _is_overpunctuated(line: Column) -> Column:
    return _exceeds_match_rate(line, _PUNCTUATION_RUN_PATTERN, per_words=4)


def _is_navigation(line: Column) -> Column:
    return line.rlike(_MENU_ITEM_PATTERN) | _exceeds_match_rate(
        line, _MENU_SEPARATOR_PATTERN, per_words=6
    )


def _is_boilerplate(line: Column) -> Column:
    return (length(line) <= _MAX_BOILERPLATE_LENGTH) & line.rlike(_BOILERPLATE_PATTERN)


def _has_consecutive_repeats(line: Column) -> Column:
    return line.rlike(_REPEATED_WORD_PATTERN)


# Each rule evaluates to true when a line fails it.
LINE_RULES: Mapping[str, LineRule] = {
    "navigation": _is_navigation,
    "boilerplate": _is_boilerplate,
    "unpunctuated": _lacks_punctuation,
    "overpunctuated": _is_overpunctuated,
    "stutter": _has_consecutive_repeats,
}


def clean_lines(
    docs: DataFrame, rules: Mapping[str, LineRule] = LINE_RULES, most_lost: float = 0.5
) -> DataFrame:
    """Add the ``compute_text_metrics`` fields for each document's full text, and the results of the line ``rules``.

    ``clean_text`` is the text without its ``n_removed_lines`` failing lines; lines with no words are always retained.
    ``failed_rules`` lists the first rule each removed line failed, deduplicated and sorted. ``lost_share`` is the
    fraction of characters removed, counting only lines with words. ``kept`` is true unless ``lost_share`` exceeds
    ``most_lost`` or ``base_failed`` is true.

    Null text is treated as empty: all counts are 0 and it is not kept. Long texts are not truncated. Rows are evaluated
    independently, so duplicates get the same result. Empty input returns an empty result.
    """
    with_metrics = with_struct_fields(docs, compute_text_metrics(text_or_empty()))
    cleaned = with_struct_fields(with_metrics, _apply_rules(text_or_empty(), rules))
    return cleaned.withColumn(
        "kept", ~col("base_failed") & (col("lost_share") <= most_lost)
    )


def filter_clean_documents(
    docs: DataFrame, rules: Mapping[str, LineRule] = LINE_RULES, most_lost: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``clean_lines``, with the input columns, cleaned ``text`` and updated ``n_chars``."""
    evaluated = clean_lines(pack_rows(docs, text=col("text")), rules, most_lost)
    # Use explode instead of a filter, since predicate pushdown would evaluate the rules twice.
    valid_docs = evaluated.select(
        ROW_COLUMN, explode(when(col("kept"), array("clean_text"))).alias("text")
    )
    return unpack_with_text(valid_docs, col("text"))


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of text metrics that do not depend on the line rules.

    ``word_chars`` counts the code points in the ``n_words`` words, ``n_symbols`` the ``#*$%&|<>`` characters,
    ``n_dup_lines`` the lines with words that duplicate an earlier line, and ``n_repeat_words`` the words covered by any
    repeated window of ``REPEAT_WINDOW`` words. ``base_failed`` flags text too short or repetitive to be worth cleaning.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines,
                lambda all_lines: size(all_lines) - size(array_distinct(all_lines)),
            ),
            "n_repeat_words": when(
                size(tokens) > REPEAT_WINDOW, _count_repeated_words(tokens)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def with_base_failed(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > MAX_REPEATED_PERCENT * metrics.n_words
        )
        return metrics.withField(
            "base_failed", (metrics.n_words < MIN_WORDS) | is_repetitive
        )

    return let(let(words(text), compute_counts), with_base_failed)


def _count_repeated_words(tokens: Column) -> Column:
    n_windows = size(tokens) - REPEAT_WINDOW + 1

    def map_windows(func: Callable[[Column], Column]) -> Column:
        return transform(
            sequence(lit(1), n_windows),
            lambda start: func(F.slice(tokens, start, REPEAT_WINDOW)),
        )

    # If all hashes are distinct, no window repeats. This lets most texts skip building and sorting window strings.
    may_repeat = size(array_distinct(map_windows(xxhash64))) < n_windows
    starts = _find_repeated_window_starts(
        map_windows(lambda window: concat_ws(" ", window))
    )
    return when(may_repeat, let(starts, _count_covered_words)).otherwise(0)


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the start offsets of duplicate windows in ascending order. Sorting the windows makes duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.words == get(sorted_windows, i - 1).words) | (
                entry.words == get(sorted_windows, i + 1).words
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("words"), start.alias("start")),
    )
    return let(sort_array(indexed_windows), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, counting overlaps only once."""
    word_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(word_counts, lit(0), lambda acc, x: acc + x)


def _apply_rules(text: Column, rules: Mapping[str, LineRule]) -> Column:
    def evaluate_line(line: Column) -> Column:
        failures = (when(rule(line), name) for name, rule in rules.items())
        has_word = line.rlike(WORD_PATTERN)
        return struct(
            line.alias("line"),
            when(has_word, length(line)).otherwise(0).alias("weight"),
            when(has_word, coalesce(*failures, lit(None).cast("string"))).alias(
                "failed"
            ),
        )

    def sum_weights(lines: Column) -> Column:
        return aggregate(lines, lit(0), lambda acc, result: acc + result.weight)

    def summarize(results: Column) -> Column:
        removed = F.filter(results, lambda result: result.failed.isNotNull())
        return struct(
            array_join(
                F.filter(results, lambda result: result.failed.isNull()).line, "\n"
            ).alias("clean_text"),
            size(removed).cast("long").alias("n_removed_lines"),
            sort_array(array_distinct(removed.failed)).alias("failed_rules"),
            (sum_weights(removed) / greatest(sum_weights(results), lit(1))).alias(
                "lost_share"
            ),
        )

    return let(transform(split(text, "\n"), evaluate_line), summarize)
