"""Secret detection that distinguishes leaked credentials from copied examples by how widely they occur.

A key from a tutorial appears in the repositories of many unrelated owners. A real key is confined to one owner, however
often that owner repeats it. Secrets are aggregated by SHA-256 hash, so counting never shuffles or stores plaintext.
Everything here runs as Spark SQL expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.columns import (
    ROW_COLUMN,
    document_key,
    let,
    pack_rows,
    unpack_rows,
    unpack_with_text,
)
from tillhouse.llm.joins import salted_join, split_by_keys
from tillhouse.sources.scratch import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


class SecretPattern(NamedTuple):
    """A regex for one ``kind`` of secret. The secret's ``group`` must end the match and be at least ``least_length`` long."""

    kind: str
    regex: str
    group: int = 0
    least_length: int = 1


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Placeholder values contain a known marker or consist of a single short word.
_PLACEHOLDER_PATTERN = r"(?i:example|sample|dummy|change_?me|placeholder|redacted|your[_-]|x{4})|^[A-Z]?[a-z]{1,11}\.?$"
_MIN_DISTINCT_CHARACTERS = 5


def find_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_repositories: int = 5,
    min_example_owners: int = 3,
) -> DataFrame:
    """Return one row per ``SECRET_PATTERNS`` match. Matches are leftmost and non-overlapping within each kind.

    ``document`` is the row's ``document_key``. The match spans ``start`` to ``end`` (exclusive) in zero-based code
    points, and the secret begins at ``secret_start``. ``n_repositories`` and ``n_owners`` are the corpus-wide distinct
    counts of ``repository_col`` and ``owner_col`` for the ``secret_hash``. The ``verdict`` is

    - ``EXAMPLE`` if these counts reach ``min_example_repositories`` and ``min_example_owners``;
    - else ``PLACEHOLDER`` if the value does not look like a credential;
    - else ``LIVE``.

    Null and empty texts have no findings, and long texts are scanned in full. Null owners and repositories are not
    counted, so they never make a secret look harmless. Findings from duplicate rows are deduplicated. Empty input
    returns an empty result.
    """
    candidates = materialize(_find_candidates(docs, repository_col, owner_col))
    secret_counts = candidates.groupBy("secret_hash").agg(
        count_distinct("repository").alias("n_repositories"),
        count_distinct("owner").alias("n_owners"),
    )
    is_example = (col("n_repositories") >= min_example_repositories) & (
        col("n_owners") >= min_example_owners
    )
    verdict = (
        when(is_example, EXAMPLE).when(col("looks_live"), LIVE).otherwise(PLACEHOLDER)
    )
    return (
        salted_join(candidates, secret_counts, "secret_hash", "document")
        .withColumn("verdict", verdict)
        .drop("looks_live")
    )


def redact_secrets(
    docs: DataFrame, findings: DataFrame, mask: str = "[REDACTED]"
) -> DataFrame:
    """Return all rows of ``docs``, replacing each ``LIVE`` secret in ``findings`` with ``mask``.

    Overlapping secrets share one mask. ``n_chars`` is updated when the text changes. All other rows, including those
    with null text, pass through unchanged and without a shuffle.
    """
    redactions = materialize(
        _compute_redaction_gaps(findings.filter(col("verdict") == LIVE))
    )
    candidates, clean = split_by_keys(
        pack_rows(docs, document=document_key()), redactions, "document"
    )

    def apply_mask(characters: Column) -> Column:
        gaps = array_append(
            "gaps",
            struct(col("last_end").alias("start"), size(characters).alias("end")),
        )
        parts = transform(
            gaps,
            lambda gap: array_join(
                F.slice(characters, gap.start + 1, gap.end - gap.start), ""
            ),
        )
        return array_join(parts, mask)

    # Slicing a character array takes linear time overall, whereas each substring call would rescan from the start.
    redacted = unpack_with_text(
        candidates.join(redactions, "document"),
        let(split(col(ROW_COLUMN)["text"], ""), apply_mask),
    )
    return unpack_rows(
        clean.unionByName(candidates.join(redactions, "document", "left_anti"))
    ).union(redacted)


def _find_candidates(docs: DataFrame, repository_col: str, owner_col: str) -> DataFrame:
    key_cols = "document", "repository", "owner"
    matching_docs = docs.filter(
        col("text").rlike("|".join(pattern.regex for pattern in SECRET_PATTERNS))
    )
    matches = matching_docs.select(
        document_key().alias("document"),
        col(repository_col).alias("repository"),
        col(owner_col).alias("owner"),
        inline(concat(*map(_extract_matches, SECRET_PATTERNS))),
    ).distinct()
    # Spark's regex functions return matches without offsets, so derive the offsets from a running sum of "advance".
    end = F.sum("advance").over(Window.partitionBy(*key_cols, "kind").orderBy("number"))
    return (
        matches.withColumn("end", end)
        .filter("is_long_enough")
        .withColumns(
            {"start": expr("end - length"), "secret_start": expr("end - secret_length")}
        )
        .select(
            *key_cols,
            "kind",
            "start",
            "secret_start",
            "end",
            "secret_hash",
            "looks_live",
        )
    )


def _extract_matches(pattern: SecretPattern) -> Column:
    """Return a struct per match in ``text``. ``advance`` is the length of the match plus the gap since the previous one."""
    matches = arrays_zip(
        split("text", pattern.regex).alias("gap"),
        regexp_extract_all("text", lit(pattern.regex), 0).alias("match"),
        regexp_extract_all("text", lit(pattern.regex), pattern.group).alias("secret"),
    )
    return transform(
        F.filter(matches, lambda entry: entry.match.isNotNull()),
        lambda entry, index: struct(
            lit(pattern.kind).alias("kind"),
            index.alias("number"),
            (length(entry.gap) + length(entry.match)).alias("advance"),
            length(entry.match).alias("length"),
            length(entry.secret).alias("secret_length"),
            (length(entry.secret) >= pattern.least_length).alias("is_long_enough"),
            sha2(entry.secret, 256).alias("secret_hash"),
            _is_likely_live_secret(entry.secret).alias("looks_live"),
        ),
    )


def _is_likely_live_secret(secret: Column) -> Column:
    return ~secret.rlike(_PLACEHOLDER_PATTERN) & (
        size(array_distinct(split(secret, ""))) >= _MIN_DISTINCT_CHARACTERS
    )


def _compute_redaction_gaps(findings: DataFrame) -> DataFrame:
    """Return each document's text ``gaps`` before and between secrets, and the end offset of its last secret."""
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("secret_start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = findings.withColumn(
        "reached", coalesce(F.max("end").over(preceding_window), lit(0))
    )
    gap = struct(
        col("reached").cast("int").alias("start"),
        col("secret_start").cast("int").alias("end"),
    )
    return spans.groupBy("document").agg(
        sort_array(
            collect_list(when(col("secret_start") >= col("reached"), gap))
        ).alias("gaps"),
        F.max("end").cast("int").alias("last_end"),
    )
