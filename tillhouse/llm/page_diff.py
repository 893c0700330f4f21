"""Extract the main text of web pages by removing the lines each shares with its partner, the page with the nearest URL.

Pages with adjacent URLs on a host share a template. Their lines are aligned by longest common subsequence, and the
aligned lines are treated as boilerplate. Markup is used only for cases that the diff cannot resolve:

- Plain paragraphs in a marked-up article are kept even if the partner has them, since articles get quoted and reprinted.
- Remaining lines marked up as adverts, comments and the like are removed, as are lines outside a marked-up article or,
  on a page without one, link-only lines. Such lines vary between pages, and a host's only page has no partner.

Pages are shuffled once, range-partitioned by URL, so a large host is spread across many tasks. Pages at a partition
boundary are replicated to the adjacent partitions, so the result does not depend on where the boundaries fall.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby, repeat
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc,
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract,
    replace,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.alignment import common_prefix_length, lcs_indices
from tillhouse.llm.html_lines import Line, extract_lines
from tillhouse.llm.joins import get_shuffle_partitions
from tillhouse.llm.ranges import KeyRanges, compute_key_ranges
from tillhouse.sources.literals import create_literal_df

# Captures a URL's host, path and query. The scheme, user, port and fragment do not affect the page template.
_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@\s]*@)?(\[[^\]\s]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)([^#]*)"

# If a diff leaves less than this fraction of a page's text, the neighbour is probably a duplicate and the next is tried.
_MIN_REMAINING_RATIO = 0.1

_ROWS_PER_BATCH = 256

_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "partner_path": pa.string(),
        "n_shared_lines": pa.int64(),
    }
)


def extract_main_text(
    pages: DataFrame, window_radius: int = 2, use_markup: bool = True
) -> DataFrame:
    """Return the main ``text`` for each row of ``pages`` (page_id, url, html), one block per line in page order.

    The partner is chosen from the ``window_radius`` distinct pages on either side in the host's URL order. It is the
    non-duplicate page with the longest common path prefix, or the earlier one if two are equally near. ``partner_path``
    is its path, and ``n_shared_lines`` counts the lines removed by the diff. If ``use_markup`` is false, the diff alone
    determines which lines are removed.

    Null html produces empty text, and long pages are not truncated. A page has no partner if it has no host, or if its
    host has no other pages except its duplicates. Duplicate rows get the same text. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    html = coalesce("html", lit(""))
    keyed = pages.select(
        col("page_id").cast("long"),
        "url",
        "html",
        _sort_key(coalesce("url", lit("")), html).alias("key"),
        xxhash64("page_id").alias("tie"),
        (octet_length(html) + 1).alias("size"),
    )
    ranges = compute_key_ranges(keyed, get_shuffle_partitions(pages))
    partitioned = (
        ranges.keyed.withColumn("home", ranges.index())
        .join(
            broadcast(_get_boundary_rows(ranges, window_radius)), ["key", "tie"], "left"
        )
        .withColumn(
            "range", explode(array_append(coalesce("visits", array()), col("home")))
        )
        .select(
            "range",
            "key",
            expr("range = home").alias("at_home"),
            "page_id",
            "url",
            "html",
        )
        .repartitionById(max(len(ranges.sizes), 1), "range")
        .sortWithinPartitions("key")
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            {"page_id": page_id, "url": url, **extracted}
            for page, neighbours in _with_neighbours(
                _read_pages(batches), window_radius
            )
            for extracted in [_extract_page_text(page, neighbours, use_markup)]
            for page_id, url in page.rows
        )
        for rows in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), _RESULT_SCHEMA)

    return partitioned.mapInArrow(extract_partition, from_arrow_schema(_RESULT_SCHEMA))


class _Page(NamedTuple):
    """A page with a distinct URL and content. ``rows`` holds the (page_id, url) pairs this task must output for it."""

    host: str
    path: str
    lines: list[Line]
    rows: list[tuple[int | None, str | None]]


def _sort_key(url: Column, html: Column) -> Column:
    """Build a space-separated sort key from the host, path, query and content hash."""
    host, path, query = (regexp_extract(url, _URL, group) for group in (1, 2, 3))
    return concat_ws(
        " ",
        lower(host),
        replace(path, lit(" "), lit("%20")),
        query,
        F.hex(xxhash64(html)),
    )


def _get_boundary_rows(ranges: KeyRanges, window_radius: int) -> DataFrame:
    """Return the rows to replicate to other ranges as neighbours: at most ``window_radius`` per end of each range."""
    pages = (
        ranges.records.withColumn("range", ranges.index())
        .groupBy("range", "key")
        .agg(F.min("tie").alias("tie"))
    )
    row_numbers = (
        row_number().over(Window.partitionBy("range").orderBy(direction("key")))
        for direction in (asc, desc)
    )
    boundary_rows = sorted(
        pages.withColumn("depth", least(*row_numbers))
        .where(col("depth") <= window_radius)
        .collect()
    )

    tiebreakers = {row.key: row.tie for row in boundary_rows}
    keys = list(tiebreakers)
    index_by_key = {key: index for index, key in enumerate(keys)}
    target_ranges = defaultdict(list)
    for range_id, range_rows in groupby(boundary_rows, itemgetter("range")):
        indices = [index_by_key[row.key] for row in range_rows]
        start, end = indices[0], indices[-1] + 1
        for key in (
            keys[max(start - window_radius, 0) : start]
            + keys[end : end + window_radius]
        ):
            target_ranges[key].append(range_id)
    rows = [
        (key, tiebreakers[key], range_ids) for key, range_ids in target_ranges.items()
    ]
    return create_literal_df(
        pages.sparkSession, rows, "key string, tie long, visits array<int>"
    )


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[_Page]:
    chunks = (
        batch.slice(offset, _ROWS_PER_BATCH)
        for batch in batches
        for offset in range(0, len(batch), _ROWS_PER_BATCH)
    )
    for key, group in groupby(
        chain.from_iterable(chunk.to_pylist() for chunk in chunks), itemgetter("key")
    ):
        host, path, _ = key.split(" ", 2)
        first_row = next(group)
        rows = [
            (row["page_id"], row["url"])
            for row in chain([first_row], group)
            if row["at_home"]
        ]
        yield _Page(host, path, extract_lines(first_row["html"]), rows)


def _with_neighbours(
    pages: Iterable[_Page], window_radius: int
) -> Iterator[tuple[_Page, list[_Page]]]:
    """Yield each page that has output rows in this partition with its same-host neighbours, nearest first."""
    window: deque[_Page | None] = deque(
        repeat(None, 2 * window_radius + 1), maxlen=2 * window_radius + 1
    )
    for next_page in chain(pages, repeat(None, window_radius)):
        window.append(next_page)
        page = window[window_radius]
        if page and page.rows:
            neighbours = (
                window[window_radius + sign * distance]
                for distance in range(1, window_radius + 1)
                for sign in (-1, 1)
            )
            same_host = [
                other
                for other in neighbours
                if other and other.host and other.host == page.host
            ]
            yield page, sorted(
                same_host,
                key=lambda other, path=page.path: -common_prefix_length(
                    path, other.path
                ),
            )


def _extract_page_text(
    page: _Page, neighbours: list[_Page], use_markup: bool
) -> dict[str, object]:
    """Diff against the nearest non-duplicate neighbour. Fall back to the longest non-empty result, then to no diff."""
    texts = [line.text for line in page.lines]
    candidate_indices = (
        _find_candidate_lines(page.lines) if use_markup else range(len(texts))
    )
    protected_indices = {
        index
        for index in candidate_indices
        if use_markup and page.lines[index].is_prose
    }

    def build_result(
        shared_indices: set[int], partner_path: str | None
    ) -> dict[str, object]:
        text = "\n".join(
            texts[index] for index in candidate_indices if index not in shared_indices
        )
        return {
            "text": text,
            "partner_path": partner_path,
            "n_shared_lines": len(shared_indices),
        }

    baseline = build_result(set(), None)
    fallbacks = []
    for neighbour in neighbours:
        result = build_result(
            lcs_indices(texts, [line.text for line in neighbour.lines])
            - protected_indices,
            neighbour.path,
        )
        if len(result["text"]) >= _MIN_REMAINING_RATIO * len(baseline["text"]):
            return result
        if result["text"]:
            fallbacks.append(result)
    return max(fallbacks, key=lambda result: len(result["text"]), default=baseline)


def _find_candidate_lines(lines: list[Line]) -> list[int]:
    top_level_frames = {0, _find_page_wrapper(lines)}
    top_level_indices = [
        index for index, line in enumerate(lines) if line.frame in top_level_frames
    ]
    if any(lines[index].in_article for index in top_level_indices):
        return [
            index
            for index in top_level_indices
            if lines[index].in_article or lines[index].is_headline
        ]
    return [
        index
        for index in top_level_indices
        if lines[index].is_headline or not lines[index].is_links
    ]


def _find_page_wrapper(lines: list[Line]) -> int:
    """Return the frame that wraps the page (e.g. an enclosing form), or 0. It must hold a headline and most of the text."""
    if any(not line.frame and (line.in_article or line.is_headline) for line in lines):
        return 0
    frame_lengths: Counter[int] = Counter()
    for line in lines:
        frame_lengths[line.frame] += (
            0 if line.is_links or line.is_headline else len(line.text)
        )
    half_length = sum(len(line.text) for line in lines) / 2
    return next(
        (
            line.frame
            for line in lines
            if line.is_headline and frame_lengths[line.frame] > half_length
        ),
        0,
    )
