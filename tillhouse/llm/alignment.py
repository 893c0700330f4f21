"""Longest common subsequence (LCS) of two lists of lines, in linear memory (Hirschberg, CACM 1975)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def lcs_indices(left: Sequence[str], right: Sequence[str]) -> set[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    line_ids = {line: line_id for line_id, line in enumerate(set(left) & set(right))}
    indices = [i for i, line in enumerate(left) if line in line_ids]
    aligned = _align(
        [line_ids[left[i]] for i in indices],
        [line_ids[line] for line in right if line in line_ids],
    )
    return {indices[i] for i in aligned}


def common_prefix_length(left: Sequence, right: Sequence) -> int:
    """Return the length of the longest common prefix of two sequences."""
    pairs = enumerate(zip(left, right, strict=False))
    return next((i for i, (a, b) in pairs if a != b), min(len(left), len(right)))


def _align(left: list[int], right: list[int]) -> list[int]:
    prefix_len = common_prefix_length(left, right)
    suffix_len = common_prefix_length(left[prefix_len:][::-1], right[prefix_len:][::-1])
    middle = _align_halves(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    return [
        *range(prefix_len),
        *(prefix_len + i for i in middle),
        *range(len(left) - suffix_len, len(left)),
    ]


def _align_halves(left: list[int], right: list[int]) -> list[int]:
    if len(left) < 2 or not right:
        return [0] if left and left[0] in right else []
    mid = len(left) // 2
    lengths = (
        _lcs_prefix_lengths(left[:mid], right)
        + _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    split = int(lengths.argmax())
    return _align(left[:mid], right[:split]) + [
        mid + i for i in _align(left[mid:], right[split:])
    ]


def _lcs_prefix_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_ids = np.array(right, np.int32)
    lengths = np.zeros(len(right) + 1, np.int32)
    for line_id in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_ids == line_id)),
            out=lengths[1:],
        )
    return lengths
