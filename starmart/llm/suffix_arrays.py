"""Suffix array utilities for finding long substrings shared by multiple pages of a token stream."""

from __future__ import annotations

import numpy as np

from starmart.llm.batches import find_run_starts


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `tokens` by their first `depth` tokens, using prefix doubling.

    Returns the suffix start positions and a mask marking the suffixes that share their first
    `depth` tokens with the previous suffix. Tokens must be in the range [0, 2 ** 31). Sorting
    beyond `depth` would only reorder suffixes within an interval that shares the same prefix.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        shift = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[: max(len(keys) - shift, 0)] |= ranks[shift:]
        suffix_array = np.argsort(keys)
        prefix_length = prefix_length + shift
        matches_previous = np.ones(len(suffix_array), bool)
        matches_previous[find_run_starts(keys[suffix_array])] = False
        if prefix_length == depth:
            return suffix_array, matches_previous
        ranks[suffix_array] = np.cumsum(~matches_previous)


def count_pages_sharing_substrings(
    tokens: np.ndarray, page_ids: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Return each token's maximum page count over substrings of `min_tokens` or more covering it."""
    suffix_array, matches_previous = build_suffix_array(tokens, min_tokens)
    is_repeated = matches_previous | np.append(matches_previous[1:], False)
    starts = suffix_array[is_repeated]
    interval_ids = np.cumsum(~matches_previous)[is_repeated]
    interval_page_keys = np.sort(interval_ids << 32 | page_ids[starts])
    n_pages = np.bincount(
        interval_page_keys[find_run_starts(interval_page_keys)] >> 32
    )[interval_ids]

    counts_by_start = np.ones(len(tokens), np.int32)
    counts_by_start[starts] = n_pages
    max_counts = counts_by_start.copy()
    for offset in range(1, min_tokens):
        np.maximum(
            max_counts[offset:], counts_by_start[:-offset], out=max_counts[offset:]
        )
    return max_counts
