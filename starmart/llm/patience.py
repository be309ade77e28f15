"""Patience alignment of two word sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

AlignedPair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[AlignedPair]:
    """Return the (text, template) positions of aligned words, increasing in both sequences.

    Words that occur exactly once in each sequence are candidate anchors, and the longest
    order-preserving subsequence of them is aligned. The process repeats on each gap between
    anchors, where more words are unique. A gap with no anchors falls back to aligning its first or
    last words if they match.
    """
    aligned: list[AlignedPair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        if not text_span or not template_span:
            continue
        template_positions = _find_unique_words(template, template_span)
        candidates = [
            (position, template_positions[word])
            for word, position in _find_unique_words(text, text_span).items()
            if word in template_positions
        ]
        endpoints = [
            (text_span[0], template_span[0]),
            (text_span[-1], template_span[-1]),
        ]
        matching_endpoints = [(i, j) for i, j in endpoints if text[i] == template[j]]
        if (
            anchors := longest_increasing_subsequence(candidates)
            or matching_endpoints[:1]
        ):
            aligned += anchors
            bounds = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            gaps += [
                (range(i + 1, k), range(j + 1, m))
                for (i, j), (k, m) in pairwise(bounds)
            ]
    return sorted(aligned)


def _find_unique_words(words: Sequence[str], span: range) -> dict[str, int]:
    """Map each word that occurs exactly once in `span` to its position, in order of appearance."""
    positions: dict[str, int | None] = {}
    for position in span:
        positions[words[position]] = None if words[position] in positions else position
    return {
        word: position for word, position in positions.items() if position is not None
    }


def longest_increasing_subsequence(pairs: Sequence[AlignedPair]) -> list[AlignedPair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]

    reversed_pairs = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        reversed_pairs.append(pairs[index])
        index = predecessors[index]
    return reversed_pairs[::-1]
