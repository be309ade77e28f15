"""Fuzzy lookup of words in a lexicon.

Each word has a Levenshtein automaton that accepts strings within a small edit distance of it. Its
states are stored as one bitset per edit count (Wu and Manber, CACM 1992): bit `i` is set if the
word's first `i` characters can be transformed into the input consumed so far. The automata for a
batch of words traverse the lexicon's trie together, and a word is pruned from a branch as soon as
it has no active states.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.batches import is_in_word_list

MAX_EDITS = 2
NO_MATCH = MAX_EDITS + 1

# A word's state bitset must fit in 64 bits. Longer terms require an exact match.
_MAX_FUZZY_TERM_LENGTH = 60

# Words are processed in batches sized so the position bitmask table has about this many cells.
_MAX_TABLE_CELLS = 1 << 21


def get_max_edit_distance(term: str) -> int:
    """Return the edits allowed: 0 for up to three characters, 1 for up to seven, and 2 beyond.

    Terms longer than `_MAX_FUZZY_TERM_LENGTH` allow no edits.
    """
    return min(len(term) // 4, MAX_EDITS) if len(term) <= _MAX_FUZZY_TERM_LENGTH else 0


@dataclass
class _TrieNode:
    children: dict[int, _TrieNode] = field(default_factory=dict)
    # Edit limit of the term ending at this node (-1 if none), and the highest limit in its subtree.
    own_edits: int = -1
    most_edits: int = 0


class Lexicon:
    """A trie-backed set of terms. Edits are insertions, deletions, substitutions and transpositions."""

    def __init__(self, terms: Iterable[str]):
        self.terms = sorted(set(terms))
        fuzzy_terms = [term for term in self.terms if get_max_edit_distance(term)]
        self._width = max(map(len, fuzzy_terms), default=0) + MAX_EDITS
        self._alphabet = np.unique([ord(char) for term in fuzzy_terms for char in term])
        self._root = _TrieNode()
        for term in fuzzy_terms:
            node = self._root
            for char_id in np.searchsorted(
                self._alphabet, list(map(ord, term))
            ).tolist():
                node = node.children.setdefault(char_id, _TrieNode())
                node.most_edits = max(node.most_edits, get_max_edit_distance(term))
            node.own_edits = get_max_edit_distance(term)

    def distances(self, words: pa.Array) -> np.ndarray:
        """Return each word's minimum edit distance to a term within that term's limit, or `NO_MATCH`."""
        is_exact_match = is_in_word_list(words, self.terms)
        min_distances = np.where(is_exact_match, 0, NO_MATCH)
        if self._root.children:
            fits_width = pc.utf8_length(words).to_numpy() <= self._width
            candidate_indices = np.flatnonzero(fits_width & ~is_exact_match)
            batch_size = max(_MAX_TABLE_CELLS // len(self._alphabet), 1)
            for start in range(0, len(candidate_indices), batch_size):
                batch_indices = candidate_indices[start : start + batch_size]
                min_distances[batch_indices] = self._walk(words.take(batch_indices))
        return min_distances

    def _letter_places(self, words: pa.Array) -> np.ndarray:
        """Build a bitmask per character and word, with bit `i + 1` set for a match at position `i`."""
        padded = words.to_numpy(zero_copy_only=False).astype(f"U{self._width}")
        code_points = padded.view(np.uint32).reshape(len(words), self._width)
        unknown_id = len(self._alphabet)
        id_lookup = np.full(self._alphabet[-1] + 2, unknown_id)
        id_lookup[self._alphabet] = np.arange(unknown_id)
        position_masks = np.zeros((unknown_id + 1, len(words)), np.uint64)
        word_indices = np.arange(len(words))
        for position, char_ids in enumerate(id_lookup.take(code_points.T, mode="clip")):
            position_masks[char_ids, word_indices] |= np.uint64(2 << position)
        return position_masks

    def _walk(self, words: pa.Array) -> np.ndarray:
        position_masks = self._letter_places(words)
        accept_masks = np.uint64(1) << pc.utf8_length(words).to_numpy().astype(
            np.uint64
        )
        min_distances = np.full(len(words), NO_MATCH)

        deletion_states = np.array(
            [[(2 << edits) - 1] for edits in range(MAX_EDITS + 1)], np.uint64
        )
        initial_states = np.repeat(deletion_states, len(words), axis=1)
        stack = [
            (
                self._root,
                np.arange(len(words)),
                initial_states,
                np.zeros_like(initial_states[1:]),
            )
        ]
        while stack:
            parent, active_indices, prev_states, pending_transpositions = stack.pop()
            accepting = accept_masks[active_indices]
            for char_id, node in parent.children.items():
                edits, char_masks = (
                    node.most_edits,
                    position_masks[char_id][active_indices],
                )
                states, transpositions = _advance_automaton(
                    prev_states[: edits + 1], pending_transpositions[:edits], char_masks
                )
                for distance in range(node.own_edits + 1):
                    np.minimum.at(
                        min_distances,
                        active_indices[states[distance] & accepting != 0],
                        distance,
                    )
                still_active = np.flatnonzero(states[-1] & (2 * accepting - 1))
                if len(still_active) and node.children:
                    stack.append(
                        (
                            node,
                            *(
                                a.take(still_active, -1)
                                for a in (active_indices, states, transpositions)
                            ),
                        )
                    )
        return min_distances


def _advance_automaton(
    prev_states: np.ndarray, pending_transpositions: np.ndarray, char_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Consume one character, given its position masks. Return new states and pending transpositions."""
    states = (prev_states << 1) & char_masks
    states[1:] |= (
        prev_states[:-1]
        | (prev_states[:-1] << 1)
        | (pending_transpositions & (char_masks << 1))
    )
    for edits in range(1, len(states)):
        states[edits] |= states[edits - 1] << 1
    return states, (prev_states[:-1] << 2) & char_masks
