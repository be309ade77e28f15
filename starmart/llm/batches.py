"""Helpers for processing Arrow batches with NumPy inside a task, in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Intermediate arrays built from a text slice use tens of times its size in memory.
SLICE_BYTES = 3 << 20


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices covering about `SLICE_BYTES` of text each. Always yields at least one."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    splits = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(texts)])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans batches. Groups must fit in memory."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.argmax(keys == keys[-1]))
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the SplitMix64 finalizer."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of the n-gram of `width` words starting at each position."""
    combined = np.zeros(len(hashes) - width + 1, np.uint64)
    for offset in range(width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[offset : offset + len(combined)]
    return combined


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to UTF-8 `bytes`, whose `split` and `lower` methods are ASCII-only."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def is_in_word_list(words: pa.Array, word_list: Iterable[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(word_list, words.type)).to_numpy(
        zero_copy_only=False
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored as a flat array of indices into `vocabulary`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        word_offsets = np.append(0, np.cumsum(is_word.to_numpy(zero_copy_only=False)))
        encoded = tokens.values.filter(is_word).dictionary_encode()
        bounds = word_offsets[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every `width`-word window that fits within one text."""
        return concat_ranges(self.starts, np.maximum(self.lengths - width + 1, 0))

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across tasks."""
        return np.fromiter(
            map(xxh3_64_intdigest, to_utf8_bytes(self.vocabulary)), np.uint64
        )
