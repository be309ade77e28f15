"""Tokenizes documents and splits the token ids into chunks that each fit one training sequence."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from struct import pack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from starmart.llm.batches import to_utf8_bytes, iter_text_slices
from starmart.llm.rows import text_or_empty

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"

# A task clears its cache above this size, which costs time but does not affect the results.
_MAX_CACHE_BYTES = 100 << 20
_BYTES_PER_CACHE_ENTRY = 130

# Latin letters do not combine with each other, so they can be normalized individually.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))

_PROBE_TEXT = "It's  a Straße,\n\tisn't it? ÉTÉ... x86-64 (2024) 東京!".encode()


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_token_id: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Return one row per chunk: `doc_id`, `piece` (0-based), `start`, `length` and `token_ids`.

    Each text is encoded in full, without special tokens, and `eos_token_id` is appended. Only
    documents longer than `capacity` are split, into chunks of that length plus any remainder. A
    null or empty text produces one chunk containing `eos_token_id`. Every row is treated as a
    separate document, even if it is a duplicate or its id is null. Other columns are ignored.

    `tokenizer_path` is a `tokenizers` file on the driver. `word_by_word` encodes each distinct word
    once per task, which is several times faster. It requires a tokenizer that drops whitespace and
    encodes each run of letters independently; `ValueError` is raised if a check of this fails.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    if word_by_word:
        tokenizer = _load_tokenizer(definition)
        if _WordCache(tokenizer).encode(_PROBE_TEXT) != _encode(tokenizer, _PROBE_TEXT):
            raise ValueError(f"{tokenizer_path} cannot be applied word by word")
    chunk_partition = partial(
        _chunk_batches,
        definition=definition,
        capacity=capacity,
        ending=_stored([eos_token_id]),
        word_by_word=word_by_word,
    )
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(chunk_partition, _PIECE_SCHEMA)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _stored(token_ids: list[int]) -> bytes:
    return pack(f"<{len(token_ids)}I", *token_ids)


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _stored(tokenizer.encode(text.decode(), add_special_tokens=False).ids)


class _WordCache(dict):
    """Cache of serialized token ids per word, populated on first access."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._n_bytes = 0
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spellings = {
            ord(letter): parts[0][0]
            for letter in _LATIN_LETTERS
            if len(parts := pre_tokenize(normalize(letter))) == 1
        }
        letters = "".join(map(chr, self._spellings))
        self._plain_word = re.compile(f"([{letters}]+)([!#$%&*,.:;?]*)")

    def __missing__(self, word: bytes) -> bytes:
        if self._n_bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._n_bytes = 0
        token_ids = self[word] = self._encode_word(word)
        self._n_bytes += len(word) + len(token_ids) + _BYTES_PER_CACHE_ENTRY
        return token_ids

    def _encode_word(self, word: bytes) -> bytes:
        """Encode a word. Plain letters skip preprocessing, which costs more than the merge step."""
        match = self._plain_word.fullmatch(word.decode())
        if not match:
            return _encode(self._tokenizer, word)
        letters, punctuation = match.groups()
        if punctuation:
            return self[letters.encode()] + self[punctuation.encode()]
        return _stored(
            [token.id for token in self._merge(letters.translate(self._spellings))]
        )

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def _chunk_batches(
    batches: Iterable[pa.RecordBatch],
    definition: str,
    capacity: int,
    ending: bytes,
    word_by_word: bool,
) -> Iterator[pa.RecordBatch]:
    tokenizer = _load_tokenizer(definition)
    encode = (
        _WordCache(tokenizer).encode if word_by_word else partial(_encode, tokenizer)
    )
    chunk_bytes = capacity * TOKEN_ID_BYTES
    for batch in (
        full_batch[span]
        for full_batch in batches
        for span in iter_text_slices(full_batch["text"])
    ):
        row_indices, chunk_indices, chunks = [], [], []
        for row_idx, text in enumerate(to_utf8_bytes(batch["text"])):
            token_ids = encode(text) + ending
            for chunk_idx, start in enumerate(range(0, len(token_ids), chunk_bytes)):
                row_indices.append(row_idx)
                chunk_indices.append(chunk_idx)
                chunks.append(token_ids[start : start + chunk_bytes])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(pa.array(row_indices, pa.int64())),
                "piece": pa.array(chunk_indices, pa.int32()),
                "start": pa.array(
                    [chunk_idx * capacity for chunk_idx in chunk_indices], pa.int64()
                ),
                "length": pa.array(
                    [len(chunk) // TOKEN_ID_BYTES for chunk in chunks], pa.int64()
                ),
                "token_ids": pa.array(chunks, pa.binary()),
            }
        )
