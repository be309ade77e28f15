"""Document quality scoring with random-indexing word vectors and a small neural network.

Random indexing (Kanerva, Kristofersson and Holst, 2000) assigns each word a sparse random index
vector. A word's context vector is the sum of its neighbours' index vectors across the corpus.
Here, half of each index vector is derived from the word and half from its shape, so rare words in
upper case or with unusual symbols get similar vectors. Words are hashed into a fixed number of
buckets, so no word is out of vocabulary and the model size is independent of the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.batches import (
    TokenizedTexts,
    find_run_starts,
    splitmix64,
    iter_text_slices,
)
from starmart.llm.networks import TwoLayerNetwork, collect_features, apply_text_scorer
from starmart.llm.rows import text_or_empty
from starmart.llm.saving import load_arrays, save_arrays
from starmart.llm.training import sample_training_examples

N_HASH_BUCKETS = 1 << 15
N_DIMENSIONS = 64

# Number of context vectors per block when aggregating partial sums across tasks.
_BUCKETS_PER_BLOCK = 32
_BLOCK_SCHEMA = "block int, sums array<long>"

# Number of words per vector lookup when pooling a long text.
_POOLING_BATCH_WORDS = 1 << 14

# A word's shape is the character class of its first and last bytes. Unlisted bytes count as letters.
_BYTE_CLASSES = (string.punctuation, ".,", string.ascii_uppercase, string.digits)


@dataclass(frozen=True)
class WordVectors:
    """Lookup table with the L2-normalized context vector and its log norm for each hash bucket."""

    table: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> WordVectors:
        """Fit on the full `text` of every document, collecting only the fixed-size table."""
        partial_sums = docs.select(text_or_empty().alias("text")).mapInArrow(
            _sum_context_vectors, _BLOCK_SCHEMA
        )
        blocks = (
            partial_sums.groupBy("block")
            .applyInArrow(_sum_blocks, _BLOCK_SCHEMA)
            .toArrow()
        )
        sums = np.zeros(
            (N_HASH_BUCKETS // _BUCKETS_PER_BLOCK, _BUCKETS_PER_BLOCK * N_DIMENSIONS)
        )
        sums[blocks["block"].to_numpy()] = _blocks_to_matrix(
            blocks["sums"].combine_chunks()
        )
        sums = sums.reshape(N_HASH_BUCKETS, N_DIMENSIONS)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        return cls(
            np.hstack([sums / np.maximum(norms, 1), np.log1p(norms)], dtype=np.float32)
        )

    @property
    def n_features(self) -> int:
        return 2 * self.table.shape[1] + N_DIMENSIONS + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool word vectors into one feature row per text.

        The features are the mean and standard deviation of the context vectors, the mean index
        vector, the mean dot product of adjacent index vectors, the ratio of distinct hash buckets
        to words, and the log word count.
        """
        words = TokenizedTexts.of(texts)
        buckets, dimensions, signs = _compute_index_vectors(words)
        sums, squared_sums = np.zeros((2, len(texts), self.table.shape[1]))
        products = (
            (dimensions[:, 1:] == dimensions[:, :-1]) * signs[:, 1:] * signs[:, :-1]
        )
        adjacent_dots = products.sum(axis=0, dtype=np.int8)
        repetition_stats = np.zeros((len(texts), 2))
        for text_idx, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            n_distinct = len(find_run_starts(np.sort(buckets[start:end])))
            repetition_stats[text_idx] = (
                adjacent_dots[start : max(end - 1, 0)].sum(),
                n_distinct,
            )
            for batch_start in range(start, end, _POOLING_BATCH_WORDS):
                vectors = self.table.take(
                    buckets[batch_start : min(batch_start + _POOLING_BATCH_WORDS, end)],
                    axis=0,
                )
                ones = np.ones(len(vectors), np.float32)
                sums[text_idx] += ones @ vectors
                squared_sums[text_idx] += ones @ np.square(vectors, out=vectors)

        row_offsets = np.repeat(np.arange(len(texts)) * N_DIMENSIONS, words.lengths)
        index_features = np.zeros(len(texts) * N_DIMENSIONS)
        for dimension, sign in zip(dimensions, signs):
            index_features += np.bincount(
                row_offsets + dimension, sign, len(index_features)
            )

        n_words = np.maximum(words.lengths, 1)[:, None]
        means = sums / n_words
        stddevs = np.sqrt(np.maximum(squared_sums / n_words - means**2, 0))
        index_features = index_features.reshape(-1, N_DIMENSIONS) / n_words
        return np.hstack(
            [
                means,
                stddevs,
                index_features,
                repetition_stats / n_words,
                np.log(n_words),
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: TwoLayerNetwork

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later crawls can be scored consistently."""
        save_arrays(spark, path, vectors=self.vectors.table, **self.network.parts())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        arrays = load_arrays(spark, path)
        return cls(
            WordVectors(arrays["vectors"].astype(np.float32)),
            TwoLayerNetwork.of(arrays),
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.network.probabilities(self.vectors.pool(texts))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 16_000,
) -> QualityModel:
    """Fit word vectors on all of `docs`, then train the network on the pooled features.

    Training and temperature scaling use at most `max_rows` labelled documents, excluding the
    held-out set. If there are no usable labels, every score is 0.5.
    """
    vectors = WordVectors.fit(docs)
    examples = sample_training_examples(docs, labels, label_col, max_rows)
    features, is_good = collect_features(examples, vectors.pool, vectors.n_features)
    return QualityModel(vectors, TwoLayerNetwork.fit(features, is_good))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `score` column with the calibrated probability of good quality.

    The score depends only on the full `text`, so duplicate rows get the same score. Null or empty
    text is scored as the zero vector. Other columns are preserved, and no shuffle is required.
    """
    return docs.withColumn("score", apply_text_scorer(model.scores, text_or_empty()))


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    classes = np.zeros(256, np.int64)
    for class_id, chars in enumerate(_BYTE_CLASSES, start=1):
        classes[list(chars.encode())] = class_id
    sizes = pc.binary_length(words).to_numpy()
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary())), b""
    )
    content = np.frombuffer(joined[0].as_buffer(), np.uint8)
    ends = np.cumsum(sizes)
    return (
        classes[content[ends - sizes]] * (len(_BYTE_CLASSES) + 1)
        + classes[content[ends - 1]]
    )


def _compute_index_vectors(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's hash bucket and the four dimensions and signs of its index vector."""
    word_hashes = words.vocabulary_hashes()
    shape_hashes = splitmix64(_encode_word_shapes(words.vocabulary))
    hash_slices = np.array(
        [word_hashes >> 48, word_hashes >> 32, shape_hashes >> 48, shape_hashes >> 32]
    ).astype(np.int16)
    buckets = (word_hashes % N_HASH_BUCKETS).astype(np.int64)
    dimensions = hash_slices % N_DIMENSIONS
    signs = np.where(hash_slices < 0, -1, 1).astype(np.int8)
    return (
        buckets[words.ids],
        dimensions.take(words.ids, axis=1),
        signs.take(words.ids, axis=1),
    )


def _sum_context_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the context vectors for one partition. Integer sums make the result order-independent."""
    sums = np.zeros(N_HASH_BUCKETS * N_DIMENSIONS, np.int64)
    for texts in (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        words = TokenizedTexts.of(texts)
        buckets, dimensions, signs = _compute_index_vectors(words)
        row_offsets = buckets * N_DIMENSIONS
        has_next_word = np.zeros(len(buckets), np.int64)
        has_next_word[words.window_starts(2)] = 1
        for dimension, sign in zip(dimensions, signs):
            np.add.at(
                sums, row_offsets[:-1] + dimension[1:], has_next_word[:-1] * sign[1:]
            )
            np.add.at(
                sums, row_offsets[1:] + dimension[:-1], has_next_word[:-1] * sign[:-1]
            )
    blocks = sums.reshape(-1, _BUCKETS_PER_BLOCK * N_DIMENSIONS)
    nonzero_block_ids = np.flatnonzero(blocks.any(axis=1))
    yield _build_block_batch(nonzero_block_ids, blocks[nonzero_block_ids])


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total = total + _blocks_to_matrix(batch["sums"]).sum(axis=0, keepdims=True)
    yield _build_block_batch(batch["block"].to_numpy()[:1], total)


def _build_block_batch(block_ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    rows = pa.ListArray.from_arrays(
        np.arange(len(sums) + 1) * sums.shape[1], sums.ravel()
    )
    return pa.record_batch({"block": block_ids.astype(np.int32), "sums": rows})


def _blocks_to_matrix(sums: pa.Array) -> np.ndarray:
    return sums.flatten().to_numpy().reshape(-1, _BUCKETS_PER_BLOCK * N_DIMENSIONS)
