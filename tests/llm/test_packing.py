import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.configurations import (
    best_fit_decreasing,
    plan_sequences,
    solve_relaxation,
)
from starmart.llm.packing import assemble_sequences, pack_pieces
from starmart.llm.queries import sequence_packing
from starmart.llm.settings import get_tokenizer_path
from starmart.llm.tokens import tokenize_and_chunk
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import read_table, rows


def reference_chunks(input_rows, capacity, tokenizer_path=None):
    tokenizer = Tokenizer.from_file(tokenizer_path or get_tokenizer_path())
    for doc_id, text in input_rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_gapless_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def build_length_histogram(counts, capacity):
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


@pytest.mark.parametrize("seed", range(12))
def test_plan_assigns_every_chunk_exactly_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 100, 300])
    counts = {rng.randint(1, capacity): 10 ** rng.randrange(11) for _ in range(seed**2)}
    plan = plan_sequences(build_length_histogram(counts, capacity))
    assigned_counts = Counter()
    for configuration, n_sequences in plan.items():
        assert (
            0 < sum(length * n_chunks for length, n_chunks in configuration) <= capacity
        )
        for length, n_chunks in configuration:
            assigned_counts[length] += n_chunks * n_sequences
    assert assigned_counts == counts
    assert (
        plan.total()
        <= 1.005
        * best_fit_decreasing(
            build_length_histogram(counts, capacity), Counter()
        ).total()
        + 1
    )


def test_linear_program_finds_optimum_missed_by_best_fit():
    histogram = build_length_histogram({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
    relaxation = solve_relaxation(histogram, histogram / histogram.sum())
    assert relaxation.sequences_per_piece * histogram.sum() == pytest.approx(
        9000, rel=0.01
    )
    assert plan_sequences(histogram).total() <= 9002
    assert best_fit_decreasing(histogram, Counter()).total() == 11_000


def test_per_word_tokenization_matches_full_text_tokenization(spark):
    rng = random.Random(1)
    fragments = [
        *"aZéßİǅªµΣ中😀 \n\t\x1c\x85 ́.,!?*'-9<|",
        "'s",
        "'RE",
        "<|endoftext|>",
        "word",
    ]
    data = [(n, "".join(rng.choices(fragments, k=60))) for n in range(300)]
    data += [(300, " ".join(f"a{chr(code)}b." for code in range(1, 0x400)))]
    data += [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, generate_text(1, 30_000)),
        *[(4, "a " * 15)] * 2,
    ]
    docs = with_extra_columns(
        spark.createDataFrame(data, DOCUMENT_SCHEMA), "length", "piece"
    )
    chunks_df = tokenize_and_chunk(docs, get_tokenizer_path(), 16, 0, word_by_word=True)
    assert Counter(rows(chunks_df)) == Counter(reference_chunks(data, 16))


def test_whitespace_preserving_tokenizer_requires_full_text_mode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, ["two  words"])
    assert rows(tokenize_and_chunk(docs, path, 2, 0)) == list(
        reference_chunks(docs.collect(), 2, path)
    )
    with pytest.raises(ValueError, match="word by word"):
        tokenize_and_chunk(docs, path, 2, 0, word_by_word=True)


def test_chunks_round_trip_through_packed_sequences(spark, many_partitions):
    data = [(n % 150, generate_text(n % 150, n % 50)) for n in range(200)] + [
        (None, None)
    ] * 100
    chunks_df = tokenize_and_chunk(
        spark.createDataFrame(data, DOCUMENT_SCHEMA), get_tokenizer_path(), 64, 0
    )
    packed_df = pack_pieces(chunks_df, 64)
    count_gapless_sequences(packed_df, 64)
    unpacked = [
        (doc_id, bytes(row.token_ids[4 * start : 4 * end]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    ]
    assert Counter(unpacked) == Counter(
        (chunk[0], chunk[-1]) for chunk in reference_chunks(data, 64)
    )


def test_chunks_with_invalid_length_get_null_assignments(spark):
    chunks_df = spark.createDataFrame([(None,), (0,), (9,), (4,), (4,)], "length int")
    packed_df = pack_pieces(
        with_extra_columns(chunks_df, "offset", "serial", "rank", "row"), 8
    )
    assert rows(packed_df, "length", "sequence_id", "offset", "rank") == [
        (None, None, None, "extra"),
        (0, None, None, "extra"),
        (4, 0, 0, "extra"),
        (4, 0, 4, "extra"),
        (9, None, None, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    chunks_df = tokenize_and_chunk(documents(spark, []), get_tokenizer_path(), 8, 0)
    assert pack_pieces(chunks_df, 8).collect() == []


def test_query_packing_is_near_optimal(spark, medium_dir):
    data = [(doc["doc_id"], doc["text"]) for doc in read_table(medium_dir, "documents")]
    expected = sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(data, 2048)
    )
    packed_df = sequence_packing(spark, medium_dir)
    assert (
        rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    assert (
        count_gapless_sequences(packed_df, 2048)
        <= sum(chunk[3] for chunk in expected) / 2048 + 2
    )
