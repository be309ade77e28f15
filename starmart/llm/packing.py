"""Bin-packs document pieces into as few training sequences as possible, without splitting them.

Only the length histogram, with at most one row per possible length, is collected to the driver. The
packing plan built from it assigns a slot to the nth piece of each length, so a piece's placement
depends only on its rank. Ranks are computed with a distributed sort.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from starmart.llm.configurations import PackingPlan, plan_sequences
from starmart.llm.rows import nest_rows, content_hash, unnest_rows
from starmart.operators.ordering import add_row_numbers
from starmart.runtime.scratch import materialize


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add `sequence_id` (consecutive from 0) and `offset` columns based on each row's `length`.

    The pieces in a sequence are contiguous from offset 0, and their total length is at most
    `capacity`. Every row gets its own slot, including duplicates. Pieces of equal length are
    ordered by row hash, so the result is deterministic. Rows whose length is null, below 1 or above
    `capacity` cannot be packed and get nulls. Other columns are preserved, but existing
    `sequence_id` and `offset` columns are replaced.
    """
    length = when(col("length").between(1, capacity), col("length")).alias("length")
    row_id = monotonically_increasing_id().alias("serial")
    nested = nest_rows(pieces, length, content_hash(pieces).alias("content"), row_id)
    materialized = materialize(nested, compression="zstd")
    packable = materialized.drop("row").filter("length IS NOT NULL")

    histogram = np.zeros(capacity + 1, np.int64)
    for piece_length, n_pieces in packable.groupBy("length").count().collect():
        histogram[piece_length] = n_pieces
    ranked = add_row_numbers(packable, ["length", "content", "serial"], "rank", start=0)
    placements = ranked.select(
        "serial", _locate_piece(plan_sequences(histogram, seed), "rank").alias("place")
    )
    packed = materialized.select("serial", "row").join(placements, "serial", "left")
    return unnest_rows(packed, sequence_id="place.sequence_id", offset="place.offset")


def _locate_piece(plan: PackingPlan, rank_col: str) -> Column:
    """Map a piece's rank in length order to its sequence ID and offset."""
    # A run covers all slots of one length across the sequences that share a configuration.
    runs, n_sequences = [], 0
    for configuration, n_repeats in sorted(plan.items()):
        offset = 0
        for length, n_slots in configuration:
            runs.append((length, n_sequences, offset, n_slots, n_slots * n_repeats))
            offset += length * n_slots
        n_sequences += n_repeats
    run_table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    first_ranks = np.cumsum(run_table[:, -1]) - run_table[:, -1]

    @arrow_udf("sequence_id long, offset long")
    def assign_slots(ranks: pa.Array) -> pa.Array:
        run_idx = np.searchsorted(first_ranks, ranks.to_numpy(), side="right") - 1
        length, first_sequence, offset, n_slots, _ = run_table[run_idx].T
        sequence_idx, slot_idx = np.divmod(
            ranks.to_numpy() - first_ranks[run_idx], n_slots
        )
        columns = [first_sequence + sequence_idx, offset + slot_idx * length]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return assign_slots(rank_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences.

    Returns `sequence_id`, `token_ids`, `doc_ids` and `offsets` for each sequence.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .filter("sequence_id IS NOT NULL")
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
