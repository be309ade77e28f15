"""Key-based deduplication, aggregation and membership lookups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    min_by,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starmart.functions import ColumnOrName
from starmart.runtime.scratch import materialize, materialize_and_count, release

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
MAX_FILTER_WORDS = 1 << 22

# Maximum number of words broadcast for an id set or for a Bloom filter of duplicate keys.
MAX_SET_WORDS = 1 << 21

# Hash bits used for the initial key comparison. With a billion keys, about 0.1% collide.
_DIGEST_BITS = 40


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `position`.

    Spark applies the limit in every task before the shuffle, which reduces skew from hot keys.
    """
    position = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= limit)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the entire row that sorts first by `order`.

    `order` columns must be non-null, and rows that tie on `key` and `order` must be identical.
    """
    if len(order) > 1:
        return top_n_per_key(rows, key, order, 1).drop("position")
    if not order:
        return rows.distinct()
    # A single ordering column allows a hash aggregate, avoiding the two sorts of a window.
    first_values = [
        min_by(name, order[0]).alias(name) for name in rows.columns if name not in key
    ]
    return rows.groupBy(*key).agg(*first_values).select(*rows.columns)


def split_repeats(
    rows: DataFrame, key: Sequence[str], is_cached: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those with a definitely unique `key` and the duplicate candidates.

    All rows of a key end up on the same side. Only a short hash of each key is shuffled. Duplicate
    hashes go into a bounded-size Bloom filter, so many duplicates cause more false positives but no
    false negatives. `rows` is evaluated once for the filter and once per output, so it should be
    cheap to read. If there are no duplicates, the scan for the candidates is skipped.

    Pass `is_cached` if `rows` is cached. Spark does not reuse shuffles of cached data and would
    build the filter once per output, so the filter is materialized in scratch storage instead.
    """
    digest = shiftrightunsigned(xxhash64(*key), 64 - _DIGEST_BITS)
    duplicate_digests = rows.groupBy(digest.alias("digest")).count().filter("count > 1")
    bloom = _build_bitmap(
        duplicate_digests, *_bloom_position(xxhash64("digest"), MAX_SET_WORDS)
    )
    if is_cached:
        bloom = materialize(bloom)
    return _split_by_bitmap(
        rows, bloom, *_bloom_position(xxhash64(digest), MAX_SET_WORDS)
    )


def split_repeated_ids(rows: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split like `split_repeats` on an integer id that should be unique, shuffling only bitmaps.

    A word with more rows than set bits contains a duplicate, so all of its rows become candidates.
    """
    word, bit = bitmap_position(column)
    n_duplicates = count("*") - coalesce(bit_count(bit_or(bit)), lit(0))
    duplicate_words = (
        rows.groupBy(word.alias("word"))
        .agg(n_duplicates.alias("surplus"))
        .filter("surplus > 0")
    )
    bloom = _build_bitmap(
        duplicate_words, *_bloom_position(xxhash64("word"), MAX_SET_WORDS)
    )
    return _split_by_bitmap(
        rows, bloom, *_bloom_position(xxhash64(word), MAX_SET_WORDS)
    )


def deduplicate_mostly_unique(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    stored: DataFrame | None = None,
    is_cached: bool = False,
) -> DataFrame:
    """Deduplicate a mostly unique key like `first_per_key`, excluding keys already in `stored`.

    Only duplicate candidates are shuffled. See `split_repeats` for `is_cached`.
    """
    if stored is None:
        unique, candidates = split_repeats(rows, key, is_cached)
    else:
        combined = union_all([rows, stored.selectExpr(*key, "true AS _stored")])
        splits = split_repeats(combined, key, is_cached)
        unique, candidates = (
            df.filter("_stored IS NULL").drop("_stored") for df in splits
        )
        candidates = candidates.join(
            splits[1].filter("_stored").select(*key), list(key), "left_anti"
        )
    return unique.unionByName(first_per_key(candidates, key, order))


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a table that may have skewed keys.

    This replaces a window aggregate, which would send a hot key to a single task. Adaptive query
    execution (AQE) splits a skewed join only if both sides come directly from a shuffle. Also
    grouping by the key's hash stops the join from reusing the aggregate's partitioning, which keeps
    it eligible.
    """
    return (
        rows.groupBy(*key, xxhash64(*key).alias("_hash")).agg(*aggregates).drop("_hash")
    )


def flag_existing_keys(
    rows: DataFrame, column: str, parent_ids: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if `column` exists in `parent_ids`, a single column of unique values."""
    parents = parent_ids.toDF(column).withColumn(flag_col, lit(True))
    return rows.join(parents, column, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def bitmap_position(column: str) -> tuple[Column, Column]:
    """Return the word index and bit mask that represent an integer in a bitmap."""
    value = col(column).cast("long")
    return shiftright(value, 6), _bit_mask(value)


class IdSet:
    """An exact set of integer ids for membership lookups that avoid shuffling the probed rows.

    Adjacent ids are packed into 64-bit words, which are broadcast. If the ids take more than
    `max_words` words, lookups fall back to a regular join.

    With `keep`, the words stay in scratch storage until the application ends, so the ids are read
    once for all lookups. To skip that read too, pass `bitmaps`: precomputed `_word` and `_bits`
    rows whose union equals `ids`.
    """

    def __init__(
        self,
        ids: DataFrame,
        max_words: int = MAX_SET_WORDS,
        keep: bool = False,
        bitmaps: DataFrame | None = None,
    ):
        self._ids = ids.toDF("id")
        if bitmaps is None:
            words = _build_bitmap(self._ids, *bitmap_position("id"))
        else:
            words = _build_bitmap(bitmaps, col("_word"), col("_bits"))
        self._words, n_words = (
            materialize_and_count(words) if keep else (words, words.count())
        )
        self._fits = n_words <= max_words
        if not self._fits:
            release(self._words)

    def flag(self, rows: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add `flag_col`, true if the value of `column` is in the set."""
        if self._fits:
            return _flag_bitmap_matches(
                rows, self._words, *bitmap_position(column), flag_col
            )
        ids = aggregate_by_key(self._ids, ["id"], count("*")).select("id")
        return flag_existing_keys(rows, column, ids, flag_col).select(
            *rows.columns, flag_col
        )


def _bit_mask(value: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def _bloom_position(digest: Column, n_words: int) -> tuple[Column, Column]:
    mask1, mask2, mask3 = (_bit_mask(shiftright(digest, shift)) for shift in (0, 6, 12))
    word = pmod(shiftright(digest, 18), lit(n_words))
    return word, mask1.bitwiseOR(mask2).bitwiseOR(mask3)


def _build_bitmap(rows: DataFrame, word: Column, bits: Column) -> DataFrame:
    return rows.groupBy(word.alias("_word")).agg(bit_or(bits).alias("_bits"))


def _flag_bitmap_matches(
    rows: DataFrame, bitmap: DataFrame, word: Column, bits: Column, flag_col: str
) -> DataFrame:
    joined = rows.join(broadcast(bitmap), word == col("_word"), "left")
    is_set = col("_bits").bitwiseAND(bits).eqNullSafe(coalesce(bits, lit(-1)))
    return joined.withColumn(flag_col, is_set).drop("_word", "_bits")


def probably_among(rows: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Return the rows that match `keys`, plus some false positives, without shuffling `rows`.

    The keys are hashed into a bounded-size Bloom filter, setting three bits of one word per key.
    Exceeding the filter's capacity raises the false positive rate but never drops a match.
    """
    bloom, word, bits = _build_bloom_filter(rows, keys, n_keys)
    return rows.join(broadcast(bloom), _has_bits_set(word, bits), "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into definite non-matches and possible matches (see `probably_among`)."""
    return _split_by_bitmap(rows, *_build_bloom_filter(rows, keys, n_keys))


def bloom_anti_join(rows: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Anti join `rows` with `keys`, shuffling only the rows that may match."""
    unmatched, candidates = split_by_bloom_filter(rows, keys, n_keys)
    return unmatched.unionByName(candidates.join(keys, keys.columns, "left_anti"))


def select_smaller_side_keys(
    left: DataFrame, right: DataFrame, group: str
) -> DataFrame:
    """Return the smaller side's keys for each value of `group`, a superset of the shared keys.

    `group` is a low-cardinality column of the key, such as its day. The keys are not shuffled.
    """
    combined = union_all(
        [left.withColumn("_side", lit(1)), right.withColumn("_side", lit(-1))]
    )
    smaller_side = combined.groupBy(group).agg(
        when(F.sum("_side") > 0, -1).otherwise(1).alias("_side")
    )
    return combined.join(broadcast(smaller_side), [group, "_side"], "left_semi").select(
        left.columns
    )


def _has_bits_set(word: Column, bits: Column) -> Column:
    return (word == col("_word")) & (col("_bits").bitwiseAND(bits) == bits)


def _split_by_bitmap(
    rows: DataFrame, bloom: DataFrame, word: Column, bits: Column
) -> tuple[DataFrame, DataFrame]:
    # If the filter is empty, AQE eliminates the semi join along with its scan of `rows`.
    bloom = broadcast(bloom)
    is_set = _has_bits_set(word, bits)
    return rows.join(bloom, is_set, "left_anti"), rows.join(bloom, is_set, "left_semi")


def _build_bloom_filter(
    rows: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, Column, Column]:
    word, bits = _bloom_position(
        xxhash64(*keys.columns), min(n_keys // 4 + 1, MAX_FILTER_WORDS)
    )
    cast_keys = keys.withColumns(
        {c: keys[c].cast(rows.schema[c].dataType) for c in keys.columns}
    )
    return _build_bitmap(cast_keys, word, bits), word, bits


def next_id(rows: DataFrame, column: str) -> Column:
    """Return the maximum of `column` plus one, or 1 for an empty table, as a scalar subquery."""
    return rows.select(coalesce(F.max(column), lit(0)) + 1).scalar()
