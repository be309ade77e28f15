"""An exact edit-distance self-join that avoids all-pairs comparison within a group.

Each text is split into segments. Two edits affect at most two segments, so any text within two
edits contains all the others unchanged and shifted by at most two positions. A *signature* is a
text with two segments omitted. Each text is indexed under its own signatures and probes for those
that a match of equal or shorter length would have. Only texts that share a signature are compared.
This extends the partition filter of Pass-Join (Li, Deng, Wang and Feng, VLDB 2011): larger groups
get more segments, so their signatures omit less and stay selective.

Texts that differ only within two segments all share a signature. Such an oversized bucket is not
compared pairwise either: its omitted substrings form a new group, searched in the next iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bool_and,
    bool_or,
    ceil,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    log,
    reverse,
    sequence,
    split,
    struct,
    xxhash64,
    zip_with,
)

from starmart.operators.keys import aggregate_by_key, union_all
from starmart.runtime.scratch import replace_materialized, materialize
from starmart.runtime.session import repartition_evenly

MAX_EDIT_DISTANCE = 2

# Possible length changes of the two edited segments after two edits, if the text does not shrink.
_SEGMENT_LENGTH_DELTAS = (
    (0, 0),
    (1, -1),
    (-1, 1),
    (1, 0),
    (0, 1),
    (1, 1),
    (2, 0),
    (0, 2),
)

# A group gets one more segment each time its size grows by this factor.
_BUCKET_SKEW_FACTOR = 4.0

# Maximum number of texts that a single probe is compared with.
MAX_BUCKET_SIZE = 8

_BUCKET_KEY = ["group_id", "signature"]


def find_similar_pairs(
    texts: DataFrame, group: Sequence[str], max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return `id_a` < `id_b` and `distance` for texts in the same group at most two edits apart.

    `texts` has a unique `id` and a `text`. An edit inserts, deletes or replaces one code point.
    """
    sizes = aggregate_by_key(
        texts, group, F.min("id").alias("group_id"), count("*").alias("n")
    )
    grouped = texts.join(sizes.filter("n > 1"), list(group))
    records = materialize(grouped.select("group_id", "id", "text"))
    pairs = generate_candidate_pairs(records, max_bucket_size).distinct()
    for side in "ab":
        renamed = records.toDF(f"group_{side}", f"id_{side}", f"text_{side}")
        pairs = pairs.join(renamed, f"id_{side}")
    distance = levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE).alias("distance")
    return (
        pairs.filter("group_a = group_b")
        .select("id_a", "id_b", distance)
        .filter("distance >= 0")
    )


def generate_candidate_pairs(
    records: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return `id_a` < `id_b` for each signature match between `records`, including duplicates."""
    records = records.withColumns({"files": lit(True), "seeks": lit(True)})
    candidates = []
    while True:
        records = repartition_evenly(
            replace_materialized(records, _strip_common_affixes(records))
        )
        indexed = _compute_signatures(
            records.filter("files"), _SEGMENT_LENGTH_DELTAS[:1]
        )
        probes = _compute_signatures(records.filter("seeks"), _SEGMENT_LENGTH_DELTAS)
        # If at most two characters are omitted, all texts in the bucket match each other anyway.
        sizes = (
            indexed.filter(F.length("text") > MAX_EDIT_DISTANCE)
            .groupBy(*_BUCKET_KEY)
            .count()
        )
        oversized = materialize(sizes.filter(col("count") > max_bucket_size))
        within_limit = indexed.join(oversized, _BUCKET_KEY, "anti").withColumnRenamed(
            "id", "other_id"
        )
        # Force a sort-merge join: Spark estimates the size of the signatures from the far fewer
        # input texts and would otherwise broadcast them.
        candidates.append(
            within_limit.join(probes.hint("merge"), _BUCKET_KEY).select(
                "id", "other_id"
            )
        )
        if oversized.isEmpty():
            break
        sides = [
            indexed.withColumn("files", lit(True)),
            probes.withColumn("files", lit(False)),
        ]
        records = materialize(
            union_all(sides)
            .join(oversized, _BUCKET_KEY, "semi")
            .groupBy(xxhash64(*_BUCKET_KEY).alias("group_id"), "id", "text")
            .agg(bool_or("files").alias("files"), (~bool_and("files")).alias("seeks"))
        )
    pairs = union_all(candidates).filter("id != other_id")
    return pairs.select(least(*pairs.columns), greatest(*pairs.columns)).toDF(
        "id_a", "id_b"
    )


def _strip_common_affixes(records: DataFrame) -> DataFrame:
    """Add `n_segments` and strip each group's common prefix and suffix. No edit distance grows."""

    def common_prefix_length(text: Column) -> Column:
        min_chars, max_chars = (split(agg_fn(text), "") for agg_fn in (F.min, F.max))
        char_matches = zip_with(min_chars, max_chars, lambda a, b: a.eqNullSafe(b))
        return array_position(array_append(char_matches, False), False).cast("int") - 1

    log_group_size = ceil(log(_BUCKET_SKEW_FACTOR, count("*"))).cast("int")
    group_stats = aggregate_by_key(
        records,
        ["group_id"],
        greatest(log_group_size, lit(MAX_EDIT_DISTANCE + 1)).alias("n_segments"),
        common_prefix_length(col("text")).alias("head"),
        common_prefix_length(reverse("text")).alias("tail"),
    )
    stripped = col("text").substr(
        col("head") + 1, F.length("text") - col("head") - col("tail")
    )
    return (
        records.join(group_stats, "group_id")
        .withColumn("text", stripped)
        .drop("head", "tail")
    )


def _compute_signatures(
    records: DataFrame, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Hash each text without segments `i` < `j`, assuming their lengths changed by `di` and `dj`.

    `text` is replaced with the omitted segments.
    """
    i, j, di, dj, length = map(col, ("i", "j", "di", "dj", "length"))

    def segment_start(segment: Column) -> Column:
        return floor(segment * length / col("n_segments")).cast("int")

    def substring(start: Column, end: Column, offset: Column | int) -> Column:
        return col("text").substr(start + offset + 1, end - start)

    delta_structs = (
        struct(lit(a).alias("di"), lit(b).alias("dj")) for a, b in length_deltas
    )
    signature = xxhash64(
        length,
        i,
        j,
        substring(lit(0), segment_start(i), 0),
        substring(segment_start(i + 1), segment_start(j), di),
        substring(segment_start(j + 1), length, di + dj),
    )
    omitted = concat(
        substring(segment_start(i), segment_start(i + 1) + di, 0),
        substring(segment_start(j), segment_start(j + 1) + dj, di),
    )
    return (
        records.withColumn("j", explode(sequence(lit(1), col("n_segments") - 1)))
        .withColumn("i", explode(sequence(lit(0), j - 1)))
        .select("*", inline(array(*delta_structs)))
        .withColumn("length", F.length("text") - di - dj)
        .select("group_id", signature.alias("signature"), "id", omitted.alias("text"))
    )
