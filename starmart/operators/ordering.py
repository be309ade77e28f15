"""Row numbers, running aggregates, ranks and as-of joins over tables or groups of any size.

A regular window processes each group in a single task. These operators instead range-partition the
table, compute within each partition, and carry one summary row per partition over to the next.
Partition bounds are sampled, so the partitioned table is materialized before it is read twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    last,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from starmart.functions import ColumnOrName, as_column
from starmart.operators.keys import union_all
from starmart.runtime.scratch import materialize


def _range_partition(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    return df.repartitionByRange(*order).withColumn("_slice", spark_partition_id())


def add_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], name: str, start: Column | int = 1
) -> DataFrame:
    """Add column `name` with consecutive row numbers from `start`, sorted by `order`."""
    return _number_across_partitions(
        _range_partition(df, order).sortWithinPartitions(*order), name, start
    )


def add_record_numbers(records: DataFrame, name: str) -> DataFrame:
    """Add column `name`, numbering records from 1 by file and then by position in the file.

    `records` must be read directly from files in a non-splittable format, such as multi-line CSV.
    """
    path = col("_metadata.file_path")
    file_order = struct(length(path).alias("length"), path.alias("path"))
    return _number_across_partitions(records.withColumn("_slice", file_order), name, 1)


def _number_across_partitions(
    partitioned: DataFrame, name: str, start: Column | int
) -> DataFrame:
    columns = partitioned.drop("_slice").columns
    partitioned = materialize(
        partitioned.withColumn("_serial", monotonically_increasing_id())
    )

    # One row per partition, so the window and the broadcast are bounded by the number of tasks.
    sizes = partitioned.groupBy("_slice").agg(
        count("*").alias("n"), F.min("_serial").alias("first")
    )
    rows_before = F.sum("n").over(Window.orderBy("_slice")) - col("n")
    offsets = sizes.select("_slice", (rows_before - col("first")).alias("_shift"))

    row_number = col("_serial") + col("_shift") + start
    return partitioned.join(broadcast(offsets), "_slice").select(
        *columns, row_number.alias(name)
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group. `merge` combines the results of adjacent row ranges."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def preceding_sum(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the sum over the preceding rows, or 0 if there are none."""
    zero = lit(0)
    return RunningAggregate(
        as_column(value), F.sum, lambda a, b: coalesce(a, zero) + coalesce(b, zero)
    )


def last_preceding_value(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the last non-null value among the preceding rows."""
    return RunningAggregate(
        as_column(value), lambda c: last(c, True), lambda a, b: coalesce(b, a)
    )


def with_running_columns(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add `columns`, each aggregated over the preceding rows of the same `group` in `order`.

    The group columns must be non-null. With no group columns, the whole table is one group.
    """
    local_window = Window.partitionBy(*group, "_slice").orderBy(*order)
    preceding = local_window.rowsBetween(Window.unboundedPreceding, -1)
    partials = materialize(
        _range_partition(df, [*group, *order]).select(
            "*",
            *(
                agg.aggregate(agg.value).over(preceding).alias(name)
                for name, agg in columns.items()
            ),
            lead("_slice").over(local_window).isNull().alias("_ends_piece"),
        )
    )
    carryover = broadcast(_compute_partition_carryover(partials, group, columns))
    return partials.join(carryover, ["_slice", *group], "left").select(
        *df.columns,
        *(
            agg.merge(col(f"_{name}"), col(name)).alias(name)
            for name, agg in columns.items()
        ),
    )


def _compute_partition_carryover(
    partials: DataFrame, group: Sequence[str], columns: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the aggregate values carried into each partition from the preceding ones.

    Only a partition's last group can continue into the next, so there is one row per partition.
    """
    final_values = [
        agg.merge(col(name), agg.value).alias(name) for name, agg in columns.items()
    ]
    last_groups = (
        partials.filter("_ends_piece")
        .groupBy("_slice")
        .agg(F.max(struct(*group, *final_values)).alias("tail"))
        .select("_slice", "tail.*")
    )
    cumulative_window = Window.partitionBy(*group).orderBy("_slice")
    return last_groups.select(
        lead("_slice").over(Window.orderBy("_slice")).alias("_next_slice"),
        *group,
        *(
            agg.aggregate(col(n)).over(cumulative_window).alias(f"_{n}")
            for n, agg in columns.items()
        ),
    ).withColumnRenamed("_next_slice", "_slice")


def rank_descending(
    df: DataFrame, group: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add rank column `name`: 1 plus the number of rows in the group with a greater `value`."""
    df = materialize(df)
    value_counts = df.groupBy(*group, value).count()
    ranks = with_running_columns(
        value_counts, group, [desc(value)], above=preceding_sum("count")
    ).select(*group, value, (col("above") + 1).alias(name))
    return df.join(ranks, [*group, value]).select(*df.columns, name)


def asof_join_forward(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add struct `name` to each `left` row, holding the next `right` row with the same key.

    Both sides must have the `key` and `order` columns. Nulls in `order` sort first, and ties do not
    match. `name` is null if there is no later row. No candidate pairs are generated.
    """
    combined = union_all(
        [
            left.withColumn("_spread", xxhash64(*left.columns)),
            right.select(
                *key, *order, struct(*right.drop(*key).columns).alias("_right")
            ),
        ]
    )
    # In descending order, a left row precedes the right rows it ties with, whose `_spread` is null.
    descending = [desc_nulls_last(column) for column in (*order, "_spread")]
    matched = with_running_columns(
        combined, key, descending, **{name: last_preceding_value("_right")}
    )
    return matched.filter(col("_spread").isNotNull()).select(*left.columns, name)
