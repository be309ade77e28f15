"""Holdout splitting and sampling of labeled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit

from starmart.functions.draws import KeyedRandom
from starmart.llm.rows import text_or_empty
from starmart.operators.keys import top_n_per_key

N_FOLDS = 5


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % N_FOLDS == 0, lit(False))


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample at most `max_rows` rows, selected and ordered by a hash of `key`.

    Large tables are prefiltered so that each task does not emit `max_rows` rows of its own.
    """
    random_value = KeyedRandom(seed, key).fraction("sample")
    sample_fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(random_value < sample_fraction)
        .orderBy(random_value, key)
        .limit(max_rows)
    )


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` (0 or 1) for at most `max_rows` non-holdout documents.

    Null labels and ids are skipped. Duplicate ids are reduced to their highest label and one of
    their texts. Null texts are treated as empty.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col(label_col).isNotNull() & ~is_held_out()
    )
    binary_label = (col(label_col).cast("int") > 0).cast("int")
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max(binary_label).alias("label")
    )
    sampled_labels = broadcast(bounded_sample(deduplicated_labels, "doc_id", max_rows))
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return top_n_per_key(examples, ["doc_id"], ["text"], 1).drop("position")
