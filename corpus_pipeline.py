"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last preserves the input columns, regardless of their names. Empty input produces
empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starmart.llm import settings
from starmart.llm.mixing import mix_sources
from starmart.llm.packing import pack_pieces
from starmart.llm.queries import read_table, build_training_pieces
from starmart.llm.rows import nest_rows, unnest_rows
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.substrings import remove_duplicate_spans
from starmart.llm.toxicity import drop_toxic, fit_toxicity_model
from starmart.runtime.paths import OwnedFolder, SharedPath
from starmart.runtime.scratch import replace_materialized
from starmart.runtime.session import use_write_settings


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in `sf_dir`.

    Documents with no words are kept.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(
        docs, fit_toxicity_model(*training_tables), settings.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    Documents with no words form a single cluster.
    """
    return drop_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, and update `n_chars` on modified rows.

    A document is dropped if all its words are removed. All others are kept, including those with a
    null text or id.
    """
    row_without_text = col("row").withField("text", lit(""))
    nested_df = nest_rows(docs, "doc_id", "text").withColumn("row", row_without_text)
    deduped_df = remove_duplicate_spans(nested_df, settings.MIN_REPEAT_WORDS)
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast("long")
        updates["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            col("row.n_chars")
        )
    return unnest_rows(deduped_df.filter("n_removed = 0 OR text != ''"), **updates)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to match the source weights. Drop documents with no words."""
    return mix_sources(
        docs, settings.SOURCE_WEIGHTS, settings.MIX_VOLUME, settings.MAX_COPIES
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with `token_ids` and position.

    Every copy of a document is packed.
    """
    return pack_pieces(build_training_pieces(docs), settings.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run all stages like `run`, checkpointing each stage's output to `output_dir/<stage name>`.

    A stage's directory is published only once fully written, and stages that already have one are
    skipped, so rerunning after a failure resumes from the last completed stage. Use a different
    `output_dir` for different input.
    """
    output_path = SharedPath(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (output_path / name).exists():
            stage_df = stage(spark, docs, sf_dir)
            staging_dir = OwnedFolder(output_path / "_staging")
            with use_write_settings(spark):
                stage_df.write.mode("append").parquet(staging_dir.uri)
            staging_dir.move_to(output_path / name)
        docs = spark.read.parquet((output_path / name).uri)
    return docs
