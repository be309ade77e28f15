"""Queries that run each operator with production settings on the full tables in a directory."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_sort,
    col,
    crc32,
    get,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from starmart.llm import settings
from starmart.llm.exact_search import exact_top_k
from starmart.llm.extraction import extract_main_text
from starmart.llm.licenses import scan_licenses
from starmart.llm.mixing import plan_mix
from starmart.llm.packing import pack_pieces
from starmart.llm.permutation_index import PermutationIndex
from starmart.llm.quality import fit_quality_model, score_quality
from starmart.llm.rows import split_words
from starmart.llm.simhash import group_near_duplicates
from starmart.llm.substrings import remove_duplicate_spans
from starmart.llm.tokens import tokenize_and_chunk
from starmart.llm.toxicity import fit_toxicity_model, score_toxicity
from starmart.llm.training import is_held_out


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet without transforming it."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def get_reference_sql(query: Callable) -> str | None:
    """Return the DuckDB reference SQL for `query`, or `None` if it has no SQL equivalent."""
    sql_file = files(__package__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a hash of the remaining words."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    deduplicated = remove_duplicate_spans(docs, settings.MIN_REPEAT_WORDS).withColumn(
        "kept", split_words()
    )
    return deduplicated.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    groups = group_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE
    )
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_toxicity_model(docs, read_table(spark, source_dir, "labels"))
    return _select_predictions(score_toxicity(docs, model), settings.TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document for quality with a model trained without the held-out labels."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, source_dir, "labels"))
    return _select_predictions(score_quality(docs, model), settings.QUALITY_THRESHOLD)


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks of `token_ids`, each with a checksum in `ids_crc32`."""
    chunks = tokenize_and_chunk(
        docs,
        settings.get_tokenizer_path(),
        settings.SEQUENCE_TOKENS,
        settings.END_OF_DOCUMENT_ID,
        word_by_word=True,
    )
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def sequence_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document chunk's token checksum and its position in a training sequence."""
    chunks = build_training_pieces(read_table(spark, source_dir, "documents"))
    return pack_pieces(chunks.drop("token_ids"), settings.SEQUENCE_TOKENS)


def approximate_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours for each `vec_id` divisible by 20."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def exact_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 neighbours by integer inner product for each `vec_id` divisible by 100."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return exact_top_k(
        embeddings, embeddings.filter("vec_id % 100 = 0"), k=10, scale=1024
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(read_table(spark, source_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's licences and the location of the match with the highest coverage."""
    scanned_docs = scan_licenses(read_table(spark, source_dir, "documents"))
    coverages = col("licenses.coverage")
    best_match = get(
        "licenses", (array_position(coverages, array_max(coverages)) - 1).cast("int")
    )
    return scanned_docs.withColumn("best", best_match).select(
        "doc_id",
        "best.*",
        size("licenses").alias("n_matches"),
        array_join(array_sort(array_distinct("licenses.license")), " ").alias(
            "licenses"
        ),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its word count in the mix."""
    docs = read_table(spark, source_dir, "documents")
    plan = plan_mix(
        docs, settings.SOURCE_WEIGHTS, settings.MIX_VOLUME, settings.MAX_COPIES
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
