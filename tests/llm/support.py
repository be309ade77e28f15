"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb

from starmart.llm.queries import get_reference_sql
from tests.support import read_table, rows

DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def documents(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_extra_columns(df, *names):
    """Add the named columns, plus two edge cases: a dotted column name and a map column."""
    extra_exprs = [f"'extra' AS `{name}`" for name in (*names, "a.b")]
    return df.selectExpr("*", *extra_exprs, "map('k', 1) AS attributes")


def held_out_accuracy(predictions, data_dir, label_col):
    labels = {row["doc_id"]: row[label_col] for row in read_table(data_dir, "labels")}
    predicted_rows = predictions.collect()
    assert len(predicted_rows) == len(read_table(data_dir, "documents"))
    assert all(0 <= row.score <= 1 for row in predicted_rows)
    eval_rows = [row for row in predicted_rows if row.held_out and row.doc_id in labels]
    return sum(row.predicted == labels[row.doc_id] for row in eval_rows) / len(
        eval_rows
    )


def assert_matches_sql(spark, query, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = connection.sql(get_reference_sql(query)).to_arrow_table()
    result = query(spark, data_dir)
    assert result.dtypes == spark.createDataFrame(expected).dtypes
    assert rows(result) == sorted(tuple(row.values()) for row in expected.to_pylist())
