"""Persistence of fitted model arrays as Parquet, on any file system that Spark can write to.

The files contain only numbers and strings, so loading a model cannot execute arbitrary code.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

_ARRAYS_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "shape": pa.list_(pa.int64()),
        "numbers": pa.list_(pa.float64()),
        "words": pa.list_(pa.string()),
    }
)


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write named numeric or string arrays to Parquet. Raises if `path` already exists."""
    rows = []
    for name, array in arrays.items():
        values = np.asarray(array)
        value_col = "words" if values.dtype.kind == "U" else "numbers"
        rows.append(
            {"name": name, "shape": values.shape, value_col: values.ravel().tolist()}
        )
    spark.createDataFrame(pa.Table.from_pylist(rows, _ARRAYS_SCHEMA)).write.parquet(
        path
    )


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays`. Numeric arrays are returned as float64."""
    return {
        row["name"]: np.array(row["words"] or row["numbers"]).reshape(row["shape"])
        for row in spark.read.parquet(path).toArrow().to_pylist()
    }
