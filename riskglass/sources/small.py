"""Collect small DataFrames, such as models and grids, under a row limit, or create them locally."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class SizeLimitError(ValueError):
    """Raised when data that must fit in a single process exceeds its size limit."""


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def collect_small(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``SizeLimitError`` rather than truncating beyond ``limit``."""
    rows = collect_if_small(df, limit)
    if rows is None:
        raise SizeLimitError(f"more than {limit:,} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow so Spark knows its size and reads it without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
