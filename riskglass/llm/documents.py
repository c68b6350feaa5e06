"""Shared schema conventions and helpers for document DataFrames.

A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty.
Results are keyed by id and text hash, so rows with duplicate or null ids never get each other's
results. Other columns are packed into one struct during processing to avoid name collisions with
an operator's intermediate columns. A result column replaces an input column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskglass.operators.joins import broadcast_if_small

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_COLUMNS = ("doc_id", "text_hash")
ROW_COLUMN = "row"


def extract_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return extract_matches(text, WORD_PATTERN)


def lines(text: Column | str) -> Column:
    return F.split(null_to_empty(text), "\n")


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the document key, the text (empty if null) and any extra columns."""
    return docs.select(*_key(), null_to_empty("text").alias("text"), *extra_columns)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and pack all input columns into the ``row`` struct."""
    return docs.select(*_key(), F.struct("*").alias(ROW_COLUMN))


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Restore the packed columns in order, replacing or appending the result columns by name."""
    columns = [
        results.pop(name.lower(), F.col(ROW_COLUMN)[name]).alias(name)
        for name in packed.schema[ROW_COLUMN].dataType.names
    ]
    return packed.select(
        *columns, *[result.alias(name) for name, result in results.items()]
    )


def join_on_doc_key(df: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join ``results`` on the document key, using null-safe equality.

    ``results`` must be materialised and have one row per key. It is broadcast if small enough,
    which avoids shuffling the texts.
    """
    key_aliases = {name: f"found_{name}" for name in DOC_KEY_COLUMNS}
    join_conditions = [
        F.col(left_key).eqNullSafe(F.col(right_key))
        for left_key, right_key in key_aliases.items()
    ]
    aliased_results = broadcast_if_small(results).withColumnsRenamed(key_aliases)
    return df.join(aliased_results, join_conditions, how).drop(*key_aliases.values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so downstream filters do not recompute them."""
    new_columns = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(new_columns)))


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _key() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
    ]
