"""Record preparation: labelling, train/validation splits, deduplication and conflict resolution."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 12345
TRAIN_SHARE = 0.7


def binary_label(target: str) -> Column:
    """Return the target if it is 0 or 1, else null. Other codes mean the outcome is unknown."""
    return F.when(F.col(target).isin(0, 1), F.col(target).cast("int"))


def filter_labelled(records: DataFrame, target: str) -> DataFrame:
    """Keep the rows with a known outcome and add it as ``label``."""
    return records.filter(F.col(target).isin(0, 1)).withColumn(
        "label", F.col(target).cast("int")
    )


def has_both_classes(df: DataFrame) -> bool:
    """Return whether ``label`` contains both classes, as required to train a model."""
    return bool(df.select(F.min("label") < F.max("label")).first()[0])


def filter_train_split(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split_name") == "train")


def with_split(
    records: DataFrame,
    key: str = "id",
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name``, "train" or "valid", from a seeded hash of the key.

    Unlike ``randomSplit``, the assignment is independent of partitioning and of other rows, and an
    account never appears in both splits.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    # Hex digits sort in numeric order, so the first eight can be compared without parsing them.
    threshold = max(0, math.ceil(train_share * 2**32))
    is_train = digest < (f"{threshold:08x}" if threshold < 2**32 else "g")
    return records.withColumn(
        "split_name", F.when(is_train, "train").otherwise("valid")
    )


def split_counts(records: DataFrame, target: str) -> DataFrame:
    """Return row counts, account counts and the default rate for each ``split_name``."""
    label = binary_label(target)
    return records.groupBy("split_name").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count(label).alias("n_labelled"),
        F.count_if(label == 1).alias("positives"),
        F.avg(label).alias("default_rate"),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def append_rows(
    sources: Mapping[str, DataFrame], source_col: str = "source"
) -> DataFrame:
    """Union DataFrames, keeping duplicates and tagging each row with its source name."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in sources.items()
    )


def once_each(deliveries: DataFrame) -> DataFrame:
    """Deduplicate a table or stream on ``request_id``. Rows sharing an id are assumed identical."""
    if deliveries.isStreaming:
        # Streaming dropDuplicates alone would shuffle every duplicate of a request to one task.
        locally_deduped = deliveries.mapInArrow(_deduplicate_batches, deliveries.schema)
        return locally_deduped.dropDuplicates(["request_id"])
    # On wide rows this is twice as fast as dropDuplicates. Spark also applies the filter in each
    # task before the shuffle, so a heavily duplicated request does not cause skew.
    row_num = F.row_number().over(
        Window.partitionBy("request_id").orderBy("request_id")
    )
    return (
        deliveries.withColumn("_copy", row_num)
        .filter(F.col("_copy") == 1)
        .drop("_copy")
    )


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep reports where ``defaulted`` is 0 or 1. A request's maximum ``report`` is its outcome."""
    report = F.struct("reported_at", "defaulted").alias("report")
    return reports.filter(F.col("defaulted").isin(0, 1)).select("request_id", report)


def get_latest_outcomes(reports: DataFrame) -> DataFrame:
    """Return each request's ``label`` from its latest valid report. Timestamp ties resolve to 1."""
    latest = F.max("report")["defaulted"].alias("label")
    return filter_valid_reports(reports).groupBy("request_id").agg(latest)


def get_latest_bureau_scores(scores: DataFrame) -> DataFrame:
    """Return each account's latest valid score, highest on ties. Null timestamps sort as oldest."""
    valid = scores.filter(F.col("bureau_p").between(0, 1))
    latest = valid.groupBy("id").agg(
        F.max(F.struct("scored_at", "bureau_p")).alias("latest")
    )
    return latest.select(
        "id", "latest.bureau_p", F.to_date("latest.scored_at").alias("scored_day")
    )


def get_first_records(records: DataFrame, count: int = 1) -> DataFrame:
    """Return the records with the lowest ids, using the other columns as tie-breakers."""
    # Filtering on the maximum id lets the scan of the other columns skip nearly all row groups.
    max_id = records.select("id").orderBy("id").limit(count).agg(F.max("id")).first()[0]
    candidates = records.filter(F.col("id") <= max_id)
    return candidates.orderBy("id", *records.drop("id").columns).limit(count)


def select_records(records: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return records that have the lowest id or a ticket, once each, with their ticket counts."""
    ticket_counts = tickets.groupBy("id").agg(F.count("*").alias("tickets"))
    first_id = records.select(F.min("id")).scalar()
    return (
        records.join(ticket_counts, "id", "left")
        .withColumns(
            {"tickets": F.zeroifnull("tickets"), "is_first": F.col("id") == first_id}
        )
        .filter((F.col("tickets") > 0) | F.col("is_first"))
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if there are at most half as many partitions as cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["request_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
