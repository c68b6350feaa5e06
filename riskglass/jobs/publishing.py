"""Idempotent, restartable jobs that publish scores and explanations as tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskglass.functions.columns import MAX_MONTHS, is_declined, month_of
from riskglass.models.base import Model
from riskglass.operators.records import append_rows, once_each
from riskglass.operators.scoring import score, score_models_wide, with_prediction
from riskglass.operators.shapley import PREFIX, contribution_table, explain
from riskglass.sources.folders import Folder, WorkingTable, checkpoint
from riskglass.sources.small import collect_small
from riskglass.sources.tables import PartitionedTable, Table, register_table


def publish_scores(
    requests_df: DataFrame,
    models: Mapping[str, Model],
    output: Folder,
    view: str = "published_scores",
) -> DataFrame:
    """Publish request scores partitioned by model and day, and register the table in the catalog.

    Republishing a model atomically overwrites its partition without affecting other models.
    """
    day = F.to_date("received_at").alias("received_day")
    scores_df = score_models_wide(requests_df, models)
    scores_df = checkpoint(
        scores_df.select("request_id", "id", day, *[f"{n}_p1" for n in models])
    )
    # Range partitioning produces few files per day while splitting days too large for one task.
    num_partitions = max(
        scores_df.rdd.getNumPartitions(), output.spark.sparkContext.defaultParallelism
    )
    scores_df = scores_df.repartitionByRange(
        num_partitions, "received_day", "request_id"
    )
    table = PartitionedTable(output, "model")
    for name in models:
        predictions_df = with_prediction(
            scores_df.withColumnRenamed(f"{name}_p1", "p1")
        )
        predictions_df = predictions_df.select(
            "request_id", "id", "received_day", "predict", "p0", "p1"
        )
        table.part(name).write(predictions_df, partition_by=["received_day"])
    register_table(table, view)
    return output.spark.table(view).selectExpr("model", "* EXCEPT (model)")


def release_scores(
    requests_df: DataFrame, model: Model, table: Table, table_name: str
) -> None:
    """Overwrite the table with one model's scores, readable by catalog name or by path."""
    day = F.to_date("received_at").alias("received_day")
    register_table(
        table.write(score(requests_df, model).select("request_id", "id", day, "p1")),
        table_name,
    )


def daily_report(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Aggregate released scores by day, reading them both via SQL and directly from Parquet."""
    dfs_by_access = {
        "name": spark.sql(f"SELECT * FROM {table_name}"),
        "folder": spark.read.parquet(path),
    }
    return (
        append_rows(dfs_by_access, "access")
        .groupBy("access", "received_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("request_id").alias("n_requests"),
            F.count_if(is_declined()).alias("declined"),
            F.avg("p1").alias("mean_p1"),
        )
    )


def maintain_scores(
    accounts_df: DataFrame, deliveries_df: DataFrame, model: Model, table: Table
) -> DataFrame:
    """Maintain one score per account from its latest request, falling back to the account register.

    The table is initialised from the register, then requests are upserted one month at a time.
    Progress is tracked, so a restart processes only unmerged months and months with new deliveries.
    """
    if not table.exists():
        initial_df = score(accounts_df, model).selectExpr(
            "id",
            "'register' AS source",
            "bigint(NULL) AS request_id",
            "CAST(NULL AS timestamp_ntz) AS requested_at",
            "p1",
            "true AS in_register",
        )
        table.upsert(initial_df, ["id"], {})

    def get_latest_scores(pending_df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("requested_at", "request_id", "p1")).alias("latest")
        return score(pending_df, model).groupBy("month", "id").agg(latest)

    merged_counts = table.progress()
    # Nulls sort first, so any request is newer than a register row or a missing row.
    is_newer = F.struct("latest.requested_at", "latest.request_id") > F.struct(
        "requested_at", "request_id"
    )
    valid_df = deliveries_df.dropna(subset=["id", "requested_at"])
    for month, count, batch_df in _iter_pending_months(
        valid_df, merged_counts.get, get_latest_scores
    ):
        updates_df = (
            batch_df.join(table.look_up(batch_df), "id", "left")
            .filter(is_newer)
            .selectExpr(
                "id",
                "'request' AS source",
                "latest.request_id",
                "latest.requested_at",
                "latest.p1",
                "coalesce(in_register, false) AS in_register",
            )
        )
        merged_counts[month] = count
        table.upsert(updates_df, ["id"], merged_counts)
    return table.read()


def backfill_contributions(
    deliveries_df: DataFrame, model: Model, output: Folder
) -> DataFrame:
    """Backfill each request's contributions into an archive partitioned by month and return it.

    A month's completion is committed together with its files. A restart skips completed months
    and reprocesses any that were partially written or have new deliveries.
    """
    archive = PartitionedTable(output, "month")

    def compute_contributions(df: DataFrame) -> DataFrame:
        return contribution_table(explain(df, model), model, keep=["request_id", "id"])

    def get_archived_count(month: str) -> int | None:
        return archive.part(month).progress().get("deliveries")

    for month, count, requests_df in _iter_pending_months(
        deliveries_df, get_archived_count, once_each
    ):
        archive.part(month).write(
            compute_contributions(requests_df), progress={"deliveries": count}
        )
    if not archive.exists():
        return compute_contributions(deliveries_df).withColumn(
            "month", F.lit(None).cast("string")
        )
    return archive.read()


def summarise_archive(archive_df: DataFrame) -> DataFrame:
    """Compute monthly summary statistics for each predictor's contributions."""
    features = {
        c: c.removeprefix(PREFIX) for c in archive_df.columns if c.startswith(PREFIX)
    }
    return (
        archive_df.withColumnsRenamed(features)
        .unpivot("month", list(features.values()), "feature", "contribution")
        .groupBy("month", "feature")
        .agg(
            F.count("*").alias("n"),
            F.avg("contribution").alias("mean_contribution"),
            F.avg(F.abs("contribution")).alias("mean_abs"),
            F.max("contribution").alias("max_contribution"),
        )
    )


def _iter_pending_months(
    deliveries_df: DataFrame,
    get_processed_count: Callable[[str], int | None],
    transform: Callable[[DataFrame], DataFrame],
) -> Iterator[tuple[str, int, DataFrame]]:
    """Yield (month, delivery count, rows) for months whose count differs from the processed count.

    Pending rows are transformed once and staged by month to avoid rescanning the history per month.
    """
    dated_df = deliveries_df.withColumn("month", month_of("received_at"))
    monthly_counts = collect_small(
        dated_df.groupBy("month").count(), MAX_MONTHS, "months"
    )
    pending = {
        month: count
        for month, count in sorted(monthly_counts)
        if get_processed_count(month) != count
    }
    if not pending:
        return
    transformed_df = transform(dated_df.filter(F.col("month").isin(*pending)))
    with WorkingTable(transformed_df, partition_by=["month"]) as staged:
        for month, count in pending.items():
            yield month, count, staged.rows.filter(F.col("month") == month).drop(
                "month"
            )
