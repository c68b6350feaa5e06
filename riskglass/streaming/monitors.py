"""Streaming jobs that maintain aggregates, updating them when late data or corrections arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskglass.functions.columns import is_declined, log_loss, month_of, squared
from riskglass.models.base import Model
from riskglass.models.rules import SqlRules
from riskglass.models.trees import TreeModel
from riskglass.operators.curves import average_curves
from riskglass.operators.records import filter_valid_reports, once_each, union_all
from riskglass.operators.scoring import score
from riskglass.predictors import Value
from riskglass.sources.folders import Folder
from riskglass.sources.tables import Table
from riskglass.streaming.sinks import StreamJob, Upsert, build_upsert_job


def latest_scores(requests_df: DataFrame, model: Model, output: Folder) -> StreamJob:
    """Maintain each account's request count, maximum score, and ``last`` and ``previous`` request.

    Account rows have a fixed size and each batch is reduced map-side before the shuffle, so a hot
    account that sends most of the requests does not cause data skew.
    """
    table = Table(output / "accounts")

    def compute_account_updates(batch_df: DataFrame) -> DataFrame:
        df = batch_df.selectExpr(
            "id", "request", "1L AS requests", "request.p1 AS max_p1"
        )
        if table.exists():
            unpivot_sql = (
                "stack(2, last, requests, previous, 0L) AS (request, requests)"
            )
            df = df.unionByName(
                table.look_up(batch_df).selectExpr("id", "max_p1", unpivot_sql)
            )
        row_num = F.row_number().over(
            Window.partitionBy("id").orderBy(F.desc("request"))
        )
        previous_request = F.when(F.col("age") == 2, F.col("request"))
        latest_df = (
            df.withColumn("age", row_num)
            .filter(F.col("age") <= 2)
            .groupBy("id")
            .agg(
                F.max("request").alias("last"),
                F.max(previous_request).alias("previous"),
            )
        )
        totals_df = df.groupBy("id").agg(
            F.sum("requests").alias("requests"), F.max("max_p1").alias("max_p1")
        )
        return totals_df.join(latest_df, "id")

    scored_df = score(requests_df.dropna(subset=["id", "requested_at"]), model)
    request = F.struct("requested_at", "request_id", "p1").alias("request")
    deduplicated_df = once_each(scored_df.select("request_id", "id", request))
    return build_upsert_job(
        deduplicated_df, output, Upsert(table, ["id"], compute_account_updates)
    )


def daily_segments(
    requests_df: DataFrame, model: Model, surrogate: TreeModel, output: Folder
) -> StreamJob:
    """Maintain request volume, risk and surrogate RMSE per day and surrogate tree leaf."""
    rules = SqlRules(surrogate)
    keys = ["request_day", "leaf_id"]
    segmented_df = score(requests_df.dropna(subset="requested_at"), model).select(
        "request_id",
        F.to_date("requested_at").alias("request_day"),
        rules.leaf_id().alias("leaf_id"),
        "p1",
        (F.col("p1") - rules.prediction()).alias("error"),
    )
    summary_df = (
        once_each(segmented_df)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_declined()).alias("declined"),
            F.avg("p1").alias("mean_p1"),
            F.sqrt(F.avg(squared("error"))).alias("rmse"),
        )
    )
    return build_upsert_job(
        summary_df, output, Upsert(Table(output / "segments"), keys)
    )


def stream_monthly_partial_dependence(
    requests_df: DataFrame,
    model: Model,
    feature: str,
    grid: list[Value],
    output: Folder,
) -> StreamJob:
    """Maintain monthly partial dependence curves for one predictor over a grid of values."""
    curve = model.responses([{feature: value} for value in grid])
    keys = ["month", feature]
    ice_df = requests_df.dropna(subset="requested_at").select(
        "request_id", month_of("requested_at").alias("month"), curve.alias("curve")
    )
    responses_df = (
        once_each(ice_df)
        .select("month", F.posexplode_outer("curve").alias("place", "response"))
        .withColumn(feature, F.get(F.lit(grid), "place"))
    )
    curves_df = average_curves(responses_df, keys).select(
        *keys, "n", "mean_response", "stddev_response"
    )
    return build_upsert_job(curves_df, output, Upsert(Table(output / "curves"), keys))


def outcome_metrics(
    requests_df: DataFrame, reports_df: DataFrame, model: Model, output: Folder
) -> StreamJob:
    """Match requests to outcomes in either arrival order and maintain monthly model metrics.

    Both streams feed one aggregation by request id, which removes duplicates and keeps only the
    report that takes precedence. Monthly metrics are stored as sums and updated incrementally: a
    changed request adds its new contribution and retracts its old one, so the cost of a batch does
    not grow with the history.
    """
    matched_table = Table(output / "matched")
    monthly_table = Table(output / "months")
    declined = is_declined()
    defaulted = F.col("label") == 1
    metrics = {
        "n": F.lit(1),
        "positives": defaulted.cast("int"),
        "tp": (declined & defaulted).cast("int"),
        "fp": (declined & ~defaulted).cast("int"),
        "squared_error": squared(F.col("p1") - F.col("label")),
        "loss": log_loss(),
    }

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            "month", *[(sign * expr).alias(name) for name, expr in metrics.items()]
        )

    def compute_monthly_updates(batch_df: DataFrame) -> DataFrame:
        dfs = [compute_deltas(batch_df, 1)]
        if matched_table.exists():
            dfs += [
                compute_deltas(matched_table.look_up(batch_df), -1),
                monthly_table.look_up(batch_df),
            ]
        return (
            union_all(dfs)
            .groupBy("month")
            .agg(*[F.sum(name).alias(name) for name in metrics])
        )

    def read_metrics() -> DataFrame:
        mean_exprs = "squared_error / n AS mse", "loss / n AS logloss"
        return monthly_table.read().selectExpr(
            "* EXCEPT (squared_error, loss)", *mean_exprs
        )

    decisions_df = score(requests_df.dropna(subset="requested_at"), model).select(
        "request_id", month_of("requested_at").alias("month"), "p1"
    )
    labeled_df = (
        union_all([decisions_df, filter_valid_reports(reports_df)])
        .groupBy("request_id")
        .agg(
            F.max("month").alias("month"),
            F.max("p1").alias("p1"),
            F.max("report")["defaulted"].alias("label"),
        )
        .dropna()
    )
    # Upsert the monthly sums first, while the requests' old contributions can still be looked up.
    upserts = Upsert(monthly_table, ["month"], compute_monthly_updates), Upsert(
        matched_table, ["request_id"]
    )
    return replace(build_upsert_job(labeled_df, output, *upserts), read=read_metrics)
