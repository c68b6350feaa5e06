"""Queries that score accounts and requests with the stored models and publish the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskglass.jobs import publishing
from riskglass.operators.records import get_first_records
from riskglass.operators.scoring import (
    score,
    score_models_long,
    score_models_wide,
    with_prediction,
)
from riskglass.sources.book import CreditBook
from riskglass.sources.folders import resolve_output_folder
from riskglass.sources.tables import PartitionedTable, Table
from riskglass.training import calibration

SCORE_COLUMNS = ("id", "margin", "predict", "p0", "p1")


def score_gbm(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every current account with the stored boosted model."""
    dataset = CreditBook(spark, data_dir, model_dir)
    return with_prediction(score(dataset.accounts, dataset.gbm)).select(*SCORE_COLUMNS)


def score_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current account with the stored logistic model."""
    dataset = CreditBook(spark, data_dir)
    return with_prediction(score(dataset.accounts, dataset.glm)).select(*SCORE_COLUMNS)


def sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's log-odds and corresponding probability under both models."""
    dataset = CreditBook(spark, data_dir)
    return score_models_long(dataset.requests, dataset.models).select(
        "model", "request_id", "margin", "p1"
    )


def preview(
    spark: SparkSession, data_dir: str, rows: int = 6, model_dir: str | None = None
) -> DataFrame:
    """Score only the first ``rows`` accounts and return one probability column per model."""
    dataset = CreditBook(spark, data_dir, model_dir)
    scored_df = score_models_wide(
        get_first_records(dataset.accounts, rows), dataset.models
    )
    row_no = F.row_number().over(Window.orderBy("id"))
    return scored_df.select(row_no.alias("row_no"), "id", "gbm_p1", "glm_p1")


def publish_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish both models' scores for all requests as the SQL table ``published_scores``."""
    dataset = CreditBook(spark, data_dir, model_dir)
    output = resolve_output_folder(spark, output_dir) / "published_scores"
    return publishing.publish_scores(dataset.requests, dataset.models, output)


def scores_handover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Switch ``released_scores`` from the logistic to the boosted model.

    Return the daily report that a separate reader session produces after each release.
    """
    dataset = CreditBook(spark, data_dir)
    table_name = "released_scores"
    output = resolve_output_folder(spark, output_dir)
    reader_session = spark.newSession()
    scores_table = Table(output / table_name)
    reports_table = PartitionedTable(output / "daily_reports", "release_no")
    for release_no, model in enumerate([dataset.glm, dataset.gbm], start=1):
        publishing.release_scores(dataset.requests, model, scores_table, table_name)
        report_df = publishing.daily_report(
            reader_session, table_name, scores_table.folder.path
        )
        reports_table.part(str(release_no)).write(report_df)
    return reports_table.read().selectExpr(
        "int(release_no) AS release_no", "* EXCEPT (release_no)"
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate ``gbm_long`` on reported outcomes with order-preserving isotonic regression."""
    dataset = CreditBook(spark, data_dir)
    model = dataset.tree_model("gbm_long")
    steps_table = Table(resolve_output_folder(spark, output_dir) / "calibration_steps")
    steps_table.write(
        calibration.fit_isotonic_steps(score(dataset.settled_requests, model))
    )
    calibrated_df = calibration.calibrate(
        score(dataset.accounts, model), steps_table.read()
    )
    return calibrated_df.select("id", "p1", "step_no", "calibrated_p", "step_requests")


def scores_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one current score per account by upserting each month's scored requests."""
    dataset = CreditBook(spark, data_dir)
    scores_table = Table(resolve_output_folder(spark, output_dir) / "current_scores")
    scores_df = publishing.maintain_scores(
        dataset.accounts, dataset.deliveries, dataset.gbm, scores_table
    )
    request_day = F.to_date("requested_at").alias("request_day")
    return scores_df.select(
        "id", "source", "request_id", request_day, "p1", "in_register"
    )
