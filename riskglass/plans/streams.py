"""Streaming queries over the dataset's scoring requests.

Each query processes all available input and returns the cumulative result. Rerunning it with the
same ``output_dir`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskglass.sources.book import REPORT_SCHEMA, CreditBook
from riskglass.sources.folders import resolve_output_folder
from riskglass.streaming import decisions, monitors

STATUS_VALUES = list(range(-2, 9))


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit exactly one decision per request, despite redeliveries and restarts."""
    dataset = CreditBook(spark, data_dir)
    output = resolve_output_folder(spark, output_dir) / "decisions"
    return decisions.stream_decisions(
        dataset.delivery_stream, dataset.gbm, output
    ).catch_up()


def stream_reason_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record the reason codes and their descriptions for every declined request."""
    dataset = CreditBook(spark, data_dir)
    output = resolve_output_folder(spark, output_dir) / "reasons"
    job = decisions.stream_decline_reasons(
        dataset.delivery_stream, dataset.gbm, dataset.reason_texts, output
    )
    return job.catch_up()


def stream_latest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each account's latest, previous and maximum score."""
    dataset = CreditBook(spark, data_dir)
    output = resolve_output_folder(spark, output_dir) / "latest_scores"
    scores_df = monitors.latest_scores(
        dataset.delivery_stream, dataset.gbm, output
    ).catch_up()
    return scores_df.selectExpr(
        "id",
        "requests",
        "last.request_id AS last_request_id",
        "last.p1 AS last_p1",
        "previous.p1 AS previous_p1",
        "max_p1",
    )


def stream_daily_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily volume, risk and surrogate fidelity per flowchart segment."""
    dataset = CreditBook(spark, data_dir)
    output = resolve_output_folder(spark, output_dir) / "daily_segments"
    job = monitors.daily_segments(
        dataset.delivery_stream, dataset.gbm, dataset.surrogate, output
    )
    return job.catch_up()


def stream_outcome_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly model performance metrics as outcomes arrive and are corrected."""
    dataset = CreditBook(spark, data_dir)
    output = resolve_output_folder(spark, output_dir) / "outcome_metrics"
    outcome_stream = dataset.stream("request_outcomes", REPORT_SCHEMA)
    return monitors.outcome_metrics(
        dataset.delivery_stream, outcome_stream, dataset.gbm, output
    ).catch_up()


def stream_partial_dependence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the monthly partial dependence curves for the latest payment status (``pay_0``)."""
    dataset = CreditBook(spark, data_dir)
    output = resolve_output_folder(spark, output_dir) / "monthly_curves"
    stream = dataset.delivery_stream
    return monitors.stream_monthly_partial_dependence(
        stream, dataset.gbm, "pay_0", STATUS_VALUES, output
    ).catch_up()
