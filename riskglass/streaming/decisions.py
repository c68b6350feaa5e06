"""Append-only streaming jobs that persist a record for each request or CSV line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskglass.functions.columns import is_declined
from riskglass.jobs.loading import parse_accounts
from riskglass.models.base import Model
from riskglass.operators.reasons import reason_codes, wording
from riskglass.operators.records import once_each
from riskglass.operators.scoring import score
from riskglass.sources.folders import Folder
from riskglass.streaming.sinks import StreamJob, build_append_job

SCORED, QUARANTINED = "scored", "quarantined"


def stream_decisions(requests_df: DataFrame, model: Model, output: Folder) -> StreamJob:
    """Record one decision per request, with its missing-predictor count and late-arrival flag."""
    missing_count_sql = " + ".join(
        f"int({predictor.missing_sql})" for predictor in model.predictors
    )
    decisions_df = score(requests_df, model).select(
        "request_id",
        "id",
        "p1",
        F.when(is_declined(), "decline").otherwise("approve").alias("decision"),
        F.expr(missing_count_sql).alias("n_missing"),
        F.expr("received_at > requested_at + INTERVAL 1 HOUR").alias("is_late"),
    )
    # Deduplicate after scoring to avoid shuffling the predictor columns.
    return build_append_job(once_each(decisions_df), output)


def stream_decline_reasons(
    requests_df: DataFrame,
    model: Model,
    reason_texts: Mapping[str, str],
    output: Folder,
) -> StreamJob:
    """Record reason codes and text for each declined request. Only declines are kept in state."""
    declined_df = score(once_each(requests_df.filter(is_declined(model.p1()))), model)
    reason_text = wording(F.col("feature"), reason_texts).alias("reason_text")
    reasons_df = reason_codes(declined_df, model, keep=["request_id", "p1"]).select(
        "request_id", "rank", "feature", reason_text, "contribution", "p1"
    )
    return build_append_job(reasons_df, output)


def score_files(
    lines: DataFrame, models: Mapping[str, Model], output: Folder
) -> StreamJob:
    """Score the lines of incoming CSV files, quarantining malformed lines with their raw text.

    Both go to one table partitioned by ``status``, so each file is ingested atomically.
    """
    is_valid = F.col("well_formed")
    results_df = parse_accounts(lines).select(
        "file_name",
        F.when(is_valid, F.col("id")).alias("id"),
        *[
            F.when(is_valid, model.p1()).alias(f"{name}_p1")
            for name, model in models.items()
        ],
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
        F.when(is_valid, SCORED).otherwise(QUARANTINED).alias("status"),
    )
    return build_append_job(results_df, output, partition_by=["status"])


def get_scored_lines(results_df: DataFrame) -> DataFrame:
    """Return the scored rows from the output of ``score_files``."""
    return results_df.filter(F.col("status") == SCORED).drop("line_text", "status")


def get_quarantined_lines(results_df: DataFrame) -> DataFrame:
    """Return the malformed lines from the output of ``score_files``."""
    return results_df.filter(F.col("status") == QUARANTINED).select(
        "file_name", "line_text"
    )
