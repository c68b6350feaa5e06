"""Load, split, encode and combine the credit dataset's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskglass.jobs.loading import load_extracts
from riskglass.operators import levels, records
from riskglass.predictors import names
from riskglass.sources.book import PREDICTORS_BY_NAME, TARGET, CreditBook
from riskglass.sources.csv import infer_column_types
from riskglass.sources.folders import resolve_output_folder
from riskglass.sources.tables import Table


def load_credit_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load archived train and test CSV files into typed tables, quarantining malformed lines."""
    lines_df = CreditBook(spark, data_dir).table("credit_csv")
    extracts = {
        name: lines_df.filter(F.col("folder") == name) for name in ("train", "test")
    }
    return records.append_rows(
        load_extracts(extracts, resolve_output_folder(spark, output_dir)), "folder"
    )


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's schema to detect files that would load incorrectly if not validated."""
    return infer_column_types(
        CreditBook(spark, data_dir).table("credit_csv"), position="line_no"
    )


def encode_categoricals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save a level dictionary from historical accounts, then encode current accounts."""
    dataset = CreditBook(spark, data_dir)
    dictionary_table = Table(
        resolve_output_folder(spark, output_dir) / "level_dictionary"
    )
    dictionary_table.write(
        levels.level_dictionary(dataset.past_accounts, dataset.predictors)
    )
    encoded_df = levels.encode(
        dataset.accounts, dictionary_table.read(), dataset.predictors
    )
    return encoded_df.select(
        "id", *names(dataset.predictors), records.binary_label(TARGET).alias("label")
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the predictor columns of the historical accounts, excluding the ID and target."""
    dataset = CreditBook(spark, data_dir)
    return dataset.past_accounts.select(*names(dataset.predictors))


def replace_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset overdue ``pay_0`` to 0 for current accounts, keeping the original as ``own_pay_0``."""
    status = F.col("pay_0")
    replacements = {
        "own_pay_0": status,
        "pay_0": F.when(status > 0, 0).otherwise(status),
    }
    return CreditBook(spark, data_dir).accounts.drop(TARGET).withColumns(replacements)


def select_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the accounts to explain: the one with the lowest ID and any referenced by a ticket."""
    dataset = CreditBook(spark, data_dir)
    return records.select_records(dataset.accounts, dataset.table("explain_tickets"))


def split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the historical accounts 70/30 into training and validation sets."""
    return records.with_split(CreditBook(spark, data_dir).past_accounts)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and default rates for the training, validation and test sets."""
    dataset = CreditBook(spark, data_dir)
    test_df = dataset.accounts.withColumn("split_name", F.lit("test"))
    all_accounts_df = records.union_all(
        [records.with_split(dataset.past_accounts), test_df]
    )
    return records.split_counts(all_accounts_df, TARGET)


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join current accounts to their latest valid bureau score, one row per account."""
    dataset = CreditBook(spark, data_dir)
    return dataset.accounts.join(dataset.bureau_scores, "id", "left")


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical accounts, current accounts and requests into one DataFrame for scoring."""
    dataset = CreditBook(spark, data_dir)
    sources = {
        "credit_train": dataset.past_accounts,
        "credit_test": dataset.accounts,
        "score_requests": dataset.deliveries,
    }
    return records.append_rows(sources).select(
        "source", "request_id", "id", *PREDICTORS_BY_NAME, TARGET
    )
