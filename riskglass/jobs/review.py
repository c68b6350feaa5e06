"""Model review: the validation checks a risk team runs before using a model on new data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskglass.functions.columns import is_declined
from riskglass.models.base import Model
from riskglass.operators import curve_checks, curves, profile
from riskglass.operators.grids import Grid
from riskglass.operators.importance import shapley_importance
from riskglass.operators.metrics import binary_metrics
from riskglass.operators.reasons import reason_codes
from riskglass.operators.records import (
    append_rows,
    binary_label,
    filter_labelled,
    union_all,
)
from riskglass.operators.scoring import score
from riskglass.sources.book import TARGET
from riskglass.sources.folders import Folder, checkpoint
from riskglass.sources.tables import write_tables

# Summary metrics for each review table, computed per predictor if it has a feature column.
SUMMARY_METRICS = {
    "input_checks": {
        "missing_share": "try_divide(sum(n_missing), sum(n))",
        "outside_share": "try_divide(sum(n_outside), sum(n))",
    },
    "metrics": {name: f"max({name})" for name in ("n", "auc", "logloss", "mse")},
    "importance": {
        "mean_abs_contribution": "max(mean_abs)",
        "rank": "max(shapley_rank)",
    },
    "curves": {"response_range": "max(mean_response) - min(mean_response)"},
    "monotonicity": {
        "reversed_steps": "count_if(pdp_reversed)",
        "reversal_share": "sum(reversals) / sum(n)",
    },
    "reasons": {"main_reason_count": "count_if(rank = 1)"},
}


def review_models(
    records_df: DataFrame,
    train_df: DataFrame,
    models: Mapping[str, Model],
    expected_signs: Mapping[str, int],
    output: Folder,
    target: str = TARGET,
) -> DataFrame:
    """Review models that share the same predictors on new records and return summary metrics.

    Writes a folder per model with the tables listed in ``SUMMARY_METRICS``: input checks against
    the training domain, metrics on labelled records, feature importance, partial dependence with
    training support per grid point, monotonicity violations, and reason codes for every decline.
    """
    train_df = train_df.withColumn("label", binary_label(target))
    predictors = next(iter(models.values())).predictors
    checks_df = checkpoint(
        profile.check_domain({"reviewed": records_df}, train_df, predictors)
    )
    grid = Grid.of(records_df, predictors)
    support_df = checkpoint(profile.support_histogram(train_df, grid)).selectExpr(
        "feature", "grid_pos", "n AS train_rows", "default_rate AS train_default_rate"
    )
    summaries = {}
    for name, model in models.items():
        pdp_df = curves.partial_dependence(records_df, {name: model}, grid)
        tables = {
            "input_checks": checks_df.drop("source"),
            "metrics": binary_metrics(
                score(filter_labelled(records_df, target), model)
            ),
            "importance": shapley_importance(records_df, model),
            "curves": pdp_df.join(support_df, ["feature", "grid_pos"]),
            "monotonicity": curve_checks.monotonicity(
                records_df, {name: model}, grid, expected_signs
            ),
            "reasons": reason_codes(records_df.filter(is_declined(model.p1())), model),
        }
        written_tables = write_tables(output / name, tables)
        summaries[name] = union_all(
            _summarise_section(*section) for section in written_tables.items()
        )
    return append_rows(summaries, "model")


def _summarise_section(section: str, df: DataFrame) -> DataFrame:
    metrics = SUMMARY_METRICS[section]
    feature = (
        F.col("feature") if "feature" in df.columns else F.lit(None).cast("string")
    )
    return (
        df.groupBy(F.lit(section).alias("section"), feature.alias("feature"))
        .agg(
            *[
                F.expr(f"double({expression}) AS {name}")
                for name, expression in metrics.items()
            ]
        )
        .unpivot(["section", "feature"], list(metrics), "measure", "value")
    )
