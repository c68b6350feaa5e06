"""What-if analyses: extreme inputs, stress scenarios, counterfactuals and on-demand ICE curves."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskglass.functions.columns import is_declined, row_sum, sigmoid
from riskglass.models.base import Model
from riskglass.operators.grids import Grid, apply_grid_point
from riskglass.operators.joins import salted_join
from riskglass.operators.profile import value_ranges
from riskglass.operators.scoring import compute_per_model, score
from riskglass.predictors import Predictor, names, numeric
from riskglass.sources.small import create_local_dataframe


def probe_extremes(
    records: DataFrame,
    models: Mapping[str, Model],
    training_df: DataFrame,
    predictors: Sequence[Predictor],
) -> DataFrame:
    """Measure score and decision changes when one predictor is null or at its training min/max."""
    probes = [(predictor.name, "missing", None) for predictor in predictors]
    for name, (low, high) in value_ranges(training_df, numeric(predictors)).items():
        probes += [(name, "low", low), (name, "high", high)]
    probes_df = create_local_dataframe(
        records.sparkSession,
        [(i, *probe) for i, probe in enumerate(probes, start=1)],
        "setting int, feature string, probe string, probe_value double",
    )
    baseline: dict = {}
    overrides = [baseline, *({name: value} for name, _, value in probes)]
    declined_before = is_declined("own_p1")
    declined_after = is_declined("p1")
    metrics_df = (
        compute_per_model(
            records, models, "probed", lambda model: model.responses(overrides)
        )
        .selectExpr(
            "model", "probed[0] AS own_p1", "posexplode_outer(probed) AS (setting, p1)"
        )
        .groupBy("model", "setting")
        .agg(
            F.avg("p1").alias("mean_p1"),
            F.max(F.abs(F.col("p1") - F.col("own_p1"))).alias("max_change"),
            F.count_if(declined_after & ~declined_before).alias("newly_declined"),
            F.count_if(declined_before & ~declined_after).alias("newly_approved"),
        )
    )
    return probes_df.join(metrics_df, "setting").select(
        "model", *probes_df.columns[1:], *metrics_df.columns[2:]
    )


def apply_scenarios(
    records: DataFrame, scenarios: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per record and ``scenario``, with that scenario's column overrides applied."""
    columns: dict[str, Column] = {}
    for scenario, overrides in scenarios.items():
        for name, value in overrides.items():
            fallback = columns.get(name, F.col(name))
            columns[name] = F.when(F.col("scenario") == scenario, value).otherwise(
                fallback
            )
    return records.withColumn(
        "scenario", F.explode(F.lit(list(scenarios)))
    ).withColumns(columns)


def find_arrears_counterfactuals(
    records: DataFrame, model: Model, status_cols: Sequence[str]
) -> DataFrame:
    """Greedily clear each declined record's late statuses until it is approved or none remain.

    All subsets of the status columns are scored up front, so the search only needs lookups in one
    array of margins, indexed by the bitmask of cleared statuses.
    """
    bits = {name: 1 << i for i, name in enumerate(status_cols)}
    overrides = [
        {name: 0 for name, bit in bits.items() if mask & bit}
        for mask in range(2 ** len(bits))
    ]
    statuses = F.arrays_zip(
        F.lit([*bits]).alias("name"), F.lit([*bits.values()]).alias("bit")
    )
    late_mask = row_sum(
        F.when(F.col(name) > 0, bit).otherwise(0) for name, bit in bits.items()
    )

    def build_state(cleared: Column, mask: Column) -> Column:
        # Field order matters: states compare by margin, with the cleared names as a tie-breaker.
        margin = F.get("margins", mask)
        return F.struct(
            margin.alias("margin"), cleared.alias("cleared"), mask.alias("subset")
        )

    def clear_next_status(acc: Column, _: Column) -> Column:
        remaining_mask = F.col("late") - acc["subset"]
        candidates = F.transform(
            F.filter(
                statuses, lambda status: remaining_mask.bitwiseAND(status["bit"]) > 0
            ),
            lambda status: build_state(
                F.array_append(acc["cleared"], status["name"]),
                acc["subset"] + status["bit"],
            ),
        )
        return F.coalesce(
            F.when(is_declined(sigmoid(acc["margin"])), F.array_min(candidates)), acc
        )

    initial_state = build_state(F.array().cast("array<string>"), F.lit(0))
    final_p1 = sigmoid("end.margin")
    return (
        records.filter(is_declined(model.p1()))
        .select("id", late_mask.alias("late"), model.sweep(overrides).alias("margins"))
        .withColumn("end", F.aggregate(statuses, initial_state, clear_next_status))
        .select(
            "id",
            sigmoid(F.col("margins")[0]).alias("start_p1"),
            F.size("end.cleared").alias("rounds"),
            F.array_join("end.cleared", ",").alias("cleared"),
            final_p1.alias("final_p1"),
            (~is_declined(final_p1)).alias("approved"),
        )
    )


def match_tickets(
    tickets_df: DataFrame, records: DataFrame, predictors: Sequence[Predictor]
) -> DataFrame:
    """Join tickets to their records, normalise ``feature`` and set ``cause`` on invalid tickets."""
    cleaned_df = tickets_df.select(
        "ticket_id",
        "id",
        F.col("feature").alias("asked"),
        F.lower(F.trim("feature")).alias("feature"),
    )
    accounts_df = records.select("id", *names(predictors), F.lit(True).alias("found"))
    cause = (
        F.when(F.col("id").isNull(), "no account given")
        .when(F.col("found").isNull(), "unknown account")
        .when(
            F.col("feature").isNull() | (F.col("feature") == ""), "no predictor given"
        )
        .when(~F.col("feature").isin(names(predictors)), "unknown predictor")
    )
    return (
        salted_join(cleaned_df, accounts_df, "id")
        .withColumn("cause", cause)
        .drop("found")
    )


def compute_ticket_curves(matched_df: DataFrame, model: Model, grid: Grid) -> DataFrame:
    """Compute the ICE curve for the record and predictor requested by each valid ticket."""
    scored_df = score(
        matched_df.filter(F.col("cause").isNull()), model
    ).withColumnRenamed("p1", "own_p1")
    return apply_grid_point(
        grid.fan_out(scored_df, grid.points, ["feature"]), grid.predictors
    ).select(
        *("ticket_id", "grid_pos", "id", "feature", "num_value", "cat_value"),
        model.p1().alias("response"),
        "own_p1",
    )
