"""ICE curve diagnostics: monotonicity, percentile bands and divergence from the mean curve."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.functions.columns import EPSILON, row_sum, squared
from riskglass.models.base import Model
from riskglass.operators.curves import mean_responses, ice_curves_from_scorer
from riskglass.operators.grids import POINT_COLUMNS, Grid
from riskglass.operators.quantiles import exact_quantiles
from riskglass.operators.scoring import compute_per_model
from riskglass.sources.folders import WorkingTable, checkpoint
from riskglass.sources.small import create_local_dataframe

# Curves with up to this many points are pivoted for auditing: one row each, one column per point.
MAX_POINT_COLUMNS = 40
COPIES_PER_TASK = 5_000_000


def divergence(records: DataFrame, model: Model, grid: Grid) -> DataFrame:
    """Measure how far each record's ICE curve deviates from the mean curve, per predictor.

    ``mean_gap`` is the mean difference between the two curves. ``divergence`` is the standard
    deviation of that difference, which is 0 for parallel curves.
    """
    sweep_points = grid.stops([model])
    end_offsets = itertools.accumulate(map(len, sweep_points.values()))
    curve_slices_sql = sql.rows(
        {
            "feature": sql.literal(feature),
            "start": str(end - len(points)),
            "shares": sql.array(
                _normalise_counts([point.points for point in points]), "double"
            ),
        }
        for (feature, points), end in zip(sweep_points.items(), end_offsets)
    )
    settings = [point.setting for points in sweep_points.values() for point in points]
    means = mean_responses(records, {"model": model}, settings).select(
        "setting", "mean_response"
    )
    mean_curve = F.expr(
        sql.array((mean for _, mean in sorted(means.collect())), "double")
    )
    gaps = F.zip_with(model.responses(settings), mean_curve, lambda p1, mean: p1 - mean)
    size = F.size("shares")

    def weighted_mean(column: str, transform: Callable[[Column], Column]) -> Column:
        weighted = F.zip_with(
            column, "shares", lambda value, weight: transform(value) * weight
        )
        return F.aggregate(weighted, F.lit(0.0), lambda acc, value: acc + value)

    deviations = F.zip_with(
        "gaps", F.array_repeat("mean_gap", size), lambda a, b: F.abs(a - b)
    )
    return (
        records.select("id", gaps.alias("gaps"))
        .selectExpr("*", curve_slices_sql)
        .filter(size > 0)
        .withColumn("gaps", F.slice("gaps", F.col("start") + 1, size))
        .withColumn("mean_gap", weighted_mean("gaps", lambda gap: gap))
        .withColumn("departures", deviations)
        .select(
            "id",
            "feature",
            "mean_gap",
            F.sqrt(weighted_mean("departures", squared)).alias("divergence"),
            F.array_max("departures").alias("max_departure"),
        )
    )


def monotonicity(
    records: DataFrame,
    models: Mapping[str, Model],
    grid: Grid,
    signs: Mapping[str, int],
) -> DataFrame:
    """Count how often risk moves against the expected sign between adjacent grid points.

    Predictors without an expected sign and grid points for missing values are excluded.
    """
    settings, points = grid.settings(models.values())
    value_sql = "coalesce(num_value, try_cast(cat_value AS double)) AS to_value"
    constrained = points.filter(
        F.col("feature").isin([name for name in signs if signs[name]])
    )
    ends = constrained.selectExpr(
        "feature", "grid_pos", value_sql, "setting AS upper"
    ).dropna()
    starts = ends.withColumn("grid_pos", F.col("grid_pos") + 1)
    join_keys = ["feature", "grid_pos"]
    steps = starts.toDF(*join_keys, "from_value", "lower").join(ends, join_keys)
    # Only unknown levels share a setting, so this collects at most two pairs per setting.
    pairs = sorted(steps.select("lower", "upper", "feature").distinct().collect())
    index = {
        i: pos for pos, i in enumerate(sorted({i for pair in pairs for i in pair[:2]}))
    }
    lowers, uppers = (
        sql.array((index[pair[side]] for pair in pairs), "int") for side in (0, 1)
    )
    sign = F.get(
        F.expr(sql.array((signs[pair.feature] for pair in pairs), "int")), "move"
    )
    is_reversal = F.col("change") * sign < -EPSILON
    step_stats = (
        compute_per_model(
            records, models, "p1", lambda m: m.responses([settings[i] for i in index])
        )
        .selectExpr("model", "p1", f"posexplode({uppers}) AS (move, at)")
        .selectExpr("model", "move", f"p1[at] - p1[{lowers}[move]] AS change")
        .groupBy("model", "move")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_reversal).alias("reversals"),
            F.max(F.when(is_reversal, F.abs("change")).otherwise(0.0)).alias(
                "worst_reversal"
            ),
            F.avg("change").alias("mean_change"),
        )
        .withColumn("pdp_reversed", F.col("mean_change") * sign < -EPSILON)
    )
    pair_rows = [(i, *pair[:2]) for i, pair in enumerate(pairs)]
    pairs_df = create_local_dataframe(
        records.sparkSession, pair_rows, "move int, lower int, upper int"
    )
    return steps.join(pairs_df.join(step_stats, "move"), ["lower", "upper"]).select(
        "model", *join_keys, "from_value", "to_value", *step_stats.columns[2:]
    )


def audit_curves(
    records: DataFrame,
    scorer: Callable[[DataFrame], DataFrame],
    grid: Grid,
    signs: Mapping[str, int],
) -> DataFrame:
    """Compute ICE curve divergence and reversals for any scoring function that adds ``p1``.

    Returns one row per record and predictor with an expected sign. Grid points for missing values
    are excluded. ``hidden_reversals`` counts reversals at steps where the mean curve has none.
    """
    keys = F.expr(sql.array(signs, "string"))
    sign_values = F.expr(sql.array(signs.values(), "int"))
    sign = F.map_from_arrays(keys, sign_values)[F.col("feature")]
    positions = {
        feature: [pos for pos, value in enumerate(values) if value is not None]
        for feature, values in grid.listed.items()
        if signs.get(feature)
    }
    num_tasks = math.ceil(
        records.count() * sum(map(len, positions.values())) / COPIES_PER_TASK
    )
    if num_tasks > records.rdd.getNumPartitions():
        parallelism = records.sparkSession.sparkContext.defaultParallelism
        records = records.repartition(parallelism * math.ceil(num_tasks / parallelism))
    curves = (
        ice_curves_from_scorer(records, scorer, grid)
        .filter(sign != 0)
        .dropna("all", subset=["num_value", "cat_value"])
        .select("id", "feature", "grid_pos", "response")
    )
    result = None
    if (
        grid.is_listed
        and 0 < max(map(len, positions.values()), default=0) <= MAX_POINT_COLUMNS
    ):
        result = _audit_with_pivot(
            curves, {f: pos for f, pos in positions.items() if pos}, signs
        )
    return (
        _audit_with_windows(WorkingTable(curves).rows, grid, sign)
        if result is None
        else result
    )


def _audit_with_pivot(
    curves: DataFrame, positions: Mapping[str, Sequence[int]], signs: Mapping[str, int]
) -> DataFrame | None:
    """Pivot and audit the curves, or return None unless each has exactly one response per position.

    Partial aggregation collapses a curve into one row before anything is shuffled or stored. The
    rows are read twice, for the mean curves and the result, regardless of the number of predictors.
    """
    aggs = {
        pos: F.max(F.when(F.col("grid_pos") == pos, F.col("response"))).alias(
            f"at_{pos}"
        )
        for pos in sorted(set().union(*positions.values()))
    }
    table = WorkingTable(
        curves.groupBy("id", "feature").agg(F.count("*").alias("n"), *aggs.values())
    )
    columns = [f"at_{pos}" for pos in aggs]
    non_null_count = row_sum(F.col(name).isNotNull().cast("int") for name in columns)
    summaries = table.rows.groupBy("feature").agg(
        F.min(non_null_count).alias("least"),
        F.max("n").alias("most"),
        *[F.avg(name).alias(name) for name in columns],
    )
    means = {row.feature: row for row in summaries.collect()}
    if not means or any(
        not m.least == m.most == len(positions[f]) for f, m in means.items()
    ):
        table.close()
        return None
    return _audit_pivoted_curves(table.rows, means, positions, signs)


def _audit_pivoted_curves(
    curves: DataFrame,
    means: Mapping[str, Row],
    positions: Mapping[str, Sequence[int]],
    signs: Mapping[str, int],
) -> DataFrame:
    """Audit curves stored as ``at_<pos>`` columns, which are null where a predictor has no point.

    All predictors share the same expressions. Per-predictor values come from a broadcast join.
    """
    points = sorted(set().union(*positions.values()))
    steps = sorted(
        {step for indices in positions.values() for step in itertools.pairwise(indices)}
    )
    ends = sorted({end for _, end in steps})
    tolerance = sql.literal(EPSILON)

    def build_mean_row(feature: str) -> tuple:
        mean = {p: means[feature][f"at_{p}"] for p in positions[feature]}
        sign = signs[feature]
        monotone = {
            b
            for a, b in itertools.pairwise(mean)
            if (mean[a] - mean[b]) * sign <= EPSILON
        }
        return (
            feature,
            sign,
            *(mean.get(p, 0.0) for p in points),
            *(p in monotone for p in ends),
        )

    def signed_drop(end: int) -> Column:
        # A predictor may skip a position, so a step starts at the previous non-null point.
        starts = [f"at_{a}" for a, b in reversed(steps) if b == end]
        return F.expr(
            f"coalesce((coalesce({', '.join(starts)}) - at_{end}) * sign, 0D)"
        )

    def sum_sql(terms: Iterable[str]) -> str:
        return f"({' + '.join(terms) or 0})"

    fields = ["feature string", "sign double"]
    fields += [f"mean_{p} double" for p in points] + [
        f"steady_{end} boolean" for end in ends
    ]
    schema = ", ".join(f"{field} NOT NULL" for field in fields)
    mean_curves = create_local_dataframe(
        curves.sparkSession, map(build_mean_row, means), schema
    )
    gaps = {f"gap_{p}": F.expr(f"at_{p} - mean_{p}") for p in points}
    drops = {f"fall_{end}": signed_drop(end) for end in ends}
    sum_squares = sum_sql(
        f"pow(coalesce({gap}, mean_gap) - mean_gap, 2)" for gap in gaps
    )
    hidden_reversals = sum_sql(
        f"int(fall_{end} > {tolerance} AND steady_{end})" for end in ends
    )
    return (
        curves.join(F.broadcast(mean_curves), "feature")
        .withColumns(gaps | drops)
        .withColumn(
            "mean_gap", F.expr(sum_sql(f"coalesce({c}, 0D)" for c in gaps)) / F.col("n")
        )
        .withColumn("worst", F.array_max(F.array(F.lit(0.0), *drops)))
        .selectExpr(
            "id",
            "feature",
            "mean_gap",
            f"sqrt({sum_squares} / n) AS divergence",
            f"{sum_sql(f'int({drop} > {tolerance})' for drop in drops)} AS reversals",
            f"{hidden_reversals} AS hidden_reversals",
            f"if(worst > {tolerance}, worst, 0D) AS worst_reversal",
        )
    )


def _audit_with_windows(curves: DataFrame, grid: Grid, sign: Column) -> DataFrame:
    """Audit curves of any length with window functions, allowing duplicate or missing points."""
    point_keys = ["feature", "grid_pos"]
    mean_curves = checkpoint(
        curves.groupBy(*point_keys).agg(F.avg("response").alias("mean"))
    )
    window = Window.partitionBy("id", "feature").orderBy("grid_pos")
    drops = {
        f"{c}_fall": (F.lag(c).over(window) - F.col(c)) * sign
        for c in ("response", "mean")
    }
    gap = F.col("response") - F.col("mean")
    is_reversal = F.col("response_fall") > EPSILON
    is_hidden_reversal = is_reversal & (F.col("mean_fall") <= EPSILON)
    return (
        grid.fan_out(curves, mean_curves, point_keys)
        .withColumns(drops)
        .groupBy("id", "feature")
        .agg(
            F.avg(gap).alias("mean_gap"),
            F.stddev_pop(gap).alias("divergence"),
            F.count_if(is_reversal).cast("int").alias("reversals"),
            F.count_if(is_hidden_reversal).cast("int").alias("hidden_reversals"),
            F.max(F.when(is_reversal, F.col("response_fall")).otherwise(0.0)).alias(
                "worst_reversal"
            ),
        )
    )


def ice_bands(
    records: DataFrame,
    model: Model,
    grid: Grid,
    percentiles: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Compute the mean and exact percentiles of ICE curves centred on their first grid point."""
    starts = sql.array(
        (span.start for span in grid.spans().values() for _ in span), "int"
    )
    settings, points = grid.settings([model])
    centred = (
        checkpoint(records.select(model.responses(settings).alias("p1")))
        .selectExpr("p1", f"posexplode({starts}) AS (series, start)")
        .selectExpr("series", "p1[series] - p1[start] AS value")
    )
    quantiles = exact_quantiles(
        centred, [Fraction(percentile, 100) for percentile in percentiles]
    )
    band_columns = [f"p{percentile}" for percentile in percentiles]
    bands = create_local_dataframe(
        records.sparkSession,
        [(setting, *values) for setting, values in quantiles.items()],
        "setting int, " + ", ".join(f"{column} double" for column in band_columns),
    )
    means = centred.groupBy(F.col("series").alias("setting")).agg(
        F.avg("value").alias("mean_rise")
    )
    joined = means.join(bands, "setting").join(points, "setting")
    return joined.select(*POINT_COLUMNS, "mean_rise", *band_columns)


def _normalise_counts(counts: Sequence[int]) -> list[float]:
    total = sum(counts)
    return [count / total for count in counts]
