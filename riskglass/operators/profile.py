"""Data profiling, drift against the training data, and training support for predictions."""

from __future__ import annotations

import itertools
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskglass.functions import sql
from riskglass.operators.grids import POINT_COLUMNS, Grid, point_histogram
from riskglass.operators.histograms import bin_index_sql, histograms, with_bin_codes
from riskglass.operators.joins import look_up
from riskglass.operators.levels import level_counts
from riskglass.operators.moments import pairwise_correlations
from riskglass.operators.quantiles import deciles
from riskglass.operators.ranks import with_ranks
from riskglass.operators.records import append_rows
from riskglass.predictors import (
    Predictor,
    categorical,
    names,
    numeric,
    validate_predictors,
)
from riskglass.sources.folders import checkpoint
from riskglass.sources.small import create_local_dataframe

MIN_BIN_FRACTION = 0.0001


def numeric_summary(records: DataFrame, exclude: Collection[str]) -> DataFrame:
    """Compute counts and summary statistics for every numeric column not in ``exclude``."""
    columns = {
        column_no: Predictor(field.name, field.dataType.simpleString())
        for column_no, field in enumerate(records.schema, start=1)
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    }
    summary_sql = sql.rows(
        {
            "feature": sql.literal(p.name),
            "column_no": str(column_no),
            "data_type": sql.literal(p.data_type),
            "n": f"count({p.column_sql})",
            "n_missing": f"count(*) - count({p.column_sql})",
            "min_value": f"min({p.column_sql})",
            "max_value": f"max({p.column_sql})",
            "mean_value": f"avg({p.column_sql})",
            "stddev_value": f"stddev_samp({p.column_sql})",
        }
        for column_no, p in columns.items()
    )
    values = records.selectExpr(
        *[f"{p.number_sql} AS {p.column_sql}" for p in columns.values()]
    )
    return values.selectExpr(summary_sql)


def check_domain(
    sources: Mapping[str, DataFrame],
    training: DataFrame,
    predictors: Sequence[Predictor],
) -> DataFrame:
    """Count missing values and values outside the training domain, per source and predictor."""
    for df in (training, *sources.values()):
        validate_predictors(df, predictors)
    in_range = {
        name: f"int(({sql.identifier(name)} BETWEEN {sql.literal(low)} AND {sql.literal(high)})"
        " IS TRUE)"
        for name, (low, high) in value_ranges(training, numeric(predictors)).items()
    }
    training_levels = level_counts(training, predictors).withColumnRenamed(
        "n", "trained"
    )
    is_missing = F.col("bin").isNull() & F.col("cat_value").isNull()
    is_out_of_domain = (F.col("bin") == 0) | (
        F.col("cat_value").isNotNull() & F.col("trained").isNull()
    )
    combined = append_rows(
        {
            name: source_df.select(*names(predictors))
            for name, source_df in sources.items()
        }
    )
    counts = (
        histograms(
            with_bin_codes(combined, predictors, in_range), predictors, by=["source"]
        )
        .join(training_levels, ["feature", "cat_value"], "left")
        .groupBy("source", "feature")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(is_missing, F.col("n"))).alias("n_missing"),
            F.sum(F.when(is_out_of_domain, F.col("n"))).alias("n_outside"),
            F.count_if(is_out_of_domain).alias("n_new_levels"),
        )
    )
    source_features = create_local_dataframe(
        training.sparkSession,
        [(source, p.name, p.categorical) for source in sources for p in predictors],
        "source string, feature string, categorical boolean",
    )
    return source_features.join(counts, ["source", "feature"], "left").select(
        "source",
        "feature",
        *[
            F.zeroifnull(column).alias(column)
            for column in ("n", "n_missing", "n_outside")
        ],
        F.when(F.col("categorical"), F.zeroifnull("n_new_levels")).alias(
            "n_new_levels"
        ),
    )


def value_ranges(
    records: DataFrame, predictors: Sequence[Predictor]
) -> dict[str, list]:
    """Return each predictor's min and max non-missing value, both None if all are missing."""
    ranges = [
        f"array(min({p.number_sql}), max({p.number_sql})) {p.column_sql}"
        for p in predictors
    ]
    return records.selectExpr(*ranges).first().asDict() if ranges else {}


def compute_psi(
    records: DataFrame,
    training: DataFrame,
    predictors: Sequence[Predictor],
    period: str,
) -> DataFrame:
    """Compute the population stability index per predictor and period against the training data.

    Bins are categorical levels or the training deciles, plus one bin for missing values.
    """
    edges = deciles(training, numeric(predictors))
    bins = {p.name: bin_index_sql(p, edges[p.name][1:-1]) for p in numeric(predictors)}
    bin_columns = ["feature", "bin", "cat_value"]
    baseline = histograms(
        with_bin_codes(training, predictors, bins), predictors
    ).select(*bin_columns, F.try_divide("n", F.lit(training.count())).alias("expected"))
    observed = checkpoint(
        histograms(with_bin_codes(records, predictors, bins), predictors, by=[period])
    )
    totals = observed.groupBy(period, "feature").agg(F.sum("n").alias("n"))
    bin_fractions = (
        observed.withColumnRenamed("n", "count")
        .join(totals, [period, "feature"])
        .withColumn("actual", F.col("count") / F.col("n"))
        .unionByName(baseline.join(totals, "feature"), allowMissingColumns=True)
        .groupBy(period, "n", *bin_columns)
        .agg(F.max("actual").alias("actual"), F.max("expected").alias("expected"))
    )
    actual = F.greatest("actual", F.lit(MIN_BIN_FRACTION))
    expected = F.greatest("expected", F.lit(MIN_BIN_FRACTION))
    missing_fraction = F.when(
        F.col("bin").isNull() & F.col("cat_value").isNull(), F.col("actual")
    )
    return bin_fractions.groupBy(period, "feature", "n").agg(
        F.zeroifnull(F.sum(missing_fraction)).alias("missing_share"),
        F.sum((actual - expected) * F.log(actual / expected)).alias("psi"),
    )


def support_histogram(training: DataFrame, grid: Grid) -> DataFrame:
    """Count the training rows at each grid point and average their non-null ``label`` values."""
    counts = point_histogram(training, grid, F.avg("label").alias("default_rate"))
    share = F.try_divide("n", F.lit(training.count())).alias("share")
    return counts.select(*POINT_COLUMNS, "n", share, "default_rate")


def with_training_support(
    records: DataFrame,
    training: DataFrame,
    predictors: Sequence[Predictor],
    history_cols: Sequence[str],
) -> DataFrame:
    """Add counts of the training rows that share each record's feature values.

    ``weakest_feature`` and ``weakest_support`` describe the record's rarest categorical level.
    ``history_support`` counts the rows that match on all ``history_cols``, which must be integers.
    """
    features = names(categorical(predictors))
    support_sql = ", ".join(
        f"named_struct('support', zeroifnull({sql.identifier('_n_' + name)}),"
        f" 'feature', {sql.literal(name)})"
        for name in features
    )
    history_key = F.array(*history_cols).cast("string")
    history_counts = (
        training.groupBy(*history_cols)
        .count()
        .select(F.lit("_history"), history_key, "count")
    )
    lookup = (
        level_counts(training, predictors)
        .union(history_counts)
        .toDF("feature", "key", "value")
    )
    keyed = records.withColumn("_history", history_key)
    joined = look_up(keyed, lookup, [*features, "_history"], "_n_")
    return joined.withColumn(
        "_weakest", F.expr(f"array_min(array({support_sql}))")
    ).select(
        *records.columns,
        F.col("_weakest.feature").alias("weakest_feature"),
        F.col("_weakest.support").alias("weakest_support"),
        F.zeroifnull("_n__history").alias("history_support"),
    )


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, non-null count, distinct count and, if numeric, mean."""
    unpivot_sql = sql.rows(
        {
            "place": str(index),
            "text": sql.identifier(name) if dtype == "string" else "string(NULL)",
            "whole": f"bigint({sql.identifier(name) if dtype.endswith('int') else 'NULL'})",
            "number": f"double({'NULL' if dtype == 'string' else sql.identifier(name)})",
        }
        for index, (name, dtype) in enumerate(df.dtypes)
    )
    stats = (
        df.selectExpr(unpivot_sql)
        .dropna("all", subset=["text", "number"])
        .groupBy("place", "text", "whole", "number")
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("n"),
            F.count("*").alias("n_distinct"),
            F.expr("sum(number * count) / sum(count) AS mean_value"),
        )
    )
    columns = [(index, *column) for index, column in enumerate(df.dtypes)]
    schema = "place int, column_name string, data_type string"
    metadata = create_local_dataframe(df.sparkSession, columns, schema)
    return (
        metadata.join(stats, "place", "left")
        .drop("place")
        .fillna(0, ["n", "n_distinct"])
    )


def compute_correlations(
    records: DataFrame, predictors: Sequence[Predictor]
) -> DataFrame:
    """Compute Pearson and rank correlation for each predictor pair, over pairwise complete rows.

    Each predictor is ranked once over all its values, and ties get their average rank.
    """
    # Integer types that a double represents exactly are not cast, which keeps lookups smaller.
    int_cols = {
        name
        for name, dtype in records.dtypes
        if dtype in ("tinyint", "smallint", "int")
    }
    numeric_exprs = [
        f"{p.column_sql if p.name in int_cols else p.number_sql} AS {p.column_sql}"
        for p in predictors
    ]
    ranked = with_ranks(records.selectExpr(*numeric_exprs), "_rank_")
    sorted_names = sorted(names(predictors))
    pairs = list(itertools.combinations(sorted_names, 2))
    rank_pairs = [(f"_rank_{a}", f"_rank_{b}") for a, b in pairs]
    is_pearson = F.col("pair") < len(pairs)
    correlations = (
        pairwise_correlations(ranked, pairs + rank_pairs)
        .groupBy((F.col("pair") % len(pairs)).alias("pair"))
        .agg(
            F.max("n").alias("n"),
            F.max(F.when(is_pearson, F.col("correlation"))).alias("pearson"),
            F.max(F.when(~is_pearson, F.col("correlation"))).alias("rank_correlation"),
        )
    )
    pair_names = create_local_dataframe(
        records.sparkSession,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "pair bigint, feature_a string, feature_b string",
    )
    return pair_names.join(correlations, "pair", "left").drop("pair").fillna({"n": 0})
