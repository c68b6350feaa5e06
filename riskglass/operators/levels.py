"""Count, order and encode the levels of categorical predictors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskglass.operators.histograms import histograms, with_bin_codes
from riskglass.operators.joins import look_up
from riskglass.operators.ordered import running_totals
from riskglass.predictors import Predictor, categorical, names, numeric


def level_counts(records: DataFrame, predictors: Sequence[Predictor]) -> DataFrame:
    """Count records per categorical ``feature`` and ``cat_value``, including null, in one pass."""
    cats = categorical(predictors)
    return histograms(with_bin_codes(records, cats), cats).select(
        "feature", "cat_value", "n"
    )


def ordered_levels(records: DataFrame, predictors: Sequence[Predictor]) -> DataFrame:
    """Return level counts with a zero-based ``grid_pos`` in level order, at any cardinality."""
    level = F.col("cat_value")
    is_integer = F.col("feature").isin([p.name for p in predictors if p.is_integer])
    sort_keys = [level.isNull(), F.when(is_integer, level.try_cast("bigint")), level]
    counts = level_counts(records, predictors).withColumn("levels", F.lit(1))
    grid_pos = (F.col("running_levels") - 1).cast("int").alias("grid_pos")
    ranked = running_totals(counts, ["feature"], sort_keys, ["levels"])
    return ranked.select("feature", grid_pos, "cat_value", "n")


def level_dictionary(records: DataFrame, predictors: Sequence[Predictor]) -> DataFrame:
    """Assign codes 0 to k-1, in level order, to each predictor's k non-null levels."""
    levels = ordered_levels(records, predictors).filter(F.col("cat_value").isNotNull())
    return levels.select("feature", "cat_value", F.col("grid_pos").alias("code"))


def encode(
    records: DataFrame, dictionary: DataFrame, predictors: Sequence[Predictor]
) -> DataFrame:
    """Ordinal-encode categorical predictors and convert numeric ones to double or null.

    Null and unknown levels get code k, the number of levels the predictor has in ``dictionary``.
    """
    cats = categorical(predictors)
    level_codes = dictionary.filter(F.col("feature").isin(names(cats)))
    sizes = dict(level_codes.groupBy("feature").count().collect())
    entries = level_codes.selectExpr("feature", "cat_value AS key", "code AS value")
    joined = look_up(records, entries, names(cats), "_code_")
    code_cols = {
        p.name: F.coalesce(f"_code_{p.name}", F.lit(sizes.get(p.name, 0))) for p in cats
    }
    numeric_cols = {p.name: F.expr(p.number_sql) for p in numeric(predictors)}
    return joined.withColumns(code_cols | numeric_cols).select(*records.columns)
