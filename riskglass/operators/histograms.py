"""Compute histograms for all predictors in a single pass over the records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.predictors import Predictor, names


def bin_index_sql(predictor: Predictor, edges: Sequence[float]) -> str:
    """Return SQL that counts the bin edges at or below the predictor's value."""
    indicators = (
        f"int({predictor.column_sql} >= {sql.literal(edge)})" for edge in edges
    )
    return " + ".join(indicators) or "0"


def with_bin_codes(
    records: DataFrame,
    predictors: Sequence[Predictor],
    bins: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``_codes``, an array with one integer per predictor, null where the value is missing.

    Integer levels are used as is, numeric values are binned by the SQL in ``bins``, and string
    levels get 0.
    """

    def code_sql(p: Predictor) -> str:
        if p.categorical and p.is_integer:
            return p.column_sql
        return f"if({p.missing_sql}, NULL, {'0' if p.categorical else bins[p.name]})"

    return records.selectExpr(
        "*", f"array({', '.join(map(code_sql, predictors))}) AS _codes"
    )


def predictor_text_sql(predictors: Sequence[Predictor], index_sql: str) -> str:
    """Return SQL for the value of the predictor at a per-row index, or null if not a string."""
    cases = [
        f"WHEN {i} THEN {p.column_sql}"
        for i, p in enumerate(predictors)
        if p.categorical and not p.is_integer
    ]
    return f"CASE {index_sql} {' '.join(cases)} END" if cases else "string(NULL)"


def histograms(
    binned: DataFrame,
    predictors: Sequence[Predictor],
    *aggs: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n`` and extra aggregates of binned records per group, predictor and bin or level.

    ``place`` is the predictor's index, which ``aggs`` may reference, and ``feature`` is its name.
    Numeric predictors populate ``bin`` and categorical ones ``cat_value``; both are null for
    missing values.
    """
    # Spark's fast aggregation path needs non-null keys, so names and nulls are restored afterwards.
    group_keys = [
        F.expr("_code IS NOT NULL AS _present"),
        F.expr("coalesce(_code, 0) AS _number"),
        F.expr(f"coalesce({predictor_text_sql(predictors, 'place')}, '') AS _text"),
    ]
    counts = (
        binned.selectExpr("*", "posexplode_outer(_codes) AS (place, _code)")
        .groupBy(*by, "place", *group_keys)
        .agg(F.count("*").alias("n"), *aggs)
    )
    kinds = (
        "bin" if not p.categorical else "code" if p.is_integer else "text"
        for p in predictors
    )
    kind = f"if(_present, {sql.array(kinds, 'string')}[place], NULL)"
    return counts.selectExpr(
        f"{sql.array(names(predictors), 'string')}[place] AS feature",
        f"CASE {kind} WHEN 'bin' THEN int(_number) END AS bin",
        f"CASE {kind} WHEN 'code' THEN string(_number) WHEN 'text' THEN _text END AS cat_value",
        "* EXCEPT (_present, _number, _text)",
    )
