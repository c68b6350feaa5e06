"""Predictor column definitions, SQL value expressions and schema validation.

A value is *missing* if it is null, NaN or infinite. A *level* is a categorical value as a string,
compared exactly. Levels sort numerically in integer columns and by code point otherwise, nulls last.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from riskglass.functions import sql

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
# Spark map lookups are linear scans, so larger sets of levels are hash-bucketed into several maps.
LEVELS_PER_MAP = 64

Value = int | float | str | None


class PredictorSchemaError(ValueError):
    """Raised when a predictor column is missing or has an unsupported data type."""


@dataclass(frozen=True)
class Predictor:
    """One input column of a model."""

    name: str
    data_type: str
    categorical: bool = False

    @property
    def is_integer(self) -> bool:
        return self.data_type in INTEGER_TYPES

    @property
    def column_sql(self) -> str:
        return sql.identifier(self.name)

    @property
    def number_sql(self) -> str:
        """SQL expression for the value as a double, or null if missing."""
        return sql.finite_or_null(self.column_sql)

    @property
    def level_sql(self) -> str:
        """SQL expression for the value as a categorical level, or null if missing."""
        return f"string({self.column_sql})"

    @property
    def missing_sql(self) -> str:
        return f"({self.column_sql if self.categorical else self.number_sql} IS NULL)"

    def value_of(self, level: str | None) -> Value:
        """Parse ``level`` into a column value, or return None if no value has that string form."""
        if level is None or not self.is_integer:
            return level
        return int(level) if re.fullmatch(r"0|-?[1-9][0-9]*", level) else None

    def in_level_order(self, levels: Iterable[str | None]) -> list[str | None]:
        return sorted(levels, key=lambda level: (level is None, self.value_of(level)))

    def lookup_sql(
        self, values_by_level: Mapping[str, int | float], value_type: str
    ) -> str:
        """Build SQL that maps the row's level to its value, or to null if there is no match.

        Hash bucketing keeps the lookup cost from growing with the number of levels.
        """
        valid_levels = [
            level for level in values_by_level if self.value_of(level) is not None
        ]
        if not valid_levels:
            return f"CAST(NULL AS {value_type})"
        buckets = [[] for _ in range(math.ceil(len(valid_levels) / LEVELS_PER_MAP))]
        for level in valid_levels:
            entry = sql.literal(self.value_of(level)), sql.literal(
                values_by_level[level]
            )
            buckets[zlib.crc32(level.encode()) % len(buckets)].extend(entry)
        map_type = f"map<{'bigint' if self.is_integer else 'string'}, {value_type}>"
        maps = [f"CAST(map({', '.join(entries)}) AS {map_type})" for entries in buckets]
        if len(maps) == 1:
            return f"{maps[0]}[{self.column_sql}]"
        bucket_sql = f"int(crc32(binary({self.level_sql})) % {len(maps)})"
        return f"array({', '.join(maps)})[{bucket_sql}][{self.column_sql}]"


def names(predictors: Iterable[Predictor]) -> list[str]:
    return [predictor.name for predictor in predictors]


def numeric(predictors: Iterable[Predictor]) -> list[Predictor]:
    return [predictor for predictor in predictors if not predictor.categorical]


def categorical(predictors: Iterable[Predictor]) -> list[Predictor]:
    return [predictor for predictor in predictors if predictor.categorical]


def numeric_value_sql(predictors: Sequence[Predictor], index_sql: str) -> str:
    """Build SQL for the value of the predictor at a per-row index, or null if it is categorical."""
    cases = [
        f"WHEN {i} THEN {p.number_sql}"
        for i, p in enumerate(predictors)
        if not p.categorical
    ]
    return f"CASE {index_sql} {' '.join(cases)} END" if cases else "double(NULL)"


def categorical_value_sql(predictors: Sequence[Predictor], index_sql: str) -> str:
    """Build SQL for the level of the predictor at a per-row index, or null if it is numeric."""
    cases = [
        f"WHEN {i} THEN {p.level_sql}"
        for i, p in enumerate(predictors)
        if p.categorical
    ]
    return f"CASE {index_sql} {' '.join(cases)} END" if cases else "string(NULL)"


def select_predictors(
    df: DataFrame, exclude: Collection[str], as_categorical: Collection[str] = ()
) -> list[Predictor]:
    """Return non-excluded columns as predictors in schema order. Strings are always categorical."""
    predictors = [
        Predictor(name, data_type, name in as_categorical or data_type == "string")
        for name, data_type in df.dtypes
        if name not in exclude
    ]
    validate_predictors(df, predictors)
    return predictors


def validate_predictors(df: DataFrame, predictors: Sequence[Predictor]) -> None:
    """Raise ``PredictorSchemaError`` if a predictor column is missing or has an incompatible type.

    For example, a category code stored as a double is rejected because its level "2.0" would not
    match a model's "2".
    """
    column_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for predictor in predictors:
        actual_type = column_types.get(predictor.name)
        if actual_type is None:
            errors.append(f"{predictor.name} is absent")
        elif not isinstance(actual_type, _expected_type(predictor)):
            errors.append(
                f"{predictor.name} has unusable type {actual_type.simpleString()}"
            )
    if errors:
        raise PredictorSchemaError("; ".join(errors))


def _expected_type(predictor: Predictor) -> type[DataType]:
    if not predictor.categorical:
        return NumericType
    return IntegralType if predictor.is_integer else StringType
