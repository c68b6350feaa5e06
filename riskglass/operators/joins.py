"""Lookup joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskglass.functions import sql
from riskglass.sources.folders import WorkingTable

BROADCAST_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 48
# Keys with more rows than this are salted. Only the most frequent keys can skew a shuffle.
ROWS_PER_SALT = 250_000
MAX_HOT_KEYS = 10_000


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a stored or checkpointed table is small enough to broadcast."""
    size_bytes = (
        table.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return size_bytes <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed table if it is small enough."""
    return F.broadcast(table) if is_broadcastable(table) else table


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, keys: DataFrame | None = None
) -> DataFrame:
    """Left join to a lookup table with unique keys, salting hot keys to spread them across tasks.

    ``keys`` is an optional, cheaper source for the key column of ``df``.
    """
    counts = (df if keys is None else keys).groupBy(F.col(key).alias("_hot")).count()
    hot_keys = counts.filter(F.col("count") > ROWS_PER_SALT).orderBy(
        F.desc("count"), "_hot"
    )
    num_salts = F.ceil(F.col("count") / ROWS_PER_SALT).alias("_salts")
    salts = F.broadcast(hot_keys.limit(MAX_HOT_KEYS).select("_hot", num_salts))

    def with_salt_count(side: DataFrame) -> DataFrame:
        return side.join(salts, F.col(key).eqNullSafe(F.col("_hot")), "left").fillna(
            {"_salts": 1}
        )

    # The partition ID separates duplicate rows and is stable across task retries.
    row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
    salted = with_salt_count(df).select(
        *df.columns, F.pmod(row_hash, "_salts").alias("_salt")
    )
    replicated = with_salt_count(lookup).select(
        *lookup.columns, F.expr("explode(sequence(0L, _salts - 1)) AS _salt")
    )
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def look_up(
    df: DataFrame, entries: DataFrame, features: Sequence[str], prefix: str
) -> DataFrame:
    """Add a ``<prefix><feature>`` column per feature with its lookup value, or null if unmatched.

    ``entries`` has one ``value`` per ``feature`` and ``key``; matching is null-safe. A feature's
    entries are broadcast if they are small enough, and joined with salted keys otherwise.
    """
    entries = WorkingTable(
        entries.filter(F.col("feature").isin(*features)), ["feature"]
    ).rows
    stats_df = entries.groupBy("feature").agg(
        F.expr(f"sum(zeroifnull(octet_length(string(key))) + {ROW_OVERHEAD_BYTES})"),
        F.expr("max(if(key IS NULL, value, NULL))"),
    )
    stats_by_feature = {feature: stats for feature, *stats in stats_df.collect()}
    dtypes = dict(df.dtypes)
    joined = df
    value_cols = []
    for feature in features:
        size_bytes, null_value = stats_by_feature.get(feature, (0, None))
        key = sql.identifier(feature)
        value = sql.identifier(prefix + feature)
        lookup = entries.filter(f"feature = {sql.literal(feature)}").selectExpr(
            f"try_cast(key AS {dtypes[feature]}) AS {key}", f"value AS {value}"
        )
        if size_bytes <= BROADCAST_BYTES:
            joined = joined.join(F.broadcast(lookup), feature, "left")
        else:
            joined = salted_join(joined, lookup, feature, df)
        value_cols.append(
            F.expr(f"nvl2({key}, {value}, {sql.literal(null_value)}) AS {value}")
        )
    return joined.select(*df.columns, *value_cols)
