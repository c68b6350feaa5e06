"""Versioned output tables that remain readable during writes.

Each write goes to a hidden staging folder, which is renamed to the Parquet folder ``version=N`` on
completion. Replaced versions are archived under ``_superseded``, which readers ignore, so a plain
Parquet read after ``Table.write`` returns each row once. Upserts add delta layers, which only
``Table.read`` merges. Data is never overwritten or deleted, and a table supports only one writer at
a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskglass.functions import sql
from riskglass.session import run_concurrently
from riskglass.sources.folders import Folder

MANIFEST = "_manifest.json"
SUPERSEDED = "_superseded"
VERSION = "version"
# Keyed tables are clustered by a hash bucket of the key, so lookups can skip unrelated buckets.
BUCKET, BUCKETS = "key_bucket", 4096
# Each upsert writes only changed rows as a new layer. At this limit, the newest are compacted.
MAX_LAYERS = 10


class Table:
    """A versioned output table stored in its own folder."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def exists(self) -> bool:
        return self._manifest() is not None

    def progress(self) -> dict:
        """Return the metadata stored with the latest commit, which jobs use to resume."""
        manifest = self._manifest()
        return manifest["progress"] if manifest else {}

    def read(self) -> DataFrame:
        manifest = self._required_manifest()
        return _resolve_current_snapshot(
            self._stored(manifest, manifest["layers"]), manifest
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows of a keyed table whose key is in ``keys_df``, using bucket pruning."""
        manifest = self._required_manifest()
        keys = manifest["keys"]
        df = self._stored(manifest, manifest["layers"])
        bucket_ids = [
            str(row[0]) for row in keys_df.select(_bucket(keys)).distinct().collect()
        ]
        if len(bucket_ids) < BUCKETS // 2:
            df = df.filter(f"{BUCKET} IN ({', '.join(bucket_ids) or 'NULL'})")
        return _resolve_current_snapshot(
            df.join(keys_df.select(*keys).distinct(), keys, "left_semi"), manifest
        )

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        progress: Mapping | None = None,
    ) -> Table:
        """Replace the table's contents."""
        return self._commit(df, partition_by, progress, keys=[], beneath=[])

    def upsert(self, df: DataFrame, keys: Sequence[str], progress: Mapping) -> Table:
        """Insert or replace rows by key. ``df`` must contain one row per key."""
        manifest = self._manifest()
        if manifest and manifest["keys"] != list(keys):
            raise ValueError(f"{self.folder.path} is not keyed by {', '.join(keys)}")
        layers = manifest["layers"] if manifest else []
        if len(layers) >= MAX_LAYERS:
            # Compact an older layer only once the newer layers combined have reached its size.
            sizes = [self._version(version).size() for version in layers]
            candidates = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            start = next(candidates, len(layers) - 1)
            existing_df = self._stored(manifest, layers[start:]).drop(BUCKET)
            combined_df = existing_df.unionByName(
                df.withColumn(VERSION, F.lit(layers[-1] + 1))
            )
            df, layers = (
                _get_latest_records(combined_df, keys).select(*df.columns),
                layers[:start],
            )
        return self._commit(df, (), progress, keys=list(keys), beneath=layers)

    def superseded(self) -> list[str]:
        """Return the paths of archived versions, which readers no longer need."""
        archive = Table(self.folder / SUPERSEDED)
        return archive._paths(archive._versions())

    def _commit(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        progress: Mapping | None,
        keys: list[str],
        beneath: list[int],
    ) -> Table:
        existing_versions = self._versions()
        new_version = max(existing_versions, default=0) + 1
        manifest = {
            "schema": df.schema.jsonValue(),
            "keys": keys,
            "layers": [*beneath, new_version],
            "progress": dict(progress or {}),
        }
        if keys:
            df = df.withColumn(BUCKET, _bucket(keys))
            df = df.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET)
        staging_folder = self.folder / f"_draft-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(staging_folder.path)
        staging_folder.write_text(MANIFEST, json.dumps(manifest))
        staging_folder.move_to(self._version(new_version))
        for version in set(existing_versions) - set(beneath):
            self._version(version).move_to(
                Table(self.folder / SUPERSEDED)._version(version)
            )
        return self

    def _stored(self, manifest: dict, layers: Sequence[int]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if manifest["keys"]:
            schema.add(BUCKET, "integer")
        return _read_parquet(self.folder, schema, self._paths(layers))

    def _version(self, version: int) -> Folder:
        return self.folder / f"{VERSION}={version}"

    def _paths(self, versions: Sequence[int]) -> list[str]:
        return [self._version(version).path for version in versions]

    def _versions(self) -> list[int]:
        return sorted(map(int, _list_partition_values(self.folder, VERSION)))

    def _manifest(self) -> dict | None:
        for version in reversed(self._versions()):
            text = self._version(version).read_text(MANIFEST)
            if text is not None:
                return json.loads(text)
        return None

    def _required_manifest(self) -> dict:
        if manifest := self._manifest():
            return manifest
        raise FileNotFoundError(f"no complete table in {self.folder.path}")


class PartitionedTable:
    """A table partitioned by one string column, whose partitions are replaced independently."""

    def __init__(self, folder: Folder, column: str):
        self.folder = folder
        self.column = column

    def part(self, value: str) -> Table:
        return Table(self.folder / f"{self.column}={value}")

    def parts(self) -> list[Table]:
        return [
            self.part(value)
            for value in _list_partition_values(self.folder, self.column)
        ]

    def exists(self) -> bool:
        return any(partition.exists() for partition in self.parts())

    def read(self) -> DataFrame:
        """Read all committed partitions. Filters on the partition column prune partitions."""
        paths, schema = [], None
        for partition in self.parts():
            if manifest := partition._manifest():
                paths += partition._paths(manifest["layers"])
                schema = StructType.fromJson(manifest["schema"]).add(
                    self.column, "string"
                )
        if schema is None:
            raise FileNotFoundError(f"no complete part in {self.folder.path}")
        return _read_parquet(self.folder, schema, paths).select(*schema.names)


def write_tables(
    folder: Folder, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write independent DataFrames concurrently, each to a named table, and read them back."""

    def write(name: str) -> DataFrame:
        return Table(folder / name).write(tables[name]).read()

    return dict(
        zip(
            tables,
            run_concurrently(folder.spark, [partial(write, name) for name in tables]),
        )
    )


def register_table(table: Table | PartitionedTable, name: str) -> None:
    """Register a written table as a catalog view so any session can query its current data."""
    df = table.read()
    if df.inputFiles():
        source, to_sql = (
            f"FROM parquet.{sql.identifier(table.folder.path)}",
            sql.identifier,
        )
    else:
        source, to_sql = "WHERE false", lambda _: "NULL"
    columns = [
        f"CAST({to_sql(c)} AS {dtype}) AS {sql.identifier(c)}" for c, dtype in df.dtypes
    ]
    df.sparkSession.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} {source}"
    )


def _list_partition_values(folder: Folder, column: str) -> list[str]:
    prefix = f"{column}="
    return [
        name.removeprefix(prefix) for name in folder.names() if name.startswith(prefix)
    ]


def _read_parquet(base: Folder, schema: StructType, paths: Sequence[str]) -> DataFrame:
    return base.spark.read.schema(schema).option("basePath", base.path).parquet(*paths)


def _bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def _resolve_current_snapshot(layers_df: DataFrame, manifest: dict) -> DataFrame:
    df = (
        _get_latest_records(layers_df, manifest["keys"])
        if len(manifest["layers"]) > 1
        else layers_df
    )
    return df.select(
        *map(sql.identifier, StructType.fromJson(manifest["schema"]).names)
    )


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(VERSION)))
    return df.withColumn("_age", row_num).filter(F.col("_age") == 1)
