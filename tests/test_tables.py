"""Test output tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskglass.sources.folders import Folder, resolve_output_folder, get_shared_folder
from riskglass.sources.tables import PartitionedTable, Table, register_table


def test_failed_write_leaves_previous_version_readable(spark, output):
    table = Table(output).write(spark.range(3), progress={"step": 1})
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(9).filter("assert_true(id < 8, 'stopped') IS NULL"), progress={}
        )
    assert (table.read().count(), table.progress()) == (3, {"step": 1})
    assert table.write(spark.range(5)).read().count() == 5
    assert (
        Path(table.superseded()[0]).name == "version=1"
        and Path(table.superseded()[0]).exists()
    )


def test_upserts_replace_by_key_and_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr("riskglass.sources.tables.MAX_LAYERS", 3)
    table, expected = Table(output), {}
    for step in range(5):
        table.upsert(
            spark.range(step, step + 3).withColumn("step", F.lit(step)), ["id"], {}
        )
        expected |= dict.fromkeys(range(step, step + 3), step)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(table.superseded()) == 3


def test_small_batches_avoid_full_table_scan_and_rewrite(spark, output):
    table = Table(output).upsert(
        spark.range(10**6).withColumn("step", F.lit(0)), ["id"], {}
    )
    for step in range(1, 13):
        table.upsert(spark.range(2).withColumn("step", F.lit(step)), ["id"], {})
    assert "version=1" in output.names() and table.superseded()

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    actual = Table(Folder(session, output.path)).look_up(session.range(1, 3))
    assert sorted(actual.collect()) == [(1, 12), (2, 0)]
    scan = actual._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 10**5


def test_missing_table_raises_and_empty_table_preserves_schema(spark, output):
    partitioned_table = PartitionedTable(output, "model")
    with pytest.raises(FileNotFoundError):
        partitioned_table.read()
    partitioned_table.part("7").write(
        spark.range(0).withColumn("day", F.current_date()), ["day"]
    )
    assert partitioned_table.read().dtypes == [
        ("id", "bigint"),
        ("day", "date"),
        ("model", "string"),
    ]
    assert partitioned_table.read().isEmpty()
    register_table(partitioned_table, "nothing_yet")
    assert spark.table("nothing_yet").dtypes == partitioned_table.read().dtypes
    assert spark.table("nothing_yet").isEmpty()


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert resolve_output_folder(spark).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
