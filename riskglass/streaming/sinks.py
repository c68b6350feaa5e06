"""Streaming sinks with exactly-once write semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskglass.sources.folders import Folder, WorkingTable
from riskglass.sources.tables import Table

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, with a ``read`` callable for its current output."""

    writer: DataStreamWriter
    output: Folder
    read: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "1 minute", or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer.trigger(**trigger)
        # A query copies the session config on start. Values set by the caller take precedence.
        conf = self.output.spark.conf
        unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, STATE_SETTINGS[key])
            return writer.option(
                "checkpointLocation", (self.output / "checkpoint").path
            ).start()
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start().awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Upsert:
    """An upsert target. ``changes`` maps a micro-batch to the rows to upsert, one per key."""

    table: Table
    keys: Sequence[str]
    changes: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df


def build_append_job(
    df: DataFrame, output: Folder, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Build a job that appends the stream to the Parquet table ``rows`` in the output folder."""
    path = (output / "rows").path
    writer = (
        df.writeStream.format("parquet").partitionBy(*partition_by).option("path", path)
    )
    return StreamJob(
        writer, output, lambda: output.spark.read.schema(df.schema).parquet(path)
    )


def build_upsert_job(df: DataFrame, output: Folder, *upserts: Upsert) -> StreamJob:
    """Build a job that upserts each micro-batch into the tables in order. The first is its result.

    Writes are idempotent: each table records its last committed batch id, so a batch replayed after
    a restart is not applied twice.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Fully consuming the batch commits the streaming state, and must also happen on a replay.
        with WorkingTable(batch_df) as staged_batch:
            for upsert in upserts:
                last_batch_id = upsert.table.progress().get("batch", -1)
                if batch_id < last_batch_id:
                    raise RuntimeError(
                        f"{upsert.table.folder.path} is ahead of the checkpoint"
                    )
                if batch_id > last_batch_id:
                    updates_df = upsert.changes(staged_batch.rows)
                    upsert.table.upsert(updates_df, upsert.keys, {"batch": batch_id})

    writer = df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(writer, output, upserts[0].table.read)
