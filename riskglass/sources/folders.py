"""Utilities for Hadoop-compatible file systems and shared scratch storage."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Small row groups limit per-task memory when individual rows hold large blocks of data.
ROW_GROUP_BYTES = 16 * 2**20

_setup_lock = threading.Lock()


class Folder:
    """A file system path that may not exist yet. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def locate(self) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this folder."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def is_file(self) -> bool:
        fs, hadoop_path = self.locate()
        return fs.isFile(hadoop_path)

    def names(self) -> list[str]:
        fs, hadoop_path = self.locate()
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def read_text(self, name: str) -> str | None:
        fs, hadoop_path = (self / name).locate()
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        fs, staging_path = (self / f"{name}.draft").locate()
        stream = fs.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        (self / f"{name}.draft").move_to(self / name)

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, failing rather than overwriting if it already exists."""
        fs, target_path = target.locate()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(self.locate()[1], target_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def size(self) -> int:
        fs, hadoop_path = self.locate()
        return fs.getContentSummary(hadoop_path).getLength()


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    with _setup_lock:
        path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if not path:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            path = tempfile.mkdtemp(prefix="riskglass-")
            atexit.register(shutil.rmtree, path, ignore_errors=True)
        folder = Folder(spark, path)
        fs, hadoop_path = folder.locate()
        if not f"{sc.getCheckpointDir()}/".startswith(
            f"{fs.makeQualified(hadoop_path)}/"
        ):
            sc.setCheckpointDir(path)
    return folder


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return the folder at ``path``, defaulting to a new one in shared scratch storage."""
    return (
        Folder(spark, path)
        if path
        else get_shared_folder(spark) / f"riskglass-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class WorkingTable:
    """A DataFrame materialized as Parquet in a new shared scratch folder for repeated reads.

    The folder is deleted when the table is closed, or otherwise on application exit. The data is
    read back with its original schema unless ``read_as`` specifies a storage-compatible one.
    """

    def __init__(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        cache: bool = False,
        read_as: StructType | None = None,
    ):
        spark = df.sparkSession
        self._folder = resolve_output_folder(spark)
        writer = df.write.partitionBy(*partition_by).option(
            "parquet.block.size", ROW_GROUP_BYTES
        )
        writer.parquet(self._folder.path)
        fs, hadoop_path = self._folder.locate()
        fs.deleteOnExit(hadoop_path)
        self.rows = spark.read.schema(read_as or df.schema).parquet(self._folder.path)
        if cache:
            self.rows.persist()

    @cached_property
    def partitions(self) -> int:
        return self.rows.rdd.getNumPartitions()

    def __enter__(self) -> WorkingTable:
        return self

    def __exit__(self, *error) -> None:
        self.close()

    def close(self) -> None:
        """Unpersist the DataFrame and delete the folder that this object created."""
        self.rows.unpersist()
        fs, hadoop_path = self._folder.locate()
        fs.delete(hadoop_path, True)


class CheckpointedRDD:
    """An RDD of Python objects, cached for repeated reads and checkpointed to shared storage."""

    def __init__(self, spark: SparkSession, rdd: RDD):
        get_shared_folder(spark)
        # The JVM already sees the items as serialized bytes. Any other level would compress them.
        self.items = rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.items.checkpoint()
        self.items.count()
        self._folder = Folder(spark, self.items.getCheckpointFile())
        self._outdated: list[RDD] = []

    def update(self, func: Callable) -> None:
        """Lazily map and cache each item. The result remains recoverable from the checkpoint."""
        self._outdated.append(self.items)
        self.items = self.items.map(func).persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def free_outdated(self) -> None:
        """Unpersist the RDDs replaced by updates. Call after a job has materialized the new one."""
        while self._outdated:
            self._outdated.pop().unpersist()

    def close(self) -> None:
        """Unpersist the RDDs and delete the checkpoint that this object created."""
        self.free_outdated()
        self.items.unpersist()
        fs, hadoop_path = self._folder.locate()
        fs.delete(hadoop_path, True)
