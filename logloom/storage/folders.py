"""Folder operations on any file system that Spark can access, and the application's shared scratch space."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from logloom.operators.frames import MetricsCollector

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Folder:
    """A folder on a Hadoop file system. Its read and write methods are only for small metadata files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._new_path = self._hadoop("Path")
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _hadoop(self, class_name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{class_name}")

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the folder's fully qualified URI."""
        return self._fs.makeQualified(self._root).toString()

    def absolute_path(self) -> str:
        """Return the folder's absolute path, without scheme or host."""
        return self._fs.makeQualified(self._root).toUri().getPath()

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at this relative path."""
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(subfolder))
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
            for status in statuses
        ]

    def read_bytes(self, name: str) -> bytes:
        """Read a file as bytes."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def write(self, name: str, content: bytes) -> None:
        """Create or overwrite a file by renaming a temporary file, so readers never see a partial write."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self.has(name):
            self.move(temp_name, f"{self.path}/{name}")
            return
        options = self._gateway.new_array(self._hadoop("Options$Rename"), 1)
        options[0] = self._hadoop("Options$Rename").OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._child(temp_name), self._child(name), options)

    def move(self, name: str, new_path: str) -> None:
        """Move a file or subfolder within the same file system. The destination must not exist."""
        target = self._new_path(new_path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise OSError(f"cannot move {self.path}/{name} to {new_path}")

    def create_temporary(self) -> None:
        """Create this folder, which must not exist yet, and mark it for deletion when the application exits."""
        if self._fs.exists(self._root):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when the application exits.

    All executors must be able to access it, so the setting is optional only in local mode.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logloom-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    folder = Folder(spark, f"{checkpoint_dir.rstrip('/')}/logloom-{uuid.uuid4().hex}")
    folder.create_temporary()
    return folder.path


def materialize(
    df: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This truncates its lineage in a way that survives executor loss, and gives the optimizer its actual size.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count, without running a second job."""
    metrics = MetricsCollector()
    return materialize(metrics.watch(df, rows="1")), metrics["rows"]
