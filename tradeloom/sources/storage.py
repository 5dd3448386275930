"""File system helpers and scratch space for intermediate results on shared cluster storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tradeloom.errors import WarehouseError

# Directory of the innermost active `scratch_scope`.
_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def join_path(base_path: str, *parts: str) -> str:
    """Join path segments onto a local path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if the target already exists."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise WarehouseError(f"{source} could not be moved to {target}")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may leave it unset, because no other machine could read the stand-in.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise WarehouseError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradeloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, parent: str | None = None) -> str:
    """Create an empty scratch directory on shared storage.

    It is deleted when the application exits or, if no `parent` is given, when the enclosing
    `scratch_scope` exits.
    """
    scope_dir = None if parent else _SCRATCH_SCOPE.get()
    path = join_path(
        parent or scope_dir or get_checkpoint_dir(spark),
        f"tradeloom-{uuid.uuid4().hex}",
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    if not scope_dir:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Create an empty directory on shared storage and delete it when the context exits."""
    path = scratch_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all intermediate results created inside the context when it exits.

    Long-running applications should wrap each job in this context. Any data needed afterwards must
    be written to an explicit path or to a directory created outside the context.
    """
    with temporary_folder(spark) as scope_dir:
        token = _SCRATCH_SCOPE.set(scope_dir)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage.

    The result survives executor loss and gives the optimizer its actual size for join planning.
    """
    spark = df.sparkSession
    path = join_path(scratch_folder(spark), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
