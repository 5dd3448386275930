"""Intermediate tables in the folder `spark.checkpoint.dir`, where they survive lost executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tradeloom.session import session_settings
from tradeloom.sources.storage import join_path, scratch_folder, temporary_folder

# Upstream shuffle files are not read again once a table is written, so delete them immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchStorage:
    """Storage for intermediate tables. Defaults to the location and lifetime of `scratch_folder`."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch_folder(spark)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame as Parquet and return a DataFrame that reads it back."""
        path = join_path(self.folder, uuid.uuid4().hex)
        with session_settings(self.spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)

    def store_bucketed(self, df: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Materialise a DataFrame bucketed by `key`, so grouping or joining on it needs no shuffle."""
        table_name = f"scratch_{uuid.uuid4().hex}"
        num_buckets = min(
            num_buckets,
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        writer = df.write.bucketBy(num_buckets, key)
        path = join_path(self.folder, table_name)
        with session_settings(self.spark, _SHUFFLE_CLEANUP_CONF):
            writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
        try:
            return self.spark.table(table_name)
        finally:
            # Dropping an external table keeps its files, and the DataFrame retains the bucket spec.
            self.spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[ScratchStorage]:
    """Yield scratch storage for tables that are needed only inside the `with` block."""
    with temporary_folder(spark) as folder:
        yield ScratchStorage(spark, folder)


def persist_in_scope(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame for the enclosing `scratch_scope`, or the application if none."""
    return ScratchStorage(df.sparkSession).store(df)
