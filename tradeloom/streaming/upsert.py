"""Streaming upserts into a table that holds the latest row for each key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.operators.ranking import latest_per_key
from tradeloom.sources.storage import join_path, temporary_folder
from tradeloom.sources.warehouse import Warehouse
from tradeloom.streaming.sinks import run_streaming_query

KEY_RANGE = "key_range"

# Key ranges are sized so that the initial load writes about this many rows to each partition.
ROWS_PER_RANGE = 16_000_000
FILES_PER_RANGE = 8


@dataclass(frozen=True)
class UpsertTable:
    """A plain Parquet table that supports upserts, range-partitioned by its integer key.

    Each micro-batch rewrites only the affected partitions, which are few because new ids are
    increasing. The row with the highest `version` is kept for each key, so late-arriving data and
    replayed micro-batches are safe.
    """

    warehouse: Warehouse
    name: str
    key: str
    version: Sequence[str]

    def load_once(self, df: DataFrame) -> None:
        """Run the initial load unless the table exists. Rows sharing a key must be identical.

        The key range width is fixed at this point and stored in the key column's metadata.
        """
        if self.warehouse.has(self.name):
            return
        count, bounds = df.agg(
            F.count("*"), F.percentile_approx(self.key, [0.1, 0.9], 100)
        ).first()
        key_spacing = (bounds[1] - bounds[0]) // count + 1 if count else 1
        range_bits = min((key_spacing * ROWS_PER_RANGE).bit_length(), 62)
        partitioned_df = self._newest(df.distinct(), range_bits)
        self.warehouse.replace(self.name, partitioned_df, partition_by=KEY_RANGE)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert new keys and update rows with a lower or null version.

        Returns all rows in the affected partitions.
        """
        spark = self.warehouse.spark
        self.warehouse.settle(self.name)
        target_df = self.warehouse.read(self.name)
        target_df = target_df.withColumn(KEY_RANGE, F.col(KEY_RANGE).cast("bigint"))
        range_bits = target_df.schema[self.key].metadata["range_bits"]
        with temporary_folder(spark) as temp_dir:
            staging_path = join_path(temp_dir, "changes")
            latest_per_key(df, self.key, self.version).write.parquet(staging_path)
            changes_df = spark.read.schema(df.schema).parquet(staging_path)
            key_ranges = (
                changes_df.select(F.shiftright(self.key, range_bits))
                .distinct()
                .collect()
            )
            is_affected = F.col(KEY_RANGE).isin(
                [key_range for (key_range,) in key_ranges]
            )
            all_df = (
                target_df.filter(is_affected).drop(KEY_RANGE).unionByName(changes_df)
            )
            self.warehouse.replace_partitions(
                self.name, self._newest(all_df, range_bits), KEY_RANGE
            )
        return self.warehouse.read_as(self.name, target_df.schema).filter(is_affected)

    def consume(
        self,
        stream_df: DataFrame,
        on_upsert: Callable[[DataFrame], None] = lambda _df: None,
    ) -> None:
        """Upsert each micro-batch and call `on_upsert` with the rows of the affected partitions."""
        writer = stream_df.writeStream.foreachBatch(
            lambda df, _batch_id: on_upsert(self.upsert(df))
        )
        run_streaming_query(writer, self.warehouse, self.name)

    def _newest(self, df: DataFrame, range_bits: int) -> DataFrame:
        """Keep the latest row per key and repartition each key range into a few hash buckets.

        Assumes that each key has only a few rows.
        """
        bucket = F.pmod(F.xxhash64(self.key), F.lit(FILES_PER_RANGE))
        ranged_df = df.withColumns(
            {KEY_RANGE: F.shiftright(self.key, range_bits), "_lane": bucket}
        )
        key_window = Window.partitionBy(KEY_RANGE, "_lane", self.key)
        row_number = F.row_number().over(key_window.orderBy(*map(F.desc, self.version)))
        ranked_df = ranged_df.repartition(KEY_RANGE, "_lane").withColumn(
            "_place", row_number
        )
        latest_df = ranked_df.filter("_place = 1").drop("_lane", "_place")
        return latest_df.withMetadata(self.key, {"range_bits": range_bits})
