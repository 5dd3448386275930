"""Deterministic salts that spread a hot key's rows, even exact duplicates, across partitions.

A row hash would give duplicates the same salt. A random salt would change when a task is retried,
for example after executor loss, causing rows to be lost or duplicated in the shuffle.
"""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION_COLUMN = "_position"


def with_row_position(scan_df: DataFrame) -> DataFrame:
    """Add each row's position in source order, which is stable across task retries.

    `scan_df` must read a single table, with only filters and projections applied. Parquet's row
    index is preferred because, unlike a generated ID, it does not block predicate pushdown.
    """
    with suppress(AnalysisException):
        metadata = scan_df.metadataColumn("_metadata")
        if "row_index" in scan_df.select(metadata).schema[0].dataType.names:
            return scan_df.withColumn(POSITION_COLUMN, metadata["row_index"])
    return scan_df.withColumn(POSITION_COLUMN, F.monotonically_increasing_id())


def get_salt_column(df: DataFrame) -> Column:
    """Return the row position column if present, falling back to the coarser partition ID."""
    return (
        F.col(POSITION_COLUMN)
        if POSITION_COLUMN in df.columns
        else F.spark_partition_id()
    )
