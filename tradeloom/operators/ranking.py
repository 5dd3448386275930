"""Sorting, top-k selection and row numbering.

A sort key is a column name, with a leading '-' for descending order. Nulls always sort last,
and strings are ordered by Unicode code point.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.columns import column
from tradeloom.functions.numeric import percentage
from tradeloom.operators.salting import POSITION_COLUMN, get_salt_column
from tradeloom.operators.sizing import is_tiny, get_shuffle_partitions
from tradeloom.sources.storage import materialize

# Approximate maximum rows per range partition, so that a task can sort it without spilling.
ROWS_PER_RANGE = 1_000_000


def _to_sort_order(key: str) -> Column:
    if key.startswith("-"):
        return column(key[1:]).desc_nulls_last()
    return column(key).asc_nulls_last()


def sort_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by keys that uniquely identify each row."""
    return df.orderBy(*map(_to_sort_order, keys))


def sort_with_salt(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by keys that may be heavily skewed.

    A salt breaks ties, so a hot key can span several range partitions. The partition count is set
    explicitly because duplicates compress so well that AQE would coalesce their partitions again.
    It scales with the row count, which takes an extra scan, so `df` should be materialized.
    """
    sort_cols = [_to_sort_order(key) for key in keys]
    num_partitions = max(get_shuffle_partitions(df), ceil(df.count() / ROWS_PER_RANGE))
    salted_df = df.withColumn(POSITION_COLUMN, get_salt_column(df))
    partitioned_df = salted_df.repartitionByRange(
        num_partitions, *sort_cols, POSITION_COLUMN
    )
    return partitioned_df.drop(POSITION_COLUMN).sortWithinPartitions(*sort_cols)


def sort_by_category(df: DataFrame, name: str, categories: Sequence[str]) -> DataFrame:
    """Sort by each value's position in `categories`. Unlisted values follow in ascending order."""
    position = F.nullif(
        F.array_position(F.lit(list(categories)), column(name)), F.lit(0)
    )
    return df.orderBy(position.asc_nulls_last(), _to_sort_order(name))


def top_k(df: DataFrame, k: int, *keys: str) -> DataFrame:
    """Return the first k rows in key order. Each task keeps only k rows, avoiding a full sort."""
    return sort_rows(df, *keys).limit(k)


def latest_per_key(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the highest version. Aggregates partially before the shuffle."""
    non_key_cols = [name for name in df.columns if name != key]
    latest = F.max_by(F.struct(*non_key_cols), F.struct(*version_cols)).alias("latest")
    return df.groupBy(key).agg(latest).select(key, "latest.*")


def percent_of_total(df: DataFrame, value: Column, digits: int | None = None) -> Column:
    """Return `value` as a percentage of its sum over `df`, optionally rounded half to even.

    Computing the sum takes a second scan, so `df` should be materialized.
    """
    percent = percentage(value, df.agg(F.sum(value)).scalar())
    return percent if digits is None else F.bround(percent, digits)


def with_row_number(
    df: DataFrame, group_col: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive, 0-based row number within each group.

    A table too large for one task is range-partitioned. Each partition is numbered independently
    and then offset by the group's row count in earlier partitions.
    """
    materialized_df = materialize(df)
    if is_tiny(materialized_df):
        group_window = Window.partitionBy(group_col).orderBy(*order_cols)
        return materialized_df.coalesce(1).withColumn(
            output_col, F.row_number().over(group_window).cast("bigint") - 1
        )

    partitioned_df = materialized_df.repartitionByRange(
        get_shuffle_partitions(df), group_col, *order_cols
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_range")
    )
    offsets_df = partitioned_df.groupBy(group_col, "_range").count()
    offsets_df = offsets_df.select(
        group_col, "_range", (cumulative_count - F.col("count")).alias("_start")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(group_col, "_range").orderBy(*order_cols)
    )
    position = F.col("_start") + local_row_number - 1
    return partitioned_df.join(offsets_df, [group_col, "_range"]).select(
        *df.columns, position.alias(output_col)
    )
