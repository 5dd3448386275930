"""Data quality checks that count and list violations without modifying or dropping rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.columns import column
from tradeloom.operators.reshape import unpivot_columns


class KeyFingerprint(NamedTuple):
    """A table's row count and two order-independent checksums of its keys."""

    rows: int
    hash_xor: int | None
    hash_sum: int | None


def _count_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(column(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each `key_value` that appears in more than one row, with its `row_count`."""
    return _count_by_key(df, key).filter(F.col("row_count") > 1)


def find_orphan_keys(
    fact_df: DataFrame, key: str, dimension_df: DataFrame, dimension_key: str
) -> DataFrame:
    """Return each `key_value` in the fact table, including null, with no match in the dimension.

    Both sides are reduced to one row per key before the join, so hot keys cause no skew. An anti
    join is avoided because the optimizer may push it below the aggregation.
    """
    dimension_keys_df = dimension_df.select(
        column(dimension_key).alias("known")
    ).distinct()
    joined_df = _count_by_key(fact_df, key).join(
        dimension_keys_df, F.col("key_value") == F.col("known"), "left"
    )
    return joined_df.filter(F.col("known").isNull()).drop("known")


def key_fingerprint(df: DataFrame, key: str) -> KeyFingerprint:
    """Checksum a table's keys, including duplicates, to compare tables without shuffling rows."""
    key_hash = F.xxhash64(column(key))
    checksums_df = df.agg(
        F.count("*"), F.bit_xor(key_hash), F.sum(F.pmod(key_hash, 1 << 16))
    )
    return KeyFingerprint(*checksums_df.first())


def count_negative_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the number of negative values in each `column_name` as `violations`."""
    counts_df = df.agg(*(F.count_if(column(name) < 0).alias(name) for name in columns))
    return unpivot_columns(counts_df, columns, "column_name", "violations")


def count_with_sample_dates(
    df: DataFrame, key: str, date_col: str, max_samples: int = 5
) -> DataFrame:
    """Return each key's `row_count` of non-null dates and its earliest distinct `sample_dates`."""
    daily_counts_df = df.groupBy(key, date_col).agg(F.count(date_col).alias("rows"))
    date_rank = F.row_number().over(
        Window.partitionBy(key).orderBy(F.asc_nulls_last(date_col))
    )
    earliest_dates = F.sort_array(
        F.collect_list(F.when(F.col("place") <= max_samples, F.col(date_col)))
    )
    return (
        daily_counts_df.withColumn("place", date_rank)
        .groupBy(key)
        .agg(
            F.sum("rows").alias("row_count"),
            F.array_join(earliest_dates.cast("array<string>"), ",").alias(
                "sample_dates"
            ),
        )
    )
