"""Joins that handle data skew by broadcasting small tables and salting hot keys."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.columns import column
from tradeloom.operators.salting import (
    POSITION_COLUMN,
    get_salt_column,
    with_row_position,
)
from tradeloom.operators.sizing import estimate_size_bytes, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.tradeloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20

# Spark estimates sizes from compressed files. In memory, rows are about this many times larger.
FILE_EXPANSION = 4

# Approximate maximum on-disk size of each lookup partition in a shuffle hash join.
HASHED_PART_BYTES = 8 << 20

# Fraction of rows sampled to detect hot keys. This affects only partitioning, never the result.
HOT_KEY_SAMPLE_FRACTION = 0.02

# Salt buckets are this many times smaller than an average task, so load evens out across tasks.
SALT_BUCKETS_PER_TASK = 8

# Streams cannot be sampled for hot keys in advance, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 32


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes for which this package requests a broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key (`keys`).

    A table that `grows` with the fact table, such as customers, is broadcast only within the
    session's auto-broadcast threshold. Others, such as a calendar, have few keys to shuffle on and
    are broadcast up to `spark.tradeloom.broadcastLimitBytes`. `measured_bytes` overrides Spark's
    size estimate, which does not account for filter selectivity.

    A `hashed` table that is too large to broadcast uses a shuffle hash join. Each task holds a
    bounded partition of it in memory, which avoids sorting and spilling the probe side. Its size
    must be known from its files, so it should not be the result of a join.
    """

    table: DataFrame
    keys: Sequence[str]
    grows: bool = False
    measured_bytes: int | None = None
    hashed: bool = False

    def fits_broadcast(self) -> bool:
        """Return whether the table is small enough to broadcast."""
        spark = self.table.sparkSession
        if self.measured_bytes is not None:
            return self.measured_bytes <= broadcast_limit(spark)
        limit = broadcast_limit(spark) // FILE_EXPANSION
        if self.grows:
            threshold = (
                spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
            )
            limit = min(limit, threshold)
        return estimate_size_bytes(self.table) <= limit


def join_lookups(df: DataFrame, *lookups: Lookup, is_scan: bool = False) -> DataFrame:
    """Left-join lookups to a batch or streaming DataFrame without adding or dropping rows.

    Small lookups are broadcast. The others use a shuffle join with hot keys salted, and are joined
    first, while the rows are still narrow. Set `is_scan` if `df` is a direct scan of one table,
    which allows finer-grained salting.
    """
    small_lookups, large_lookups = [], []
    for lookup in lookups:
        (small_lookups if lookup.fits_broadcast() else large_lookups).append(lookup)
    joined = with_row_position(df) if large_lookups and is_scan else df
    for lookup in large_lookups:
        joined = _salted_join(joined, lookup, _salt_bucket_count(df, lookup.keys))
    for lookup in small_lookups:
        joined = joined.join(F.broadcast(lookup.table), list(lookup.keys), "left")
    return joined if POSITION_COLUMN in df.columns else joined.drop(POSITION_COLUMN)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for hot keys, whose rows would fill at least half an average task."""
    return _salt_bucket_count(df, keys) > 1


def _salt_bucket_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the salt bucket count for each row's key: 1, unless the key would fill half a task.

    Null is treated like any other key. There can be at most two hot keys per task.
    """
    if df.isStreaming:
        return F.lit(STREAM_SALT_BUCKETS)
    num_partitions = get_shuffle_partitions(df)
    hash_col = F.xxhash64(*map(column, keys))
    sample_df = df.select(hash_col.alias("hash")).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    counts = dict(
        sample_df.rollup("hash")
        .count()
        .orderBy(F.desc("count"))
        .take(2 * num_partitions + 1)
    )
    grand_total = counts.pop(None, 0)

    hot_hashes = defaultdict(list)
    for key_hash, count in counts.items():
        skew_ratio = num_partitions * count / grand_total
        if skew_ratio >= 0.5:
            hot_hashes[2 ** ceil(log2(skew_ratio * SALT_BUCKETS_PER_TASK))].append(
                key_hash
            )
    cases = [
        F.when(hash_col.isin(hashes), num_buckets)
        for num_buckets, hashes in hot_hashes.items()
    ]
    return F.coalesce(*cases, F.lit(1))


def _salted_join(df: DataFrame, lookup: Lookup, num_buckets: Column) -> DataFrame:
    """Left-join on salted keys, replicating each lookup row to all of its key's salt buckets."""
    key_casts = {key: column(key).cast(df.schema[key].dataType) for key in lookup.keys}
    lookup_df = lookup.table.withColumns(key_casts)
    lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted = df.withColumn("_salt", (get_salt_column(df) % num_buckets).cast("int"))
    keys = [*lookup.keys, "_salt"]
    if lookup.hashed:
        num_partitions = ceil(estimate_size_bytes(lookup.table) / HASHED_PART_BYTES)
        if num_partitions > get_shuffle_partitions(df):
            salted = salted.repartition(num_partitions, *keys)
            lookup_df = lookup_df.repartition(num_partitions, *keys)
        lookup_df = lookup_df.hint("shuffle_hash")
    return salted.join(lookup_df, keys, "left").drop("_salt")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys have no match in `other`, using null-safe equality.

    Intended for unique keys. Deduplicate a table with hot keys to one row per key first.
    """
    other_keys = other.select(
        [column(key).alias(f"_known{i}") for i, key in enumerate(keys)]
    )
    conditions = [
        column(key).eqNullSafe(F.col(f"_known{i}")) for i, key in enumerate(keys)
    ]
    return df.join(other_keys, conditions, "left_anti")
