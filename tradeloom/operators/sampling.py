"""Exact-size random sampling that is independent of row order and file layout.

A seeded 64-bit hash defines a random order over integer keys. The hash is one-to-one on such
keys, so there are no ties. The key at a given rank is found without sorting (radix select), by
counting hashes per bit prefix and then subdividing the bucket that contains the rank.
"""

import math
import random
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.columns import column
from tradeloom.operators.reshape import literal_table
from tradeloom.schemas import BIGINT, INT, build_schema

# Each pass collects about 2 ** PREFIX_BITS bucket counts.
PREFIX_BITS = 12

_HASH_BITS = 64
_FEWEST_BITS_PER_PASS = 4


class _Bucket(NamedTuple):
    prefix: int
    size: int
    lowest_key: int
    highest_key: int


def exact_sample_predicate(
    df: DataFrame, key: str, fraction: float, seed: int
) -> Column:
    """Return a predicate that matches exactly floor(fraction * n) of the n distinct integer keys.

    It depends only on the key, so duplicates are sampled together and filtering needs no shuffle.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")

    def get_cutoff_rank(key_count: int) -> list[int]:
        size = math.floor(key_count * Fraction(str(fraction)))
        return [size - 1] if size else []

    cutoff_keys = _find_keys_at_ranks(
        df.select(column(key).alias("key")).distinct(), seed, get_cutoff_rank
    )
    if not cutoff_keys:
        return F.lit(False)
    return _hash_key(column(key), seed) <= _hash_key(F.lit(cutoff_keys[0]), seed)


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows without replacement, or all rows if there are fewer.

    Rows that share the integer `key` must be exact duplicates. Each duplicate has its own rank,
    so it is as likely to be sampled as any other row, and is sampled at most once.
    """

    def sample_ranks(row_count: int) -> list[int]:
        return random.Random(seed).sample(range(row_count), min(size, row_count))

    sample_counts = Counter(
        _find_keys_at_ranks(df.select(column(key).alias("key")), seed, sample_ranks)
    )
    sampled_keys_df = literal_table(
        df.sparkSession, [*sample_counts.items()], build_schema(_key=BIGINT, _times=INT)
    )
    return (
        df.filter(column(key).isin(*sample_counts))
        .distinct()
        .join(sampled_keys_df, column(key) == F.col("_key"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times")))
        .drop("_key", "_times", "_copy")
    )


def _hash_key(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), key.cast("bigint"))


def _find_keys_at_ranks(
    keys_df: DataFrame, seed: int, select_ranks: Callable[[int], Sequence[int]]
) -> list[int]:
    """Return the keys at the 0-based hash-order ranks given by `select_ranks(row_count)`."""

    def hash_prefix(prefix_bits: int) -> Column:
        return F.shiftright(_hash_key(F.col("key"), seed), _HASH_BITS - prefix_bits)

    def collect_buckets(candidates_df: DataFrame, prefix_bits: int) -> list[_Bucket]:
        buckets_df = candidates_df.groupBy(hash_prefix(prefix_bits)).agg(
            F.count("*"), F.min("key"), F.max("key")
        )
        return sorted(_Bucket(*row) for row in buckets_df.collect())

    prefix_bits = PREFIX_BITS
    buckets = collect_buckets(keys_df, prefix_bits)
    targets = [
        _locate_rank(buckets, rank)
        for rank in select_ranks(sum(b.size for b in buckets))
    ]
    while unresolved := {b for b, _ in targets if b.lowest_key != b.highest_key}:
        step_bits = _HASH_BITS - prefix_bits
        if sum(b.size for b in unresolved) > 2**PREFIX_BITS:
            bit_budget = PREFIX_BITS - (len(unresolved) - 1).bit_length()
            step_bits = min(step_bits, max(bit_budget, _FEWEST_BITS_PER_PASS))
        candidates_df = keys_df.filter(
            hash_prefix(prefix_bits).isin(*(b.prefix for b in unresolved))
        )
        prefix_bits += step_bits
        children_by_prefix = defaultdict(list)
        for child in collect_buckets(candidates_df, prefix_bits):
            children_by_prefix[child.prefix >> step_bits].append(child)
        targets = [
            (
                _locate_rank(children_by_prefix[bucket.prefix], rank)
                if bucket in unresolved
                else (bucket, rank)
            )
            for bucket, rank in targets
        ]
    return [bucket.lowest_key for bucket, _ in targets]


def _locate_rank(buckets: Sequence[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket that contains `rank`, and the offset within that bucket."""
    for bucket in buckets:
        if rank < bucket.size:
            return bucket, rank
        rank -= bucket.size
    raise RuntimeError("the table changed while it was being sampled")
