"""Exact order statistics for columns too large to fit on one machine.

Spark's exact `percentile` collects all distinct values in one task, and a sort shuffles them all.
Instead, each pass here counts values in narrow ranges to locate the range containing each target
rank. The next pass subdivides only those ranges, until each holds one distinct value. Integers
usually take one or two passes, and a trillion distinct values four or five. Only counts are
shuffled, and each pass covers all columns.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.columns import column, nan_to_null

# Min and max are unknown in the first pass, so it uses logarithmic ranges, each about 1.6% wide.
RANGES_PER_LOG_UNIT = 64

# Approximate maximum number of non-empty buckets per range in later passes.
FAN_OUT = 4096

# Bucket count for a range with at most FAN_OUT values. Empty buckets cost nothing.
_FINEST_CUT = 1 << 40


class _Range(NamedTuple):
    series: int
    low: float
    high: float
    size: int


@dataclass(frozen=True)
class OrderStatistics:
    """A column's row and non-null counts, and its values at the requested 0-based ranks."""

    row_count: int
    value_count: int
    ranked: Mapping[int, float]

    @property
    def minimum(self) -> float | None:
        """The smallest value."""
        return self.ranked.get(0)

    @property
    def maximum(self) -> float | None:
        """The largest value."""
        return self.ranked.get(self.value_count - 1)

    def quantile(
        self, p: float, transform: Callable[[Column], Column] = lambda x: x
    ) -> Column:
        """Return a constant column interpolated at rank (n-1)p after a monotonic `transform`."""
        if not self.value_count:
            return F.lit(None).cast("double")
        lower, upper = (
            self.ranked[rank] for rank in _quantile_ranks(self.value_count, p)
        )
        start = transform(F.lit(lower))
        if lower == upper:
            return start
        return start + (transform(F.lit(upper)) - start) * (
            (self.value_count - 1) * p % 1
        )

    def trimmed_range(self, fraction: float) -> tuple[float | None, float | None]:
        """Return the min and max after trimming `fraction` of the values from each tail."""
        low, high = _trim_ranks(self.value_count, fraction)
        return self.ranked.get(low), self.ranked.get(high)


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float] = (),
    trims: Sequence[float] = (),
) -> dict[str, OrderStatistics]:
    """Compute the order statistics for the given quantiles and trims, ignoring null and NaN."""
    numeric_cols = [nan_to_null(column(name).cast("double")) for name in columns]
    values = df.select(F.posexplode(F.array(*numeric_cols)).alias("series", "value"))

    signed_log = F.signum("value") * F.log1p(F.abs("value"))
    ranges = _count_ranges(
        values.withColumn("part", F.floor(signed_log * RANGES_PER_LOG_UNIT))
    )
    row_count = sum(r.size for r in ranges) // len(columns)
    ranges = {r for r in ranges if r.low is not None}

    while True:
        stats_by_column, pending_ranges = {}, set()
        for series, name in enumerate(columns):
            column_ranges = sorted(r for r in ranges if r.series == series)
            count = sum(r.size for r in column_ranges)
            values_by_rank, unresolved = _resolve_ranks(
                column_ranges, _required_ranks(count, quantiles, trims)
            )
            stats_by_column[name] = OrderStatistics(row_count, count, values_by_rank)
            pending_ranges |= unresolved
        if not pending_ranges:
            return stats_by_column
        ranges = (ranges - pending_ranges) | _count_ranges(
            _subdivide_ranges(values, sorted(pending_ranges))
        )


def _quantile_ranks(count: int, p: float) -> tuple[int, int]:
    position = (count - 1) * p
    return math.floor(position), math.ceil(position)


def _trim_ranks(count: int, fraction: float) -> tuple[int, int]:
    trim_count = math.floor(count * Fraction(str(fraction)))
    return trim_count, count - 1 - trim_count


def _required_ranks(
    count: int, quantiles: Sequence[float], trims: Sequence[float]
) -> set[int]:
    if not count:
        return set()
    return {0, count - 1}.union(
        *(_quantile_ranks(count, p) for p in quantiles),
        *(_trim_ranks(count, fraction) for fraction in trims),
    )


def _count_ranges(values: DataFrame) -> set[_Range]:
    buckets_df = values.groupBy("series", "part").agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    return {_Range(*row) for row in buckets_df.drop("part").collect()}


def _resolve_ranks(
    ranges: Sequence[_Range], ranks: set[int]
) -> tuple[dict[int, float], set[_Range]]:
    """Return the values by rank known from the sorted ranges, and the ranges left to subdivide."""
    cumulative_counts = list(accumulate(r.size for r in ranges))
    values_by_rank, unresolved = {}, set()
    for rank in ranks:
        index = bisect_right(cumulative_counts, rank)
        value_range = ranges[index]
        end_rank = cumulative_counts[index]
        if value_range.low == value_range.high or rank == end_rank - value_range.size:
            values_by_rank[rank] = value_range.low
        elif rank == end_rank - 1:
            values_by_rank[rank] = value_range.high
        else:
            unresolved.add(value_range)
    return values_by_rank, unresolved


def _subdivide_ranges(values: DataFrame, ranges: Sequence[_Range]) -> DataFrame:
    """Filter to the values within `ranges` and assign each an equal-width bucket ID in `part`."""
    value, bucket_exprs = F.col("value"), []
    for index, (series, low, high, size) in enumerate(ranges):
        num_buckets = FAN_OUT if size > FAN_OUT else _FINEST_CUT
        bucket_id = F.floor((value - low) / (high - low) * num_buckets) + index * (
            _FINEST_CUT + 1
        )
        bucket_exprs.append(
            F.when((F.col("series") == series) & value.between(low, high), bucket_id)
        )
    return values.withColumn("part", F.coalesce(*bucket_exprs)).filter(
        F.col("part").isNotNull()
    )
