"""Sigma clipping: iteratively remove outliers until each group's mean converges."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.columns import column
from tradeloom.operators.joins import Lookup, join_lookups
from tradeloom.operators.reshape import union_by_name
from tradeloom.sources.storage import materialize

# Groups with at most this many distinct values are clipped in a single task.
TASK_VALUES = 1_000_000

_FIGURES = "round_count int, kept_count bigint, removed_count bigint, mean double, deviation double"


def sigma_clip(
    df: DataFrame, key: str, value_col: str, sigma: float = 3.0
) -> DataFrame:
    """Iteratively drop values over `sigma` sample standard deviations from their key's mean.

    Returns `round_count` (iterations that removed outliers), `kept_count`, `removed_count`, and the
    `mean` and `deviation` of the remaining values. Rows with a missing key or value are skipped.

    The input is scanned once and aggregated to counts per distinct value. A low-cardinality group
    then needs a single task, regardless of its row or iteration count. Larger groups are clipped
    in distributed iterations until they converge or fit in one task.
    """
    if sigma < 1:
        raise ValueError("a limit under one deviation could remove every value")
    pairs = df.select(
        column(key).alias("key"), column(value_col).cast("double").alias("value")
    ).dropna()
    counts = pairs.groupBy("key", "value").agg(F.count("*").alias("copies"))
    values = counts.withColumns(
        {"round_count": F.lit(0), "removed_count": F.lit(0).cast("bigint")}
    )
    result_schema = f"key {df.schema[key].dataType.simpleString()}, {_FIGURES}"

    results = []
    while values is not None:
        small_groups, large_groups = _split_by_group_size(materialize(values))
        results.append(
            small_groups.groupBy("key").applyInArrow(
                _make_local_clipper(sigma), result_schema
            )
        )
        values = None
        if large_groups is not None:
            converged, values = _clip_once(large_groups, sigma)
            results.append(converged)
    return union_by_name(*results).withColumnRenamed("key", key)


def _split_by_group_size(values: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the groups that fit in one task, and the larger groups (None if there are none)."""
    large_keys = values.groupBy("key").count().filter(F.col("count") > TASK_VALUES)
    if large_keys.isEmpty():
        return values, None
    joined = join_lookups(values, Lookup(materialize(large_keys), ["key"]))
    is_small = F.col("count").isNull()
    return joined.filter(is_small).drop("count"), joined.filter(~is_small).drop("count")


def _clip_once(values: DataFrame, sigma: float) -> tuple[DataFrame, DataFrame]:
    """Run one distributed iteration. Return converged groups' stats and other groups' inliers."""
    value, frequency = F.col("value"), F.col("copies")
    means = values.groupBy("key").agg(
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean")
    )
    distance = F.abs(value - F.col("mean"))
    stddev = F.sqrt(
        F.try_divide(F.sum(frequency * distance * distance), F.sum(frequency) - 1)
    )
    moments = (
        join_lookups(values, Lookup(materialize(means), ["key"]))
        .groupBy("key", "mean")
        .agg(stddev.alias("deviation"))
    )
    is_outlier = (distance > sigma * F.col("deviation")).eqNullSafe(True)
    flagged = join_lookups(values, Lookup(materialize(moments), ["key"])).withColumn(
        "is_far", is_outlier
    )
    group_stats = materialize(
        flagged.groupBy("key", "round_count", "removed_count", "mean", "deviation").agg(
            F.sum(frequency).alias("kept_count"),
            F.sum(F.when(F.col("is_far"), frequency).otherwise(0)).alias("far_count"),
        )
    )
    remaining = (
        join_lookups(flagged, Lookup(group_stats.select("key", "far_count"), ["key"]))
        .filter((F.col("far_count") > 0) & ~F.col("is_far"))
        .withColumn("round_count", F.col("round_count") + 1)
        .withColumn("removed_count", F.col("removed_count") + F.col("far_count"))
        .select(values.columns)
    )
    return group_stats.filter(F.col("far_count") == 0).drop("far_count"), remaining


def _make_local_clipper(sigma: float) -> Callable[[pa.Table], pa.Table]:
    def clip(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        values = group["value"].to_numpy()
        counts = group["copies"].to_numpy()
        round_count = group["round_count"][0].as_py()
        removed_count = group["removed_count"][0].as_py()
        while True:
            kept_count = int(counts.sum())
            mean = np.average(values, weights=counts) if len(values) > 1 else values[0]
            distances = np.abs(values - mean)
            stddev = np.sqrt((counts * distances**2).sum() / max(kept_count - 1, 1))
            is_outlier = distances > sigma * stddev
            if not is_outlier.any():
                break
            round_count = round_count + 1
            removed_count = removed_count + int(counts[is_outlier].sum())
            values = values[~is_outlier]
            counts = counts[~is_outlier]
        return pa.table(
            {
                "key": group["key"].slice(0, 1),
                "round_count": pa.array([round_count], pa.int32()),
                "kept_count": [kept_count],
                "removed_count": [removed_count],
                "mean": [mean],
                "deviation": pa.array(
                    [stddev if kept_count > 1 else None], pa.float64()
                ),
            }
        )

    return clip
