"""Deterministic k-means over a few standardized numeric columns.

Lloyd's iterations run on all rows as plain aggregations. They start from the best of several
k-means++ initializations on a grid summary of the data. This saves most full passes, avoids poor
local optima and, unlike initializing from a sample, is independent of partitioning.
The initializations run together, one aggregation per step, and only their centers are collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.functions.columns import column, quoted
from tradeloom.functions.numeric import sample_stddev
from tradeloom.operators.reshape import literal_table
from tradeloom.operators.sizing import unshuffled_if_tiny
from tradeloom.sources.storage import materialize

GRID_STEP = 0.2
NUM_INITIALIZATIONS = 12

# Pick the best initialization once an iteration reduces the lowest error by at most this fraction.
MIN_INIT_IMPROVEMENT = 0.005

# Centers have converged once updating them would reassign at most this fraction of the rows.
CONVERGENCE_TOLERANCE = 0.005

# Floating-point sums vary slightly between runs. Rounding keeps the assignments deterministic.
_SIGNIFICANT_DIGITS = 9

# Points closer than this are treated as identical, since rounded centers cannot separate them.
_RESOLUTION = 1e-7

Point = tuple[float, ...]


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale each feature to zero mean and unit standard deviation. Constant features become 0."""
    moments = df.agg(
        *(
            F.array(F.avg(column(name)), sample_stddev(column(name)))
            for name in features
        )
    ).first()
    return df.withColumns(
        {
            name: (
                (column(name) - _round_significant(mean)) / _round_significant(stddev)
                if stddev
                else F.lit(0.0)
            )
            for name, (mean, stddev) in zip(features, moments)
        }
    )


def k_means(df: DataFrame, features: Sequence[str], k: int, seed: int) -> Column:
    """Fit k-means and return an expression for each row's zero-based cluster index.

    No cluster is empty if there are at least k distinct points. `df` is scanned several times.
    """
    centers, prev_centers = _initialize_centers(df, features, k, seed), None
    if not centers:
        return F.lit(0)
    while True:
        clusters = _compute_cluster_stats(
            df, features, centers, prev_centers or centers
        )
        splittable = [cluster for cluster in clusters if cluster.is_divisible]
        num_reassigned = sum(c.moved for c in clusters)
        num_rows = sum(c.size for c in clusters)
        if len(clusters) < k and splittable:
            outlier = tuple(max(cluster.farthest for cluster in splittable)[1:])
            centers, prev_centers = [
                *(centers[c.cluster] for c in clusters),
                outlier,
            ], None
        elif prev_centers and num_reassigned <= CONVERGENCE_TOLERANCE * num_rows:
            return _nearest_center(features, prev_centers)
        else:
            prev_centers = [centers[c.cluster] for c in clusters]
            centers = [
                tuple(round(x, _SIGNIFICANT_DIGITS) for x in c.mean) for c in clusters
            ]


def _round_significant(number: float) -> float:
    return float(f"{number:.{_SIGNIFICANT_DIGITS}g}")


def _squared_distances(features: Sequence[str], centers: Sequence[Point]) -> Column:
    def build_distance_sql(center: Point) -> str:
        diffs = [f"({quoted(name)} - ({x!r}D))" for name, x in zip(features, center)]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.array(*(F.expr(build_distance_sql(center)) for center in centers))


def _nearest_center(features: Sequence[str], centers: Sequence[Point]) -> Column:
    distances = _squared_distances(features, centers)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _compute_cluster_stats(
    df: DataFrame,
    features: Sequence[str],
    centers: Sequence[Point],
    prev_centers: Sequence[Point],
) -> list[Row]:
    feature_cols = [column(name) for name in features]
    assigned = df.select(
        *feature_cols,
        _nearest_center(features, centers).alias("cluster"),
        _nearest_center(features, prev_centers).alias("previous"),
        F.array_min(_squared_distances(features, centers)).alias("distance"),
    )
    max_range = F.array_max(F.array(*(F.max(c) - F.min(c) for c in feature_cols)))
    clusters = assigned.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("cluster") != F.col("previous")).alias("moved"),
        F.array(*map(F.avg, feature_cols)).alias("mean"),
        (max_range > _RESOLUTION).alias("is_divisible"),
        F.array(
            F.max("distance"), *(F.max_by(c, "distance") for c in feature_cols)
        ).alias("farthest"),
    )
    return sorted(clusters.collect())


def _initialize_centers(
    df: DataFrame, features: Sequence[str], k: int, seed: int
) -> list[Point]:
    """Run weighted k-means++ on the grid cells several times and return the best centers."""
    cell = F.array(*(F.floor(column(name) / GRID_STEP) for name in features)).alias(
        "cell"
    )
    centroid = F.array(
        *(F.round(F.avg(column(name)), _SIGNIFICANT_DIGITS) for name in features)
    )
    cells = materialize(
        df.groupBy(cell).agg(F.count("*").alias("weight"), centroid.alias("middle"))
    )
    run_ids = F.explode(F.sequence(F.lit(0), F.lit(NUM_INITIALIZATIONS - 1)))
    cells = unshuffled_if_tiny(cells).withColumn("seeding", run_ids)

    centers_by_run = [[] for _ in range(NUM_INITIALIZATIONS)]
    for step in range(k):
        for run_id, center in _sample_centers(
            _assign_cells(cells, centers_by_run), seed, step
        ):
            centers_by_run[run_id].append(tuple(center))
    if not centers_by_run[0]:
        return []
    error = float("inf")
    while True:
        scored_runs = _update_centers(
            _assign_cells(cells, centers_by_run), len(features)
        )
        prev_error, (error, best_centers) = error, min(scored_runs)
        if error >= (1 - MIN_INIT_IMPROVEMENT) * prev_error:
            return best_centers
        centers_by_run = [centers for _, centers in scored_runs]


def _assign_cells(
    cells: DataFrame, centers_by_run: Sequence[Sequence[Point]]
) -> DataFrame:
    """Add each cell's nearest `cluster` in its run, and its weighted squared distance as `pull`."""

    def squared_distance(center: Column) -> Column:
        diffs = F.zip_with("middle", center, lambda x, y: x - y)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    schema = StructType.fromDDL("seeding int, centers array<array<double>>")
    centers_df = literal_table(
        cells.sparkSession, list(enumerate(centers_by_run)), schema
    )
    joined = cells.join(F.broadcast(centers_df), "seeding")
    joined = joined.withColumn("distances", F.transform("centers", squared_distance))
    min_distance = F.array_min("distances")
    cost = F.col("weight") * F.coalesce(min_distance, F.lit(1.0))
    return joined.withColumns(
        {"cluster": F.array_position("distances", min_distance), "pull": cost}
    )


def _sample_centers(cells: DataFrame, seed: int, step: int) -> list[Row]:
    """Sample one cell per run, weighted by `pull`, by taking the smallest exponential variate."""
    random_bits = F.xxhash64(F.lit(f"{seed}/{step}"), "seeding", "cell")
    sampling_key = -F.log(
        (F.shiftrightunsigned(random_bits, 11) + 1) / 2**53
    ) / F.col("pull")
    return (
        cells.filter("pull > 0")
        .groupBy("seeding")
        .agg(F.min_by("middle", sampling_key))
        .collect()
    )


def _update_centers(
    cells: DataFrame, num_features: int
) -> list[tuple[float, list[Point]]]:
    """Return each run's squared error and its new centers, the weighted means of their cells."""
    weight = F.col("weight")
    means = [
        F.sum(weight * F.col("middle")[axis]) / F.sum(weight)
        for axis in range(num_features)
    ]
    clusters = cells.groupBy("seeding", "cluster").agg(
        F.sum("pull").alias("error"),
        F.array(*(F.round(x, _SIGNIFICANT_DIGITS) for x in means)).alias("mean"),
    )
    rows = clusters.collect()
    rows_by_run = (
        [row for row in rows if row.seeding == run_id]
        for run_id in range(NUM_INITIALIZATIONS)
    )
    return [
        (
            _round_significant(sum(row.error for row in run_rows)),
            sorted(tuple(row.mean) for row in run_rows),
        )
        for run_rows in rows_by_run
    ]
