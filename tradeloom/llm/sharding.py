"""K-d tree sharding: similarly sized shards, each covering a compact region of the metadata space.

A tree node represents `leaves` consecutive shards, starting at `first`. It is split along its
widest dimension at the byte-weighted median, or at the proportional quantile for an odd number of
leaves. All nodes of a level are split at once using two histograms, so no level shuffles the rows
themselves. Only the splits (one fewer than the number of shards) are collected and broadcast.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StructType, TimestampType

from tradeloom.functions.columns import column
from tradeloom.llm.rows import AddressedTable, quotient, with_prefix_sum
from tradeloom.llm.scratch import persist_in_scope, temporary_tables
from tradeloom.operators.reshape import literal_table

# Storage overhead per document, in addition to its text.
ROW_OVERHEAD_BYTES = 16

# Histogram resolution: cells per dimension in the first histogram, bins per cell in the second.
NUM_CELLS = 1024
STEPS = 8192

_NODE_KEYS = ["first", "leaves"]
_CUT_SCHEMA = "first int, leaves int, axis int, cut_cell int, cut_serial bigint"


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's `size` in bytes, zero-based `shard`, and contiguous `slot` within the shard.

    Pass either `target_bytes` per shard or the number of `shards`. Numeric, date and timestamp
    dimensions are used directly; other types are hashed. A shard deviates from its target size by
    at most about one document, so empty shards occur only next to oversized documents.

    Null text counts as zero bytes. Null or non-finite numbers go to the low end of their dimension.
    Metadata ties are broken by text hash and id, so duplicate texts stay adjacent unless a split
    must separate them, and even duplicate rows are distributed evenly. The result is independent
    of row order and partitioning. An empty input returns no rows.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError(
            "give either a positive target_bytes or a positive number of shards"
        )
    if not dimensions:
        raise ValueError("give at least one dimension")
    source = AddressedTable(docs)
    text = column(text_column).cast("string")
    size = (
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
    )
    axes = {
        f"axis_{index}": _position(column(name), docs.schema[name].dataType)
        for index, name in enumerate(dimensions)
    }
    with temporary_tables(docs.sparkSession) as scratch:
        metadata = source.select(
            id=column(id_column), size=size, digest=F.xxhash64(text), **axes
        )
        metadata = scratch.store(metadata)
        bounds = [F.array(F.min(axis), F.max(axis)) for axis in axes]
        total_bytes, *bounds = metadata.agg(F.sum("size"), *bounds).first()
        num_shards = shards or ceil((total_bytes or 1) / target_bytes)

        tiebreakers = ["digest", "id", *axes, "address"]
        points = with_prefix_sum(metadata, "serial", F.lit(1), tiebreakers, scratch)
        cells = F.array(
            [
                _to_cell_index(F.col(axis), *min_max)
                for axis, min_max in zip(axes, bounds)
            ]
        )
        root = {"cells": cells, "first": F.lit(0), "leaves": F.lit(num_shards)}
        points = scratch.store(
            points.withColumns(root).select("address", "size", "serial", *root)
        )

        splits, height = [], (num_shards - 1).bit_length()
        for depth in range(height):
            splits += _find_median_splits(
                _descend_tree(points, splits, depth).filter("leaves > 1")
            ).collect()

        assigned = _descend_tree(points, splits, height).withColumnRenamed(
            "first", "shard"
        )
        assigned = assigned.select("address", "size", "shard", "serial")
        assigned = with_prefix_sum(
            assigned, "slot", F.lit(1), ["serial"], scratch, group=["shard"]
        )
        return source.annotate(persist_in_scope(assigned.drop("serial")))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet files partitioned by shard and sorted by slot. `path` must not exist yet."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _position(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DateType | TimestampType):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        number = value.cast("double")
        return F.when(F.abs(number) < float("inf"), number)
    return F.xxhash64(value).cast("double")


def _to_cell_index(position: Column, low: float | None, high: float | None) -> Column:
    """Min-max scale a position to a cell index, so widths are comparable across dimensions."""
    if low == high:
        return F.lit(0)
    normalized = (position / 2 - low / 2) / (high / 2 - low / 2)
    return F.coalesce(F.floor(normalized * (NUM_CELLS - 1)).cast("int"), F.lit(0))


def _descend_tree(points: DataFrame, splits: Sequence[Row], depth: int) -> DataFrame:
    """Assign each point to its node `depth` levels below the root, stopping early at a leaf."""
    splits_df = F.broadcast(
        literal_table(points.sparkSession, splits, StructType.fromDDL(_CUT_SCHEMA))
    )
    cell = F.col("cells")[F.col("axis")]
    split_cell = F.col("cut_cell")
    is_right = (cell > split_cell) | (cell == split_cell) & (
        F.col("serial") >= F.col("cut_serial")
    )
    left_leaves = F.shiftright("leaves", 1)
    child = {
        "first": F.col("first") + F.when(is_right, left_leaves).otherwise(0),
        "leaves": F.when(is_right, F.col("leaves") - left_leaves).otherwise(
            F.greatest(left_leaves, F.lit(1))
        ),
    }
    for _ in range(depth):
        points = (
            points.join(splits_df, _NODE_KEYS, "left")
            .withColumns(child)
            .select(points.columns)
        )
    return points


def _find_median_cells(points: DataFrame) -> DataFrame:
    """Find each node's widest axis, its median cell, and the bytes the left child needs from it."""
    exploded = points.select(
        *_NODE_KEYS, "size", "serial", F.posexplode("cells").alias("axis", "cell")
    )
    histogram = exploded.groupBy(*_NODE_KEYS, "axis", "cell").agg(
        F.sum("size").alias("bytes"),
        F.min("serial").alias("low"),
        F.max("serial").alias("high"),
    )
    axis_window = Window.partitionBy(*_NODE_KEYS, "axis")
    left_bytes = F.sum("bytes").over(axis_window) * (
        F.shiftright("leaves", 1) / F.col("leaves")
    )
    preceding_bytes = F.sum("bytes").over(axis_window.orderBy("cell")) - F.col("bytes")
    width = F.max("cell").over(axis_window) - F.min("cell").over(axis_window)
    medians = histogram.withColumns(
        {"needed": left_bytes - preceding_bytes, "width": width}
    )
    medians = medians.filter("needed >= 0 AND needed < bytes")
    median = F.struct("axis", "cell", "needed", "low", "high")
    widest_median = F.max_by(median, F.struct("width", -F.col("axis"))).alias("median")
    return (
        medians.groupBy(*_NODE_KEYS).agg(widest_median).select(*_NODE_KEYS, "median.*")
    )


def _find_median_splits(points: DataFrame) -> DataFrame:
    """Find the `serial` within each node's median cell that gives the most balanced split."""
    median_points = points.join(
        F.broadcast(_find_median_cells(points)), _NODE_KEYS
    ).filter("cells[axis] = cell")
    bin_index = quotient(
        (F.col("serial") - F.col("low")) * STEPS, F.col("high") - F.col("low") + 1
    )
    histogram = median_points.groupBy(
        *_NODE_KEYS, "axis", "cell", "needed", "high", bin_index
    ).agg(F.sum("size").alias("bytes"), F.min("serial").alias("serial"))
    node_window = Window.partitionBy(*_NODE_KEYS).orderBy("serial")
    bin_midpoint = F.sum("bytes").over(node_window) - F.col("bytes") / 2
    bound = F.when(bin_midpoint > F.col("needed"), F.col("serial")).otherwise(
        F.col("high") + 1
    )
    return (
        histogram.withColumn("bound", bound)
        .groupBy(*_NODE_KEYS, "axis", "cell")
        .min("bound")
    )
