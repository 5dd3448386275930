"""Helpers for unique row addresses, pass-through columns and distributed prefix sums."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.columns import column
from tradeloom.llm.scratch import ScratchStorage, persist_in_scope
from tradeloom.operators.joins import broadcast_limit

# Number of consecutive rows covered by one bitmask, and its approximate size in a join.
_MASK_ROWS = 64
_MASK_BYTES = 96


class AliasedColumns:
    """Temporary aliases for input columns, to avoid name collisions with intermediate columns."""

    def __init__(self, df: DataFrame, without: Iterable[str] = ()):
        excluded = {name.lower() for name in without}
        names = [name for name in df.columns if name.lower() not in excluded]
        self.names = {f"carried_{index}": name for index, name in enumerate(names)}

    def hidden(self) -> list[Column]:
        """Return the columns renamed to their temporary aliases."""
        return [column(name).alias(alias) for alias, name in self.names.items()]

    def restored(self) -> list[Column]:
        """Return the aliased columns with their original names restored."""
        return [F.col(alias).alias(name) for alias, name in self.names.items()]


class AddressedTable:
    """A table whose rows are identified by an `address`: a file path hash and a row index.

    Ids may be null or duplicated, but addresses are unique and stable across reads. An operator
    can therefore work on a narrow projection and join its results back without skew.
    Any input other than a plain Parquet scan is materialised first.
    """

    def __init__(self, df: DataFrame):
        self._rows = df if _is_parquet_scan(df) else persist_in_scope(df)
        metadata = self._rows.metadataColumn("_metadata")
        file_hash = F.xxhash64(metadata["file_path"])
        row_index = metadata["row_index"]
        self._address = F.struct(file_hash.alias("file"), row_index.alias("row")).alias(
            "address"
        )

    def select(self, **columns: Column) -> DataFrame:
        """Select the address and the given named expressions."""
        aliased_columns = [expr.alias(name) for name, expr in columns.items()]
        return self._rows.select(self._address, *aliased_columns)

    def annotate(self, results_df: DataFrame) -> DataFrame:
        """Inner join `results_df` on `address` and add its other columns, one row per match."""
        added_columns = [name for name in results_df.columns if name != "address"]
        passthrough = AliasedColumns(self._rows, without=added_columns)
        addressed_df = self._rows.select(self._address, *passthrough.hidden())
        return addressed_df.join(results_df, "address").select(
            *passthrough.restored(), *added_columns
        )

    def pick(self, addresses_df: DataFrame) -> DataFrame:
        """Semi-join on `address`: return each row listed in `addresses_df` once, unchanged.

        The addresses are broadcast as bitmasks with one bit per row, so rows are filtered in the
        scan stage. The rows are shuffled only if the bitmasks exceed the broadcast limit.
        """
        row_index = F.col("address.row")
        mask_keys = {
            "file": F.col("address.file"),
            "stretch": quotient(row_index, _MASK_ROWS),
        }
        bit_index = (row_index % _MASK_ROWS).cast("int")
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        masks_df = persist_in_scope(
            addresses_df.withColumns(mask_keys)
            .groupBy(*mask_keys)
            .agg(F.bit_or(bit).alias("mask"))
        )
        if masks_df.count() * _MASK_BYTES <= broadcast_limit(masks_df.sparkSession):
            masks_df = F.broadcast(masks_df)
        passthrough = AliasedColumns(self._rows)
        addressed_df = self._rows.select(
            self._address, *passthrough.hidden()
        ).withColumns(mask_keys)
        filtered_df = addressed_df.join(masks_df, [*mask_keys]).filter(
            F.bit_get("mask", bit_index) == 1
        )
        return filtered_df.select(*passthrough.restored())


def _is_parquet_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().analyzed()
    is_deterministic = plan.deterministic()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    is_parquet = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    return is_deterministic and is_parquet


def with_prefix_sum(
    df: DataFrame,
    output_column: str,
    value: Column,
    order_by: Sequence[str | Column],
    scratch: ScratchStorage,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of `value` per group; a value of 1 gives the 0-based row index.

    `order_by` must be unique within a group, and null is treated as a regular group key. A group
    does not have to fit in one task: rows are range-partitioned, and each partition is summed
    locally and then offset by the totals of the preceding partitions. `df` is read twice, so it
    should be materialised.
    """
    partitioned_df = df.repartitionByRange(*group, *order_by)
    section_key = F.struct(F.spark_partition_id().alias("range"), *group)
    partitioned_df = scratch.store(partitioned_df.withColumn("section", section_key))

    totals_df = partitioned_df.groupBy("section").agg(F.sum(value).alias("total"))
    group_keys = [f"section.{key}" for key in group] or [F.isnull("total")]
    running_total = F.sum("total").over(
        Window.partitionBy(*group_keys).orderBy("section.range")
    )
    offsets_df = totals_df.select(
        "section", (running_total - F.col("total")).alias("shift")
    )

    section_window = Window.partitionBy("section").orderBy(*order_by)
    local_prefix_sum = (
        F.sum(value).over(section_window.rowsBetween(Window.unboundedPreceding, 0))
        - value
    )
    prefix_sum = (F.col("shift") + local_prefix_sum).alias(output_column)
    return partitioned_df.join(offsets_df, "section").select(*df.columns, prefix_sum)


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return F.call_function("div", dividend, F.lit(divisor))
