"""Report table definitions and helpers for publishing them from shared summaries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.ranking import sort_rows
from tradeloom.operators.reshape import union_by_name
from tradeloom.operators.sizing import unshuffled_if_tiny
from tradeloom.plans.summaries import Grain, Summaries
from tradeloom.session import run_concurrently
from tradeloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Report:
    """A report table that `build` derives from a fact table or its summary at `grain`.

    Storage does not preserve row order, so `order` is applied to the returned rows.
    """

    table: str
    description: str
    build: Callable[[DataFrame], DataFrame]
    order: Sequence[str] = ()
    grain: Grain = Grain.STOCKS

    def store(self, fact_df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Overwrite the table and return the stored DataFrame."""
        return warehouse.replace(self.table, self.build(fact_df))

    def publish(self, fact_df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Overwrite the table and return its rows, sorted by `order` if set."""
        stored_df = self.store(fact_df, warehouse)
        return (
            sort_rows(unshuffled_if_tiny(stored_df), *self.order)
            if self.order
            else stored_df
        )


def get_required_grains(reports: Sequence[Report]) -> set[Grain]:
    """Return the summary grains required by the given reports."""
    return {report.grain for report in reports}


def publish_all(
    reports: Sequence[Report], summaries: Summaries, warehouse: Warehouse
) -> list[DataFrame]:
    """Overwrite the given report tables concurrently and return the stored DataFrames."""
    actions = [
        partial(report.store, summaries[report.grain], warehouse) for report in reports
    ]
    return run_concurrently(warehouse.spark, actions)


def build_manifest_row(
    table: str, description: str, stored_df: DataFrame, **labels: object
) -> DataFrame:
    """Build a manifest row with a stored table's name, labels, row count and description."""
    return unshuffled_if_tiny(stored_df).agg(
        F.lit(table).alias("table_name"),
        *(F.lit(label).alias(name) for name, label in labels.items()),
        F.count("*").alias("row_count"),
        F.lit(description).alias("description"),
    )


def publish_manifest(
    warehouse: Warehouse,
    name: str,
    rows: Sequence[DataFrame],
    created_at: str | None = None,
) -> DataFrame:
    """Overwrite a manifest and return its table names, labels and row counts.

    `created_at` defaults to the current timestamp.
    """
    timestamp = (
        F.current_timestamp()
        if created_at is None
        else F.lit(created_at).cast("timestamp")
    )
    manifest_df = warehouse.replace(
        name, union_by_name(*rows).withColumn("created_at", timestamp)
    )
    return manifest_df.drop("description", "created_at")
