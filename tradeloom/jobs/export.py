"""Copy tables between the warehouse and a JDBC database, such as a dashboard's backend."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradeloom.operators.reshape import literal_table
from tradeloom.schemas import BIGINT, STRING, build_schema
from tradeloom.sources.jdbc import Database
from tradeloom.sources.warehouse import Warehouse


def export_tables(
    warehouse: Warehouse,
    database: Database,
    tables: Sequence[str],
    mode: str = "replace",
) -> DataFrame:
    """Write tables to the database in 'replace' or 'append' mode; return rows written per table."""
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    write_table = database.replace if mode == "replace" else database.append
    source_tables = {name: warehouse.read(name) for name in tables}
    row_counts = [
        (name, write_table(name, table)) for name, table in source_tables.items()
    ]
    return literal_table(
        warehouse.spark, row_counts, build_schema(table_name=STRING, row_count=BIGINT)
    )


def import_table(
    warehouse: Warehouse, database: Database, table: str, split_by: str | None = None
) -> DataFrame:
    """Overwrite a warehouse table from the database, partitioning the JDBC read on `split_by`."""
    return warehouse.replace(table, database.read(table, split_by))
