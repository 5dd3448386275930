"""Read a job's raw input tables from a directory."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tradeloom import schemas
from tradeloom.errors import MissingTableError
from tradeloom.operators.ranking import latest_per_key
from tradeloom.operators.reshape import align_schema, nans_to_nulls, require_columns
from tradeloom.operators.sizing import unshuffled_if_tiny
from tradeloom.session import run_concurrently
from tradeloom.sources.files import read_csv
from tradeloom.sources.storage import exists, join_path

_INPUT_FORMATS = ("parquet", "csv")

# Only these small tables may have line breaks inside CSV fields, which makes a file unsplittable.
_FREE_TEXT_TABLES = ("analyst_queries", "dim_stock")


class InputTables:
    """Reader for `<folder>/<table>.parquet`, falling back to `<table>.csv`.

    Either path may be a file or a directory. Tables are loaded lazily, so a missing table or column
    raises an error on first access.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Resolve the path of an input table."""
        for extension in _INPUT_FORMATS:
            path = join_path(self.folder, f"{name}.{extension}")
            if exists(self.spark, path):
                return path
        raise MissingTableError(f"input {name} is missing from {self.folder}")

    def require(self, *names: str) -> None:
        """Validate the given tables up front, so that a job fails before writing any output."""
        unloaded_names = [name for name in names if name not in self._opened]
        run_concurrently(
            self.spark, [partial(self.delivered, name) for name in unloaded_names]
        )

    def delivered(self, name: str) -> DataFrame:
        """Read a raw table, preserving its source rows, values and extra columns."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        path = self.path(name)
        is_csv = path.endswith(".csv")
        if is_csv:
            df = read_csv(self.spark, path, multiline=name in _FREE_TEXT_TABLES)
        else:
            df = self.spark.read.parquet(path)
        for source_name, target_name in schemas.SOURCE_COLUMN_RENAMES.get(
            name, {}
        ).items():
            if target_name not in df.columns:
                df = df.withColumnRenamed(source_name, target_name)
        require_columns(df, schemas.INPUT_SCHEMAS[name].names, name)
        return align_schema(df, _resolve_schema(name, df.columns)) if is_csv else df

    def table(self, name: str) -> DataFrame:
        """Read a table aligned to its declared schema, converting NaN to null."""
        return nans_to_nulls(
            align_schema(self.delivered(name), schemas.INPUT_SCHEMAS[name])
        )

    @cached_property
    def trades(self) -> DataFrame:
        """All booked trades, including duplicates."""
        return self.table("trades")

    @cached_property
    def prices(self) -> DataFrame:
        """Daily prices in wide format: `price_date` and one double column per ticker."""
        raw_df = self.delivered("daily_trade_prices")
        return align_schema(
            raw_df, _resolve_schema("daily_trade_prices", raw_df.columns)
        )

    @cached_property
    def customers(self) -> DataFrame:
        """The latest record for each customer, determined by the highest `customer_key`."""
        return latest_per_key(
            self.table("dim_customer"), "customer_id", ["customer_key"]
        )

    @cached_property
    def stocks(self) -> DataFrame:
        """The stock dimension, deduplicated by ticker."""
        return unshuffled_if_tiny(self.table("dim_stock")).dropDuplicates(
            ["stock_ticker"]
        )

    @cached_property
    def calendar(self) -> DataFrame:
        """The date dimension, deduplicated by calendar date."""
        return unshuffled_if_tiny(self.table("dim_date")).dropDuplicates(
            ["calendar_date"]
        )


def _resolve_schema(name: str, columns: list[str]) -> StructType:
    declared_types = {
        field.name: field.dataType for field in schemas.INPUT_SCHEMAS[name]
    }
    default_type = schemas.DOUBLE if name == "daily_trade_prices" else schemas.STRING
    return StructType(
        [StructField(c, declared_types.get(c, default_type)) for c in columns]
    )
