"""Export codebooks as lookup files and tables for other tools, and read them back from files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.errors import MissingTableError
from tradeloom.operators.filters import drop_missing
from tradeloom.operators.reshape import align_schema, normalize_columns
from tradeloom.session import run_concurrently
from tradeloom.sources.files import read_csv, read_json
from tradeloom.sources.storage import exists, is_file
from tradeloom.sources.warehouse import Warehouse


def _filter_by_column(codebook: DataFrame, column_name: str) -> DataFrame:
    return codebook.filter(F.col("column_name") == column_name)


def export_column_lookups(
    warehouse: Warehouse, codebook: DataFrame, columns: Sequence[str], prefix: str
) -> None:
    """Write the CSV export `<prefix>_<column>` for each column."""
    run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.export_csv, f"{prefix}_{c}", _filter_by_column(codebook, c)
            )
            for c in columns
        ],
    )


def replace_column_lookups(
    warehouse: Warehouse, codebook: DataFrame, columns: Sequence[str], prefix: str
) -> None:
    """Overwrite the table `<prefix>_<column>` for each column."""
    warehouse.replace_all(
        {f"{prefix}_{c}": _filter_by_column(codebook, c) for c in columns}
    )


def read_exported_codebook(spark: SparkSession, path: str) -> DataFrame:
    """Read a codebook from CSV, a directory of JSON Lines files, or a single nested JSON file."""
    if not exists(spark, path):
        raise MissingTableError(f"lookup {path} does not exist")
    if not path.rstrip("/").endswith(".json"):
        reader = read_csv_codebook
    else:
        reader = (
            read_nested_json_codebook if is_file(spark, path) else read_json_codebook
        )
    return drop_missing(reader(spark, path), ["original_value", "encoded_value"])


def read_csv_codebook(
    spark: SparkSession, path: str, column: str | None = None
) -> DataFrame:
    """Read a master lookup, or a lookup for a single `column` that has no `column_name` field.

    Headers such as 'Column Name' and codes such as '3.0' are accepted.
    """
    lookup_df = normalize_columns(read_csv(spark, path, multiline=True))
    if column is not None:
        lookup_df = lookup_df.withColumn("column_name", F.lit(column))
    lookup_df = lookup_df.withColumn(
        "encoded_value", F.col("encoded_value").cast("double")
    )
    return align_schema(lookup_df, schemas.CODEBOOK)


def read_json_codebook(spark: SparkSession, path: str) -> DataFrame:
    """Read a label codebook exported as JSON Lines, with one object per code."""
    return read_json(spark, path, schemas.CODEBOOK).drop("encoded_column")


def read_nested_json_codebook(spark: SparkSession, path: str) -> DataFrame:
    """Read a codebook stored as a single JSON document of the form {column: {code: value}}."""
    parsed_json = F.from_json("value", "map<string, map<string, variant>>")
    codes_df = (
        spark.read.text(path, wholetext=True)
        .select(F.explode(parsed_json).alias("column_name", "codes"))
        .select("column_name", F.explode("codes").alias("code", "label"))
    )
    label_str = F.col("label").cast("string")
    is_boolean = F.schema_of_variant("label") == "BOOLEAN"
    return codes_df.select(
        "column_name",
        F.when(is_boolean, F.initcap(label_str))
        .otherwise(label_str)
        .alias("original_value"),
        F.col("code").cast("int").alias("encoded_value"),
    ).dropna(subset=["original_value"])
