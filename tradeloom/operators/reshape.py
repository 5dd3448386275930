"""Helpers for schema alignment, column normalization and reshaping DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from tradeloom.errors import MissingColumnError
from tradeloom.functions.columns import column, nan_to_null, quoted


def require_columns(df: DataFrame, required: Sequence[str], table_name: str) -> None:
    """Raise `MissingColumnError` listing all required columns missing from `df`, if any."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnError(f"{table_name} lacks the columns {', '.join(missing)}")


def column_names(
    df: DataFrame, types: tuple[type[DataType], ...] = (DataType,), prefix: str = ""
) -> list[str]:
    """Return the names of the columns that match one of `types` and start with `prefix`."""
    fields = [field for field in df.schema if isinstance(field.dataType, types)]
    return [field.name for field in fields if field.name.startswith(prefix)]


def normalize_columns(
    df: DataFrame,
    renames: Mapping[str, str] | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `renames`, lowercase names, replace spaces with underscores and select `keep` if set."""
    names = [(renames or {}).get(name, name) for name in df.columns]
    normalized_df = df.toDF(*(name.lower().replace(" ", "_") for name in names))
    return normalized_df if keep is None else normalized_df.select(*map(quoted, keep))


def align_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform `df` to `schema`: cast, reorder, drop extra columns and add missing ones as null."""
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    values = [
        column(name) if name in df.columns else F.lit(None) for name in schema.names
    ]
    return df.select([v.cast(f.dataType).alias(f.name) for v, f in zip(values, schema)])


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = column_names(df, (DoubleType, FloatType))
    return (
        df.withColumns({name: nan_to_null(column(name)) for name in float_cols})
        if float_cols
        else df
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns of the same type from wide to long format, retaining null values."""
    if not columns:
        null_cols = [
            F.lit(None).cast("string").alias(variable_col),
            F.lit(None).cast("double").alias(value_col),
        ]
        return df.select(*map(quoted, keep), *null_cols).limit(0)
    return df.unpivot(
        [*map(quoted, keep)], [*map(quoted, columns)], variable_col, value_col
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames with at most one row each and disjoint column names into a single row."""
    unioned_df = union_by_name(*dfs)
    return unioned_df.agg(
        *(F.max(column(name)).alias(name) for name in unioned_df.columns)
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
