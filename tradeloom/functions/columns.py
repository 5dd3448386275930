"""Helpers for referencing columns and normalising their values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return F.col(quoted(name))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def is_true(column_name: str) -> Column:
    """Check whether a boolean column is true, treating null as false."""
    return column(column_name).eqNullSafe(True)


def to_label_string(value: Column, data_type: DataType) -> Column:
    """Format a value as a codebook label: dates as yyyy-MM-dd, booleans as 'True' or 'False'."""
    if isinstance(data_type, BooleanType):
        return F.when(value, "True").when(~value, "False")
    return value.cast("string")
