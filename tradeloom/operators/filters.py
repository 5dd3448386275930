"""Row filters that follow dashboard conventions, where 'All' disables a filter."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradeloom.functions.columns import column

ALL = "All"


def filter_by_values(df: DataFrame, **filters: object) -> DataFrame:
    """Keep rows matching every `column=value` filter. A value of 'All' or None is ignored."""
    for name, value in filters.items():
        if value is not None and value != ALL:
            df = df.filter(column(name) == F.lit(value))
    return df


def filter_date_range(
    df: DataFrame,
    date_col: str,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """Keep rows dated from `start` to `end`, inclusive. None or 'All' leaves that end unbounded."""
    if start not in (None, ALL):
        df = df.filter(column(date_col) >= F.lit(start).cast("date"))
    if end not in (None, ALL):
        df = df.filter(column(date_col) <= F.lit(end).cast("date"))
    return df


def drop_missing(
    df: DataFrame, columns: Sequence[str], empty_text: bool = False
) -> DataFrame:
    """Drop rows with a null in any of `columns`. With `empty_text`, treat '' as missing too."""
    for name in columns:
        df = df.filter(column(name).isNotNull())
        if empty_text and isinstance(df.schema[name].dataType, StringType):
            df = df.filter(column(name) != "")
    return df
