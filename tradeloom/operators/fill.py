"""Fill missing values in time series with one row per key and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(
    df: DataFrame, col_name: str, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Fill nulls with the last non-null value in each series. Leading nulls stay null.

    Series are filled in parallel, and each window partition is bounded by the number of days.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(col_name, F.last(col_name, ignorenulls=True).over(window))


def fill_from_lookup(
    df: DataFrame,
    col_name: str,
    lookup_df: DataFrame,
    fallback_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Fill nulls in a column with `fallback_col` from `lookup_df`, joined on `keys`."""
    joined = df.join(lookup_df.select(*keys, fallback_col), list(keys), "left")
    return joined.withColumn(col_name, F.coalesce(col_name, fallback_col)).drop(
        fallback_col
    )
