"""Data profiling: null counts, summary statistics, value counts and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tradeloom.functions.columns import to_label_string, column, quoted
from tradeloom.functions.numeric import (
    bin_number,
    log_scale,
    sample_stddev,
    sample_skewness,
    skew_label,
)
from tradeloom.operators.quantiles import order_statistics
from tradeloom.operators.ranking import sort_rows
from tradeloom.operators.reshape import (
    column_names,
    literal_table,
    nans_to_nulls,
    unpivot_columns,
)
from tradeloom.schemas import DOUBLE, INT, STRING, build_schema

RAW = "raw"
LOG = "log"

_AXES_SCHEMA = build_schema(
    axis=INT, column_name=STRING, value_scale=STRING, low=DOUBLE, high=DOUBLE
)


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and its non-null and null counts. NaN counts as null."""
    float_cols = set(column_names(df, (DoubleType, FloatType)))
    non_null_exprs = [
        (
            f"count(nanvl({quoted(name)}, NULL))"
            if name in float_cols
            else f"count({quoted(name)})"
        )
        for name in df.columns
    ]
    totals_df = df.selectExpr(
        "count(*) AS row_count", f"array({', '.join(non_null_exprs)}) AS present"
    )
    names, types = zip(*df.dtypes)
    return totals_df.select("row_count", F.posexplode("present")).select(
        F.lit([name.lower() for name in names])[F.col("pos")].alias("column_name"),
        F.lit(list(types))[F.col("pos")].alias("data_type"),
        "row_count",
        F.col("col").alias("non_null_count"),
        (F.col("row_count") - F.col("col")).alias("null_count"),
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Return each numeric column's count, mean, standard deviation, min, max and exact quartiles."""
    numeric_cols = column_names(df, (NumericType,))
    summaries = []
    for name, stats in order_statistics(df, numeric_cols, [0.25, 0.5, 0.75]).items():
        value = column(name).cast("double")
        summaries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(value).alias("value_count"),
                F.avg(value).alias("mean_value"),
                sample_stddev(value).alias("std_value"),
                F.min(value).alias("min_value"),
                stats.quantile(0.25).alias("q1"),
                stats.quantile(0.5).alias("median_value"),
                stats.quantile(0.75).alias("q3"),
                F.max(value).alias("max_value"),
            )
        )
    return (
        nans_to_nulls(df).agg(F.array(*summaries).alias("all")).select(F.inline("all"))
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count the occurrences of each non-null value per column, most frequent first.

    For pre-aggregated input, `weight` names the column that holds each group's row count.
    """
    labels = [
        to_label_string(column(name), df.schema[name].dataType).alias(name)
        for name in columns
    ]
    weighted_df = df.select(*labels, _weight(weight).alias("_weight"))
    counts_df = (
        unpivot_columns(weighted_df, columns, "column_name", "label", keep=["_weight"])
        .filter(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.sum("_weight").alias("row_count"))
    )
    return sort_rows(counts_df, "column_name", "-row_count", "label")


def indicator_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ones, zeros and nulls in each indicator column. `column_number` is 1-based."""
    count_exprs = [
        F.struct(F.count_if(column(name) == 1), F.count(column(name)))
        for name in columns
    ]
    counts_array = F.array(*count_exprs).cast(
        "array<struct<ones: bigint, known: bigint>>"
    )
    totals_df = df.agg(F.count("*").alias("rows"), counts_array.alias("sums"))
    return totals_df.select("rows", F.posexplode("sums")).select(
        F.lit(list(columns)).cast("array<string>")[F.col("pos")].alias("column_name"),
        (F.col("pos") + 1).alias("column_number"),
        F.col("col.ones").alias("one_count"),
        (F.col("col.known") - F.col("col.ones")).alias("zero_count"),
        (F.col("rows") - F.col("col.known")).alias("null_count"),
    )


def skew_by_group(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute and label the sample skewness of `value_col`, grouped by `key`."""
    return (
        df.groupBy(column(key).alias("series_name"))
        .agg(
            F.count(column(value_col)).alias("value_count"),
            sample_skewness(column(value_col)).alias("skewness"),
        )
        .withColumn("skew_label", skew_label(F.col("skewness")))
    )


def skew_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute and label the sample skewness of each given column."""
    numeric_df = df.select(
        [column(name).cast("double").alias(name) for name in columns]
    )
    unpivoted_df = nans_to_nulls(
        unpivot_columns(_with_null_row(numeric_df), columns, "series", "value")
    )
    return skew_by_group(unpivoted_df, "series", "value")


def _with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, which statistics ignore, so empty input still reports its columns."""
    return df.unionByName(df.sparkSession.range(1, numPartitions=1).drop("id"), True)


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 50,
    scales: Sequence[str] = (RAW,),
    weight: str | None = None,
) -> DataFrame:
    """Compute equal-width histograms from each column's min to max, on the 'raw' or 'log' scale.

    Empty bins are included. A series with no values produces no rows.
    """
    df = nans_to_nulls(df)
    bounds_row = df.agg(
        *(_min_max_by_scale(column(name).cast("double")) for name in columns)
    ).first()
    axes, bin_exprs = [], []
    for name, bounds in zip(columns, bounds_row):
        value = column(name).cast("double")
        for scale in scales:
            low, high = bounds[scale]
            if low is not None:
                scaled = (
                    log_scale(value, F.lit(bounds[RAW][0])) if scale == LOG else value
                )
                bin_exprs.append(bin_number(scaled, low, high, bins))
                axes.append((len(axes), name, scale, low, high))

    exploded_bins = F.posexplode(F.array(*bin_exprs).cast("array<int>")).alias(
        "axis", "bin_number"
    )
    counts_df = (
        df.select(exploded_bins, _weight(weight).alias("weight"))
        .groupBy("axis", "bin_number")
        .agg(F.sum("weight").alias("value_count"))
    )
    all_bins_df = literal_table(df.sparkSession, axes, _AXES_SCHEMA).withColumn(
        "bin_number", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    )
    span = F.col("high") - F.col("low")
    bin_start = F.col("low") + (F.col("bin_number") - 1) * span / bins
    return all_bins_df.join(counts_df, ["axis", "bin_number"], "left").select(
        "column_name",
        "value_scale",
        "bin_number",
        bin_start.alias("bin_start"),
        (bin_start + span / bins).alias("bin_end"),
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
    )


def _min_max_by_scale(value: Column) -> Column:
    """Aggregate the min and max on each scale, applying the log only to the two bounds."""
    low, high = F.min(value), F.max(value)
    min_log_input = F.min(F.when(value > -1, value))
    log_bounds = F.array(log_scale(min_log_input, low), log_scale(high, low))
    return F.struct(F.array(low, high).alias(RAW), log_bounds.alias(LOG))


def _weight(name: str | None) -> Column:
    return F.lit(1) if name is None else column(name)
