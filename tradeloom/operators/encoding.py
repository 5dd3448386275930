"""Categorical encoding and decoding for batch and streaming DataFrames.

A codebook is a table of `column_name`, `original_value` and `encoded_value`. It is applied with
joins, so vocabularies can be any size and only high-cardinality columns cause a shuffle.
Pass a materialized codebook, since it is read once per column.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tradeloom.functions.columns import to_label_string, column, is_true
from tradeloom.operators.joins import Lookup, join_lookups
from tradeloom.operators.ranking import with_row_number
from tradeloom.operators.reshape import unpivot_columns

UNSEEN_CODE = -1

# Memory overhead per broadcast entry, in addition to its label text.
_ENTRY_BYTES = 48


def distinct_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values as `column_name` and `original_value`."""
    return unpivot_labels(df, columns).distinct()


def unpivot_labels(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the non-null values of `columns` into `column_name` and `original_value`."""
    label_cols = [
        to_label_string(column(name), df.schema[name].dataType).alias(name)
        for name in columns
    ]
    unpivoted = unpivot_columns(
        df.select(*keep, *label_cols), columns, "column_name", "original_value", keep
    )
    return unpivoted.filter(F.col("original_value").isNotNull())


def fit_sorted(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit a codebook that indexes each column's values from 0 in code point order."""
    return _assign_codes(distinct_labels(df, columns), ["original_value"])


def fit_first_seen(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """Fit a codebook that indexes values from 0 by first occurrence in `order_by` order."""
    first_seen = (
        unpivot_labels(df, columns, keep=[order_by])
        .groupBy("column_name", "original_value")
        .agg(F.min(order_by).alias("first_seen"))
    )
    return _assign_codes(first_seen, ["first_seen", "original_value"])


def _assign_codes(labels: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return with_row_number(labels, "column_name", order_by, "code").select(
        "column_name",
        "original_value",
        F.col("code").cast("int").alias("encoded_value"),
    )


def encode_labels(
    df: DataFrame, codebook: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace labels with their codes. Unseen labels become -1, and nulls stay null."""
    encoded_cols = {
        name: F.when(
            column(name).isNotNull(),
            F.coalesce(_lookup_column(name), F.lit(UNSEEN_CODE)),
        )
        for name in columns
    }
    return _apply_lookups(df, _build_code_lookups(df, codebook, columns), encoded_cols)


def encode_known_labels(
    df: DataFrame, codebook: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace known labels with their codes and pass unseen labels through, both as strings."""
    encoded_cols = {
        name: F.coalesce(
            _lookup_column(name).cast("string"),
            to_label_string(column(name), df.schema[name].dataType),
        )
        for name in columns
    }
    return _apply_lookups(df, _build_code_lookups(df, codebook, columns), encoded_cols)


def decode_labels(
    df: DataFrame,
    codebook: DataFrame,
    columns: Sequence[str],
    schema: StructType | None = None,
) -> DataFrame:
    """Replace codes with their labels, as strings or cast to `schema`. Unknown codes become null."""

    def get_key_value(name: str) -> list[Column]:
        label = F.col("original_value").try_cast(
            schema[name].dataType if schema else StringType()
        )
        return [F.col("encoded_value"), label]

    lookups = _build_lookups(codebook, columns, get_key_value)
    return _apply_lookups(df, lookups, {name: _lookup_column(name) for name in columns})


def _lookup_column_name(col_name: str) -> str:
    return f"_found_{col_name}"


def _lookup_column(col_name: str) -> Column:
    return column(_lookup_column_name(col_name))


def _build_code_lookups(
    df: DataFrame, codebook: DataFrame, columns: Sequence[str]
) -> list[Lookup]:
    def get_key_value(name: str) -> list[Column]:
        return [
            F.col("original_value").try_cast(df.schema[name].dataType),
            F.col("encoded_value"),
        ]

    return _build_lookups(codebook, columns, get_key_value)


def _build_lookups(
    codebook: DataFrame,
    columns: Sequence[str],
    get_key_value: Callable[[str], list[Column]],
) -> list[Lookup]:
    """Build one lookup per column from the join key and value that `get_key_value` returns.

    If the whole codebook is too large to broadcast, each column's entries are sized separately.
    """
    sizes = dict.fromkeys(columns)
    if not Lookup(codebook, ["column_name", "original_value"]).fits_broadcast():
        size_bytes = F.sum(
            F.coalesce(F.octet_length("original_value"), F.lit(0)) + _ENTRY_BYTES
        )
        grouped = codebook.filter(F.col("column_name").isin(*columns)).groupBy(
            "column_name"
        )
        sizes = dict.fromkeys(columns, 0) | dict(grouped.agg(size_bytes).collect())

    def build_table(name: str) -> DataFrame:
        entries = codebook.filter(F.col("column_name") == name)
        return entries.select(get_key_value(name)).toDF(name, _lookup_column_name(name))

    return [
        Lookup(build_table(name), [name], measured_bytes=sizes[name])
        for name in columns
    ]


def _apply_lookups(
    df: DataFrame, lookups: Sequence[Lookup], replacements: Mapping[str, Column]
) -> DataFrame:
    output_cols = [
        replacements[name].alias(name) if name in replacements else column(name)
        for name in df.columns
    ]
    return join_lookups(df, *lookups).select(output_cols)


def flags_to_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert flag columns to 1 if true and 0 otherwise, including for nulls."""
    return df.withColumns({name: is_true(name).cast("int") for name in columns})


def fit_indicators(df: DataFrame, col_name: str, prefix: str) -> dict[str, str]:
    """Map `<prefix><value>` to each distinct non-null value of a column, in code point order.

    Each value becomes a column, so use this for dimension attributes, not unbounded vocabularies.
    """
    labels = distinct_labels(df, [col_name]).select("original_value").collect()
    return {prefix + value: value for (value,) in sorted(labels)}


def one_hot_encode(
    df: DataFrame, col_name: str, indicators: Mapping[str, str]
) -> DataFrame:
    """Replace a column with 0/1 indicators: all zeros for unseen values, all nulls for null."""
    label = to_label_string(column(col_name), df.schema[col_name].dataType)
    other_cols = [column(name) for name in df.columns if name != col_name]
    indicator_cols = [
        (label == value).cast("int").alias(name) for name, value in indicators.items()
    ]
    return df.select(*other_cols, *indicator_cols)


def decode_one_hot(
    df: DataFrame, col_name: str, indicators: Mapping[str, str]
) -> DataFrame:
    """Replace indicator columns with the label of the first one set to 1, or null if none is."""
    cases = [F.when(column(name) == 1, value) for name, value in indicators.items()]
    return df.withColumn(col_name, F.coalesce(*cases, F.lit(None).cast("string"))).drop(
        *indicators
    )
