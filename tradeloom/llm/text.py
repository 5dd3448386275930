"""Shared helpers for text cleaning, word counting and Arrow UDFs."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tradeloom.functions.columns import column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def clean_text_column(col_name: str) -> Column:
    """Return a text column with nulls replaced by '' and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(col_name).cast("string"), F.lit("")))


def word_count(text: Column) -> Column:
    """Count the words in a text column."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def make_arrow_udf(
    func_factory: Callable[[], Callable], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF from the row-level function that `func_factory` returns.

    `func_factory` runs once per Arrow batch, so it can do setup such as building lookup tables.
    Rows are converted to Python objects one at a time.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        row_func = func_factory()
        values = [
            row_func(*(scalar.as_py() for scalar in row)) for row in zip(*columns)
        ]
        return pa.array(values, return_type)

    return F.arrow_udf(apply, from_arrow_type(return_type))
