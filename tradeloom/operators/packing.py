"""Bit packing to reduce shuffle size, since even a flag or small code takes eight bytes per row."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.columns import column

_PACKABLE_TYPES = ("tinyint", "smallint", "int", "bigint", "date")
_WORD_BITS = 63


def pack_integers(
    df: DataFrame, without: Collection[str] = ()
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Bit-pack integer and date columns into bigints; return the result and an unpack function.

    Packing is lossless: each column gets the bits its value range needs, with 0 reserved for null.
    Columns whose range is too wide stay unpacked. Computing the ranges takes an extra scan, so
    `df` should be materialized.
    """
    dtypes = {
        name: dtype
        for name, dtype in df.dtypes
        if dtype in _PACKABLE_TYPES and name not in without
    }
    bigint_cols = {
        name: (F.unix_date(column(name)) if dtype == "date" else column(name)).cast(
            "bigint"
        )
        for name, dtype in dtypes.items()
    }
    min_max_exprs = [
        F.array(F.min(bigint_col), F.max(bigint_col))
        for bigint_col in bigint_cols.values()
    ]
    ranges = df.agg(*min_max_exprs).first() if min_max_exprs else []

    packed_cols = {}
    unpacked_cols = {}
    bit_offset = _WORD_BITS
    for (name, bigint_col), bounds in zip(bigint_cols.items(), ranges):
        low, high = (bound or 0 for bound in bounds)
        if (bit_width := (high - low + 1).bit_length()) > _WORD_BITS:
            continue
        if bit_offset + bit_width > _WORD_BITS:
            packed_name = f"_packed{len(packed_cols)}"
            bit_offset = 0
        bit_field = F.shiftleft(F.coalesce(bigint_col - low + 1, F.lit(0)), bit_offset)
        packed_cols[packed_name] = bit_field.bitwiseOR(packed_cols.get(packed_name, 0))
        encoded = F.shiftright(packed_name, bit_offset).bitwiseAND((1 << bit_width) - 1)
        decoded = F.when(encoded > 0, encoded - 1 + low)
        is_date = dtypes[name] == "date"
        unpacked_cols[name] = (
            F.date_from_unix_date(decoded) if is_date else decoded.cast(dtypes[name])
        )
        bit_offset += bit_width

    def unpack(packed_df: DataFrame) -> DataFrame:
        packed_df = packed_df.withColumns(unpacked_cols)
        available_cols = set(packed_df.columns)
        return packed_df.select(
            [column(name) for name in df.columns if name in available_cols]
        )

    return df.withColumns(packed_cols).drop(*unpacked_cols), unpack
