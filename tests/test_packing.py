"""Tests that integer bit-packing reduces the column count and is lossless."""

from datetime import date

import pytest

from tests.support import rows
from tradeloom.operators.packing import pack_integers

SCHEMA = (
    "id bigint, flag int, code int, day date, unknown int, quantity bigint, note string"
)


def test_packs_small_range_columns_into_one_column(table):
    df = table(
        SCHEMA,
        [(n, n % 2, n - 1, date(2026, 1, n + 1), None, -n, "a") for n in range(9)],
    )
    packed_df, unpack = pack_integers(df, without=["id"])
    assert packed_df.columns == ["id", "note", "_packed0"]
    assert rows(unpack(packed_df)) == rows(df)


@pytest.mark.parametrize(
    "low, high",
    [(0, 0), (-(2**63), -2), (1, 2**63 - 1), (0, 2**63 - 1), (-(2**63), 2**63 - 1)],
)
def test_round_trip_preserves_boundary_values_nulls_and_duplicates(table, low, high):
    min_row = (1, 0, -(2**31), date(1700, 1, 1), None, low, "")
    max_row = (2, 1, 2**31 - 1, date(2200, 12, 31), None, high, "b")
    df = table(SCHEMA, [min_row, max_row, max_row, (None,) * 7])
    packed_df, unpack = pack_integers(df)
    assert (unpack(packed_df).dtypes, rows(unpack(packed_df))) == (df.dtypes, rows(df))


def test_round_trip_preserves_schema_of_empty_dataframe(table):
    df = table(SCHEMA, [])
    packed_df, unpack = pack_integers(df)
    assert (unpack(packed_df).dtypes, rows(unpack(packed_df))) == (df.dtypes, [])
