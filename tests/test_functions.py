"""Tests for strict CSV line parsing and string casting."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import collect_tuples
from tradeloom.functions.text import split_csv_line, strict_cast
from tradeloom.schemas import BIGINT, DATE, DOUBLE

RECORDS = st.lists(
    st.lists(st.text('a ,"\\é', max_size=6), min_size=1, max_size=5), max_size=40
)


def to_csv_line(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(RECORDS, st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_split_csv_line_round_trips_csv_writer_output(table, records, quoting):
    lines = table("line string", [to_csv_line(fields, quoting) for fields in records])
    assert collect_tuples(lines.select(split_csv_line(F.col("line")))) == [
        *zip(records)
    ]


def test_split_csv_line_returns_null_for_malformed_quotes(table):
    lines = table("line string", ['"', 'a,"b', '"a""', '"a"b,c'])
    assert set(collect_tuples(lines.select(split_csv_line(F.col("line"))))) == {(None,)}


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            BIGINT,
            {"+007": 7, "-1": -1},
            ["1.0", "1e3", " 1", "1\n", "１", "9" * 19, "-", ""],
        ),
        (
            DOUBLE,
            {"1.": 1, "-.5E+1": -5, "3": 3},
            ["NaN", "inf", "1d", "0x1p3", "1e999", "."],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-2-3", "2025-02-03T00", "0000-01-01", "20250203"],
        ),
    ],
)
def test_strict_cast_parses_only_valid_formats(table, data_type, readable, unreadable):
    df = table("text string", [*readable, *unreadable])
    parsed = dict(
        collect_tuples(df.select("text", strict_cast(F.col("text"), data_type)))
    )
    assert parsed == readable | dict.fromkeys(unreadable)
