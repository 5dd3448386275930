"""Unit tests for the reshape, filter, ranking, fill, join, profiling and quality operators."""

import math
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from tests.support import rows, collect_tuples
from tradeloom.errors import MissingColumnError
from tradeloom.operators import fill, filters, joins, profile, quality, ranking, reshape


def test_normalize_columns_renames_and_selects(table):
    df = table("`Stock Ticker` string, Sector string, x int", [("A", "B", 1)])
    result = reshape.normalize_columns(
        df, {"Sector": "Stock_Sector"}, ["stock_sector", "stock_ticker"]
    )
    assert result.first().asDict() == {"stock_sector": "B", "stock_ticker": "A"}


def test_align_schema_casts_adds_drops_and_orders(table):
    schema = StructType.fromDDL("absent date, `a.b` bigint")
    aligned_df = reshape.align_schema(
        table("`a.b` string, extra int", [("7", 1)]), schema
    )
    assert aligned_df.dtypes == [("absent", "date"), ("a.b", "bigint")]
    assert rows(aligned_df) == [(None, 7)]


def test_column_names_filters_by_type_or_prefix(table):
    df = table("day_a int, name string, flag boolean", [])
    assert reshape.column_names(df, (StringType, BooleanType)) == ["name", "flag"]
    assert reshape.column_names(df, prefix="day_") == ["day_a"]


def test_require_columns_reports_all_missing_columns(table):
    with pytest.raises(MissingColumnError, match="things lacks the columns b, c"):
        reshape.require_columns(table("a int", []), ["a", "b", "c"], "things")


def test_union_keeps_duplicates_and_fills_missing_columns_with_null(table):
    union_df = reshape.union_by_name(
        table("a int", [1, 1]), table("b int, a int", [(2, 3)])
    )
    assert rows(union_df) == [(1, None), (1, None), (3, 2)]


def test_combine_single_rows_returns_null_for_empty_input(table):
    assert rows(
        reshape.combine_single_rows(table("a int", [1]), table("b string", []))
    ) == [(1, None)]


def test_all_or_none_disables_filter(table):
    df = table("a string, b boolean", [("x", True), ("x", False), ("y", False)])
    assert rows(filters.filter_by_values(df, a="All", b=False)) == [
        ("x", False),
        ("y", False),
    ]
    assert rows(filters.filter_by_values(df, a="y", b=None)) == [("y", False)]


def test_date_range_bounds_are_inclusive(table):
    df = table("d date", [date(2026, 1, day) for day in (1, 2, 3, 4)] + [None])
    filtered_df = filters.filter_date_range(df, "d", "2026-01-02", date(2026, 1, 3))
    assert [day.day for (day,) in rows(filtered_df)] == [2, 3]
    assert filters.filter_date_range(df, "d").count() == 5


def test_drop_missing_optionally_drops_empty_strings(table):
    df = table("a string, n int", [("", 0), (" ", 0), (None, 0), ("x", None)])
    assert rows(filters.drop_missing(df, ["a", "n"])) == [("", 0), (" ", 0)]
    assert rows(filters.drop_missing(df, ["a", "n"], empty_text=True)) == [(" ", 0)]


def test_top_k_breaks_ties_and_puts_nulls_last(table):
    df = table(
        "k string, v int", [(None, 5), ("b", 5), ("B", 5), ("z", None), ("y", -1)]
    )
    assert collect_tuples(ranking.top_k(df, 4, "-v", "k")) == [
        ("B", 5),
        ("b", 5),
        (None, 5),
        ("y", -1),
    ]


def test_unlisted_categories_sort_last(table):
    df = table("d string", ["Fri", None, "Other", "Mon"])
    sorted_df = ranking.sort_by_category(df, "d", ["Mon", "Fri"])
    assert collect_tuples(sorted_df) == [("Mon",), ("Fri",), ("Other",), (None,)]


def test_percentages_round_half_to_even(table):
    df = table("n int", [1, 3, 796])
    percentages_df = df.select(ranking.percent_of_total(df, F.col("n"), digits=2))
    assert rows(percentages_df) == [(0.12,), (0.38,), (99.5,)]


@pytest.mark.parametrize(
    "single_task_bytes", [0, 1 << 30], ids=["in ranges", "in one task"]
)
def test_row_numbers_are_consecutive_per_group(spark, monkeypatch, single_task_bytes):
    monkeypatch.setattr(
        "tradeloom.operators.sizing.SINGLE_TASK_BYTES", single_task_bytes
    )
    df = spark.range(3000).selectExpr("id % 3 AS g", "id")
    numbered_df = ranking.with_row_number(df, "g", ["id"], "place")
    assert rows(numbered_df) == sorted((n % 3, n, n // 3) for n in range(3000))


def test_forward_fill_respects_partition_and_order_columns(table):
    prices = [None, 10, None, None, 12]
    records = [("a", day, price) for day, price in enumerate(prices)][::-1] + [
        ("b", 9, None)
    ]
    filled_df = fill.forward_fill(
        table("k string, t int, v int", records), "v", ["k"], "t"
    )
    assert [row[2] for row in rows(filled_df)] == [None, 10, 10, 10, 12, None]


def test_anti_join_is_null_safe(table):
    left_df = table("a int, b string", [(1, None), (1, "x"), (2, None)])
    unmatched_df = joins.anti_join(
        left_df, table("a int, b string", [(1, None)]), ["a", "b"]
    )
    assert rows(unmatched_df) == [(1, "x"), (2, None)]


def test_finds_duplicate_and_orphan_keys(table):
    fact = table("k int", [1, 1, 1, 2, None])
    assert rows(quality.find_duplicate_keys(fact, "k")) == [(1, 3)]
    assert rows(quality.find_orphan_keys(fact, "k", table("d int", [2, 2]), "d")) == [
        (1, 3),
        (None, 1),
    ]


def test_fingerprint_ignores_order_but_detects_changed_key_counts(table):
    original, reordered, changed_counts = (
        quality.key_fingerprint(table("k int", keys), "k")
        for keys in ([1, 1, 1, 2], [2, 1, 1, 1], [1, 2, 2, 2])
    )
    assert original == reordered != changed_counts


def test_describe_matches_pandas(table):
    values = [1.0, 2.0, 4.0, 10.0, None, math.nan, -3.5]
    df = table("x double, text string", [(value, "") for value in values])
    (actual,) = rows(profile.describe_numeric(df))
    assert actual[1:] == pytest.approx(pd.Series(values).describe().tolist())


@pytest.mark.parametrize(
    ("values", "skewness", "label"),
    [
        ([1, 2, 4, 10], pd.Series([1, 2, 4, 10]).skew(), "highly skewed"),
        ([1, 2, 4], pd.Series([1, 2, 4]).skew(), "moderately skewed"),
        ([3, 3, 3], 0, "approximately symmetric"),
        ([1, 2, None], None, "no data"),
    ],
)
def test_skew_profile_returns_skewness_and_label(table, values, skewness, label):
    (actual,) = rows(profile.skew_profile(table("x int", values), ["x"]))
    assert actual[2:] == (pytest.approx(skewness), label)


@pytest.mark.parametrize(
    ("values", "counts"),
    [([0, 1, 4, 4, None], [1, 1, 0, 2]), ([5, 5], [2, 0, 0, 0]), ([None], [])],
)
def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(table, values, counts):
    assert [
        row[-1] for row in rows(profile.histograms(table("x int", values), ["x"], 4))
    ] == counts
