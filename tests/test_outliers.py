"""Tests for outlier detection, treatment thresholds and treatments."""

import math

import numpy as np
import pytest

from tests.support import rows, run_sql
from tradeloom.jobs.outliers import approx_outlier_fences
from tradeloom.operators import outliers
from tradeloom.operators.outliers import LOG, WINSORIZED, TreatmentThreshold


def values(df, column):
    return [value for (value,) in rows(df.select(column))]


def test_fences_are_one_and_a_half_iqr_from_quartiles(table):
    report = outliers.iqr_outliers(table("x int", [1, 2, 3, 4, 100]), ["x"])
    assert rows(report) == [("x", 5, 2.0, 4.0, -1.0, 7.0, 1, 20.0, True)]


def test_value_equal_to_fence_is_not_an_outlier(table):
    assert (
        outliers.iqr_outliers(table("x int", [1, 2, 3, 4, 7]), ["x"])
        .first()
        .outlier_count
        == 0
    )


@pytest.mark.parametrize(
    ("gate", "treatment"),
    [(TreatmentThreshold(), "none"), (TreatmentThreshold(inclusive=True), "log")],
)
def test_outlier_rate_at_threshold_is_treated_only_when_inclusive(
    table, gate, treatment
):
    df = table("x int", [*range(1, 10), 100])
    treated_df, outlier_percentages = outliers.treat_outliers(df, {"x": LOG}, gate)
    assert outlier_percentages == {"x": 10.0}
    assert values(treated_df, "x_treatment") == [treatment] * 10


def test_outlier_rate_denominator_includes_nulls(table):
    df = table("x int", [1, 2, 3, 4, 100] + [None] * 15)
    assert outliers.treat_outliers(df, {"x": WINSORIZED}).findings == {"x": 5.0}


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ([1, 2], [0, math.log(2)]),
        ([0, 1], [0, math.log(2)]),
        ([-1, 1], [math.log(2), None]),
    ],
)
def test_log_transform_applies_same_shift_to_entire_column(table, given, expected):
    df = table("x int", given)
    assert values(df, outliers.log_transform(df, "x")) == pytest.approx(expected)


def test_winsorization_caps_at_observed_values_and_preserves_nulls(table):
    df = table("x int", [*range(1, 21), None])
    expected = [4] * 3 + [*range(4, 18)] + [17] * 3 + [None]
    assert values(df, outliers.winsorized(df, "x")) == expected


def test_constant_column_has_null_z_scores(table):
    scored_df = outliers.zscore_outliers(
        table("x double", [0.1] * 1001).repartition(7), "x"
    )
    assert rows(scored_df.distinct()) == [(0.1, None, False)]


def test_z_score_outliers_are_capped_when_rate_exceeds_threshold(table):
    df = table("x int", [*range(19), 10_000])
    treated_df, percentages = outliers.treat_zscore_outliers(
        df, "x", TreatmentThreshold(threshold=4)
    )
    assert percentages == {"x": 5.0}
    assert values(treated_df, "x_treated") == [3] * 3 + [*range(3, 17)] + [16] * 3


@pytest.mark.parametrize(
    ("last", "exceeding", "calm_value"), [(5, 0, 1.0), (100, 1, 0.0)]
)
def test_log_transforms_all_groups_if_any_exceeds_threshold(
    table, last, exceeding, calm_value
):
    df = table(
        "k string, x int", [("calm", 1)] + [("wild", x) for x in (1, 2, 3, 4, last)]
    )
    treated_df, findings = outliers.treat_outliers_by_group(df, "k", "x")
    assert findings == {"groups": 2, "groups_over_threshold": exceeding}
    assert values(treated_df.filter("k = 'calm'"), "x_treated") == [calm_value]


def test_approximate_fences_stay_within_rank_error_bound(spark, data_dir):
    report = approx_outlier_fences(spark, data_dir("sf0.01")).collect()
    assert len(report) == 3
    for row in report:
        valid_values_sql = (
            f"SELECT {row.column_name}::DOUBLE AS x FROM trades WHERE NOT isnan(x)"
        )
        x = run_sql(valid_values_sql, data_dir("sf0.01"))["x"].to_numpy()
        assert row.value_count == len(x)
        for quantile, estimate in zip(
            (0.15, 0.25, 0.75, 0.85), (row.p15, row.q1, row.q3, row.p85)
        ):
            assert estimate in x
            assert (
                (x < estimate).mean() - 0.001
                <= quantile
                <= (x <= estimate).mean() + 0.001
            )
        assert row.outlier_count == np.sum(
            (x < row.lower_fence) | (x > row.upper_fence)
        )


def test_approximate_fences_on_empty_input(spark, empty):
    assert {row[1:] for row in rows(approx_outlier_fences(spark, empty))} == {
        (0, *[None] * 6, 0)
    }
