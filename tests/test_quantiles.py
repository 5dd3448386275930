"""Tests that count-based order statistics match those from a full sort."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradeloom.operators import quantiles
from tradeloom.operators.quantiles import order_statistics

PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.999]


def assert_ranks_match_sorting(df, values):
    stats = order_statistics(df, ["x"], PROBABILITIES, [0.15])["x"]
    sorted_values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    assert (stats.row_count, stats.value_count) == (len(values), len(sorted_values))
    assert stats.ranked == {rank: sorted_values[rank] for rank in stats.ranked}
    trim_count = len(sorted_values) * 15 // 100
    expected = (
        (sorted_values[trim_count], sorted_values[-1 - trim_count])
        if sorted_values
        else (None, None)
    )
    assert stats.trimmed_range(0.15) == expected


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.floats() | st.floats(1, 1.001) | st.just(1.0005), max_size=60
    )
)
def test_ranks_match_sorting_for_arbitrary_doubles(table, values):
    assert_ranks_match_sorting(table("x double", values), values)


@pytest.mark.parametrize(
    "draw",
    [
        pytest.param(lambda rng: rng.lognormal(0, 4, 30_000) - 2, id="long tail"),
        pytest.param(lambda rng: 5e9 + rng.permutation(30_000), id="narrow range"),
        pytest.param(
            lambda rng: np.r_[rng.normal(1, 1e-9, 20_000), [1.0] * 10_000], id="hot"
        ),
        pytest.param(
            lambda rng: 0.5 ** rng.uniform(8, 40, 30_000), id="crowded near zero"
        ),
    ],
)
def test_ranks_match_sorting_when_multiple_passes_are_needed(table, monkeypatch, draw):
    monkeypatch.setattr(quantiles, "FAN_OUT", 64)
    values = draw(np.random.default_rng(1)).tolist()
    assert_ranks_match_sorting(table("x double", values).repartition(5), values)


def test_quartiles_are_interpolated(table):
    df = table("x bigint", [10, 2, None, 4, 1])
    stats = order_statistics(df, ["x"], [0.25, 0.75])["x"]
    assert tuple(df.select(stats.quantile(0.25), stats.quantile(0.75)).first()) == (
        1.75,
        5.5,
    )
    assert (stats.minimum, stats.maximum) == (1, 10)


def test_scale_function_is_applied_before_interpolation(table):
    df = table("x double", [1.0, 100.0])
    median = order_statistics(df, ["x"], [0.5])["x"].quantile(0.5, F.log10)
    assert df.select(median).first()[0] == 1.0
