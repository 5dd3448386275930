"""Tests for models and approximations against brute-force results or held-out data."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, rows, run_sql, write_inputs
from tradeloom.jobs import models, models_sql
from tradeloom.operators import clipping
from tradeloom.operators.clustering import k_means
from tradeloom.operators.joins import BROADCAST_LIMIT_SETTING
from tradeloom.plans import forecast
from tradeloom.plans.prices import mask_invalid_quotes
from tradeloom.plans.questions import estimate_distinct_customers
from tradeloom.plans.segments import segment_customers
from tradeloom.schemas import RAW_TABLES
from tradeloom.session import create_isolated_session
from tradeloom.sources.inputs import InputTables

MONDAY = date(2026, 1, 5)


def make_dates(count):
    return [MONDAY + timedelta(offset) for offset in range(count)]


def test_distributed_clipping_matches_single_task_clipping(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(clipping, "TASK_VALUES", 30)
    quantities = {
        "stays large": [*range(60), 1000, 10**5],
        "becomes small": [*range(28), 500, 10**4, 10**6],
        "small": [5] * 40 + [900],
        "exactly three deviations": [0] * 17 + [-3, 3],
        "single": [1, None],
    }
    trades = [
        {"stock_ticker": t, "quantity": q} for t in quantities for q in quantities[t]
    ]
    input_dir = write_inputs(tmp_path, trades=trades)
    clipped_df = models.clipped_quantity_baselines(spark, input_dir)
    assert_matches_sql(clipped_df, models_sql.CLIPPED_QUANTITY_BASELINES, input_dir)
    assert [row[1] for row in rows(clipped_df)] == [3, 0, 0, 1, 2]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_distinct_customer_estimates_are_accurate_and_ignore_duplicates(
    spark, data_dir, scale
):
    exact_counts_sql = """
        SELECT strftime(trade_date, '%Y-%m'), count(*), count(DISTINCT customer_id)
        FROM trades WHERE trade_date IS NOT NULL GROUP BY 1
        UNION ALL SELECT 'all', count(*), count(DISTINCT customer_id) FROM trades"""
    trades = InputTables(spark, data_dir(scale)).trades
    estimated = rows(estimate_distinct_customers(trades))
    assert estimated == [
        (period, count, pytest.approx(customers, rel=0.03, abs=2))
        for period, count, customers in rows(run_sql(exact_counts_sql, data_dir(scale)))
    ]
    duplicated = rows(estimate_distinct_customers(trades.union(trades).repartition(5)))
    assert duplicated == [
        (period, 2 * count, customers) for period, count, customers in estimated
    ]


def test_distinct_customer_estimate_on_empty_input(spark, empty):
    assert rows(estimate_distinct_customers(InputTables(spark, empty).trades)) == [
        ("all", 0, 0)
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_converged_and_deterministic(spark, data_dir, scale):
    segments_df = models.customer_segments(spark, data_dir(scale))
    features_sql = """
        SELECT customer_id, count(*) AS transaction_count,
            coalesce(avg(abs(quantity)), 0) AS mean_quantity,
            count(*) FILTER (transaction_type = 'BUY') / count(*) AS buy_share
        FROM trades WHERE customer_id IS NOT NULL GROUP BY 1"""
    assert_matches_sql(segments_df.drop("segment"), features_sql, data_dir(scale))

    pdf = segments_df.toPandas()
    features = np.c_[
        np.log(pdf.transaction_count), np.log1p(pdf.mean_quantity), pdf.buy_share
    ]
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(pdf.segment.unique()) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.99
    assert ((points - centroids[pdf.segment]) ** 2).sum() <= (points**2).sum() / 2

    repartitioned_df = InputTables(spark, data_dir(scale)).trades.repartition(7)
    assert rows(segment_customers(repartitioned_df)) == rows(segments_df)


@pytest.mark.parametrize(
    "values", [[], [1.0, 1.0], [0.0, 5.0, 5.0], [0.0] * 50 + [1e-4, 2e-4, 3e-4, 9.0]]
)
def test_k_means_assigns_one_cluster_per_point_with_at_most_k_distinct_points(
    table, values
):
    df = table("x double", values)
    assignments = rows(df.select(k_means(df, ["x"], k=5, seed=1), "x").distinct())
    assert [cluster for cluster, _ in assignments] == [*range(len(set(values)))]


def test_k_means_finds_sparse_distant_clusters_alongside_dense_cluster(spark):
    dense = spark.range(10_000).selectExpr(
        "id % 100 / 5 + 0.1 AS x", "id DIV 200 / 5 + 0.1 AS y"
    )
    sparse = spark.range(40).selectExpr(
        "(id % 2 * 2 - 1) * 900 + id / 5 AS x", "0D AS y"
    )
    points = dense.union(sparse)
    cluster_sizes = points.groupBy(k_means(points, ["x", "y"], k=3, seed=1)).count()
    assert rows(cluster_sizes) == [(0, 20), (1, 10_000), (2, 20)]


@pytest.mark.parametrize(
    ("scale", "ratio"), [("sf0.001", 1.15), ("sf0.01", 0.9), ("sf0.1", 0.5)]
)
def test_forecast_holdout_error_is_bounded_relative_to_mean_baseline(
    spark, data_dir, scale, ratio
):
    volumes_sql = """
        SELECT sector, trade_date, coalesce(sum(quantity), 0)::BIGINT AS volume
        FROM trades JOIN (SELECT DISTINCT * FROM dim_stock) USING (stock_ticker)
        WHERE sector IS NOT NULL AND trade_date IS NOT NULL GROUP BY ALL"""
    volumes = run_sql(volumes_sql, data_dir(scale)).to_pandas(date_as_object=False)
    daily = volumes.pivot(index="trade_date", columns="sector", values="volume")
    daily = daily.asfreq("D").fillna(0)
    train, holdout = daily[:-28], daily[-28:]

    result = pd.DataFrame(rows(models.sector_volume_forecast(spark, data_dir(scale))))
    assert result[2].tolist() == holdout.T.stack().tolist()
    assert (result[3] >= 0).all()
    error = (result[3] - result[2]).abs()
    naive_error = (holdout - train.mean()).abs().stack()
    assert error.mean() <= ratio * naive_error.mean()


def predict(table, volumes):
    records = [
        ("A", day, volume) for day, volume in zip(make_dates(len(volumes)), volumes)
    ]
    fact = table("stock_sector string, trade_date date, quantity bigint", records)
    return [
        row[3] for row in rows(forecast.backtest(forecast.daily_sector_volume(fact)))
    ]


def test_forecast_learns_trend_and_weekly_seasonality_without_leakage(table):
    volumes = [
        (1000 + 2 * offset) * (10 if offset % 7 < 5 else 1) for offset in range(280)
    ]
    predicted = predict(table, volumes)
    assert predicted == pytest.approx(volumes[-28:], rel=0.01)
    assert predict(table, volumes[:-28] + [-(10**9)] * 28) == predicted


def test_forecast_fits_linear_trend_from_six_weeks_of_history(table):
    volumes = [1000 + 10 * offset for offset in range(42 + 28)]
    assert predict(table, volumes) == pytest.approx(volumes[-28:], rel=0.05)


def test_forecast_is_robust_to_single_day_spike(table):
    volumes = [1000 + 50 * (offset % 5) for offset in range(280)]
    with_spike = [*volumes[:240], 10**6, *volumes[241:]]
    assert predict(table, with_spike) == pytest.approx(
        predict(table, volumes), rel=0.02
    )


def test_forecast_is_zero_without_history_and_never_negative(table):
    assert predict(table, []) == []
    assert predict(table, [5, 6]) == [0, 0]
    assert predict(table, [600 - 10 * offset for offset in range(100)]) == [0] * 28


def test_injected_anomalies_are_flagged_with_expected_reason(spark, tmp_path):
    rng = np.random.default_rng(5)
    normal_trades = [
        (
            customer,
            f"T{customer % 4}",
            10 ** (1 + customer % 3) * rng.lognormal(0, 0.3),
            day % 5,
        )
        for customer in range(12)
        for day in range(400)
    ]
    # Each trade would be normal for another customer, or is anomalous only when its
    # features are combined.
    anomalies = {
        (0, "T0", 1000, 0): "size",
        (1, "RARE", 100, 0): "stock",
        (2, "T2", 1000, 6): "timing",
        (4, "T1", 260, 0): "size",
    }
    columns = (
        "customer_id",
        "stock_ticker",
        "quantity",
        "trade_date",
        "transaction_id",
    )
    trades = [
        dict(
            zip(
                columns,
                (customer, ticker, round(size), MONDAY + timedelta(day), trade_id),
            )
        )
        for trade_id, (customer, ticker, size, day) in enumerate(
            [*anomalies, *normal_trades]
        )
    ]
    input_dir = write_inputs(
        tmp_path,
        trades=trades,
        dim_stock=[
            {"stock_key": 1, "stock_ticker": t}
            for t in ("T0", "T1", "T2", "T3", "RARE")
        ],
        dim_date=[
            {"calendar_date": day, "day_name": f"{day:%A}"} for day in make_dates(7)
        ],
    )
    scored_df = models.trade_anomaly_model(spark, input_dir)
    reasons = [
        reason for _, reason in rows(scored_df.select("transaction_id", "main_reason"))
    ]
    assert reasons[: len(anomalies)] == [*anomalies.values()]
    assert (
        sum(r is not None for r in reasons[len(anomalies) :])
        <= len(normal_trades) / 1000
    )


def test_anomaly_count_is_robust_to_heavily_duplicated_trade(spark, sample, tmp_path):
    tables = {name: run_sql(f"FROM {name}", sample).to_pylist() for name in RAW_TABLES}
    tables["trades"] += [
        tables["trades"][0] | {"transaction_id": 0, "customer_id": 4747}
    ] * 4000
    other_anomalies_filter = "is_anomaly AND customer_id <> 4747"
    before, after = (
        models.trade_anomaly_model(spark, input_dir)
        .where(other_anomalies_filter)
        .count()
        for input_dir in (sample, write_inputs(tmp_path, **tables))
    )
    assert after == pytest.approx(before, rel=0.25)


@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
def test_every_trade_has_finite_anomaly_score(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    scored = models.trade_anomaly_model(spark, input_dir).toPandas()
    ids = run_sql("SELECT transaction_id FROM trades ORDER BY 1", input_dir)[
        0
    ].to_pylist()
    assert sorted(scored.transaction_id) == ids
    assert np.isfinite(scored.anomaly_score.astype(float)).all()
    assert scored.is_anomaly.sum() <= 0.05 * len(scored)


@pytest.mark.parametrize(
    "broadcast_limit", ["33554432", "-1"], ids=["by matrix", "by join"]
)
def test_risk_matches_brute_force_historical_simulation(spark, sample, broadcast_limit):
    spark = create_isolated_session(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit})
    inputs = InputTables(spark, sample)
    quotes = mask_invalid_quotes(inputs.prices).toPandas()
    quotes = quotes.pivot(
        index="price_date", columns="stock_ticker", values="stock_price"
    )
    prices = quotes.dropna(axis=1, how="all").ffill(limit_area="inside")
    returns = prices / prices.shift() - 1
    last_prices = prices.ffill().iloc[-1]
    holdings = (
        run_sql(models_sql.CUSTOMER_POSITIONS, sample)
        .to_pandas()
        .query("net_quantity != 0")
    )
    shares = holdings.pivot(
        index="customer_id", columns="stock_ticker", values="net_quantity"
    )

    actual = (
        models.portfolio_risk_assessment(spark, sample)
        .toPandas()
        .set_index("customer_id")
    )
    assert actual.position_count.to_dict() == shares.count(axis=1).to_dict()
    assert actual.value_at_risk.notna().mean() > 0.95
    for customer, risk in actual.iterrows():
        exposures = (shares.loc[customer] * last_prices).dropna()
        pnl = returns[exposures.index].dropna() @ exposures if len(exposures) else []
        assert risk.history_days == len(pnl)
        if len(pnl) < 2:
            assert math.isnan(risk.value_at_risk)
            continue
        tail = pnl.nsmallest(math.ceil(len(pnl) / 20))
        expected = (
            exposures.abs().sum(),
            pnl.std(),
            max(-tail.max(), 0),
            max(-tail.mean(), 0),
        )
        metrics = risk[
            [
                "gross_exposure",
                "daily_volatility",
                "value_at_risk",
                "expected_shortfall",
            ]
        ]
        assert [*metrics] == pytest.approx(expected, rel=1e-9, abs=1e-9)


def write_holdings_inputs(directory, quotes, *orders):
    """Write daily prices starting at MONDAY and one trade per order.

    Each order is (customer, ticker, shares, day offset). Negative shares are sells.
    """
    prices = [
        {"price_date": day, **quote}
        for day, quote in zip(make_dates(len(quotes)), quotes)
        if quote
    ]
    trades = [
        {
            "customer_id": customer,
            "stock_ticker": ticker,
            "transaction_type": "BUY" if shares > 0 else "SELL",
            "quantity": abs(shares),
            "trade_date": None if day is None else MONDAY + timedelta(day),
        }
        for customer, ticker, shares, day in orders
    ]
    return write_inputs(directory, ("a", "b"), trades=trades, daily_trade_prices=prices)


def test_risk_includes_price_crash_from_900_days_ago(spark, tmp_path):
    input_dir = write_holdings_inputs(
        tmp_path, [{"a": 200.0}] * 100 + [{"a": 100.0}] * 901, (1, "A", 10, 0)
    )
    risk = models.portfolio_risk_assessment(spark, input_dir).first()
    assert (risk.history_days, risk.value_at_risk, risk.expected_shortfall) == (
        1000,
        0,
        500 / 50,
    )


def test_newly_listed_stock_has_same_risk_as_equally_volatile_older_stock(
    spark, tmp_path
):
    prices = [120.0 if day % 2 else 100.0 for day in range(500)]
    quotes = [
        {"a": price, "b": price if day >= 460 else None}
        for day, price in enumerate(prices)
    ]
    input_dir = write_holdings_inputs(
        tmp_path, quotes, (1, "A", 10, 0), (2, "B", 10, 0)
    )
    risk = models.portfolio_risk_assessment(spark, input_dir)
    assert rows(
        risk.select("history_days", F.round("value_at_risk", 6), "risk_level")
    ) == [
        (39, 200, "high"),
        (499, 200, "high"),
    ]


def test_orders_on_days_without_prices_use_latest_quote(spark, tmp_path):
    quotes = [{}] * 4 + [{"a": 10.0}, {}, {}, {"a": 20.0}]
    sunday_sale_orders = [(1, "A", 100, 4), (1, "A", -100, 6)]
    edge_date_orders = [
        (2, "A", 1, None),
        (2, "A", 2, 0),
        (2, "A", 4, 5),
        (2, "A", -1, 30),
    ]
    input_dir = write_holdings_inputs(
        tmp_path, quotes, *sunday_sale_orders, *edge_date_orders
    )
    assert rows(models.portfolio_performance(spark, input_dir)) == [
        (1, 2, 0, 0, 1000, 1000, 0, 0, 0),
        (2, 4, 2, 6, 40, 20, 120, 40, pytest.approx(100 * 40 / 60)),
    ]


def test_performance_shares_held_match_net_positions(spark, sample):
    positions = (
        models.customer_positions(spark, sample)
        .groupBy("customer_id")
        .sum("net_quantity")
    )
    performance = models.portfolio_performance(spark, sample)
    assert rows(performance.select("customer_id", "shares_held")) == rows(positions)


def test_hedged_positions_and_bad_ticks_have_zero_value_at_risk(spark, tmp_path):
    quotes = [{"price_date": d, "a": 100 + 10 * (d.day % 2)} for d in make_dates(21)]
    quotes = [quote | {"b": quote["a"], "c": 50.0} for quote in quotes]
    quotes[10]["c"] = quotes[-1]["c"] = 5000.0
    orders = [
        (1, "A", "BUY"),
        (2, "A", "BUY"),
        (2, "B", "SELL"),
        (3, "C", "BUY"),
        (4, "D", "BUY"),
    ]
    columns = ("customer_id", "stock_ticker", "transaction_type", "quantity")
    trades = [dict(zip(columns, (*order, 2))) for order in orders]
    input_dir = write_inputs(
        tmp_path, ("a", "b", "c"), trades=trades, daily_trade_prices=quotes
    )
    risk = models.portfolio_risk_assessment(spark, input_dir).select(
        "customer_id",
        "gross_exposure",
        F.round("value_at_risk", 6),
        "risk_level",
        "unpriced_positions",
    )
    assert rows(risk) == [
        (1, 220, 20, "high", 0),
        (2, 440, 0, "low", 0),
        (3, 100, 0, "low", 0),
        (4, None, None, None, 1),
    ]


@pytest.mark.parametrize("inputs", ["awkward", "empty"])
def test_risk_covers_every_customer_with_open_position(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    holders_sql = f"""
        SELECT DISTINCT customer_id FROM ({models_sql.CUSTOMER_POSITIONS})
        WHERE net_quantity <> 0"""
    risk_rows = rows(models.portfolio_risk_assessment(spark, input_dir))
    assert [row[:1] for row in risk_rows] == rows(run_sql(holders_sql, input_dir))
