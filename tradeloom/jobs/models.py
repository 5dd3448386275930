"""Modeling jobs: baselines, segmentation, forecasting, anomaly detection and portfolio risk."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.plans import anomalies, baselines, forecast, portfolios, segments
from tradeloom.plans.facts import cleaned_fact
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.warehouse import Warehouse

TICKER_BASELINES = "ticker_price_stats"
ACCOUNT_BASELINES = "account_baselines"


def ticker_price_stats(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the mean, median and standard deviation of log price over each ticker's trades."""
    inputs = InputTables(spark, input_dir)
    stats_df = baselines.ticker_price_stats(inputs.trades, inputs.prices)
    return Warehouse(spark, warehouse).replace(TICKER_BASELINES, stats_df)


def account_baselines(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the mean and standard deviation of capped trade size and quantity per account type."""
    columns = ["customer_account_type", "average_trade_size", "quantity"]
    stats_df = baselines.account_baselines(
        cleaned_fact(InputTables(spark, input_dir), columns)
    )
    return Warehouse(spark, warehouse).replace(ACCOUNT_BASELINES, stats_df)


def clipped_quantity_baselines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-ticker quantity baselines, sigma-clipped to be robust to block trades."""
    return baselines.clipped_quantity_baselines(InputTables(spark, input_dir).trades)


def customer_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each customer's net position per ticker, valued at the last known price."""
    inputs = InputTables(spark, input_dir)
    return portfolios.positions(inputs.trades, inputs.prices)


def portfolio_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each customer's purchases, sales, market value, profit and return."""
    inputs = InputTables(spark, input_dir)
    return portfolios.compute_portfolio_performance(inputs.trades, inputs.prices)


def customer_segments(
    spark: SparkSession, input_dir: str, count: int = 5, seed: int = 42
) -> DataFrame:
    """Segment customers by trade frequency, size and direction."""
    return segments.segment_customers(InputTables(spark, input_dir).trades, count, seed)


def sector_volume_forecast(
    spark: SparkSession, input_dir: str, horizon_days: int = 28
) -> DataFrame:
    """Fit a daily volume forecast per sector and backtest it on the last `horizon_days` days."""
    fact_df = cleaned_fact(
        InputTables(spark, input_dir), ["stock_sector", "trade_date", "quantity"]
    )
    return forecast.backtest(forecast.daily_sector_volume(fact_df), horizon_days)


def trade_anomaly_model(
    spark: SparkSession, input_dir: str, rarity: float = 1000.0
) -> DataFrame:
    """Score how anomalous each trade's size, stock and timing are for its customer."""
    return anomalies.score_trades(InputTables(spark, input_dir), rarity)


def portfolio_risk_assessment(
    spark: SparkSession, input_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute each customer's exposure, concentration and one-day value at risk (VaR)."""
    return portfolios.compute_portfolio_risk(InputTables(spark, input_dir), confidence)
