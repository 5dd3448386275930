"""The ten standard analytics, run individually from raw inputs or together from the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.jobs.cleaning import (
    CLEANED_TRADES,
    open_cleaned_trades,
    store_cleaned_trades,
)
from tradeloom.jobs.publishing import Report, get_required_grains, publish_all
from tradeloom.operators.reshape import union_by_name
from tradeloom.plans import analytics
from tradeloom.plans.facts import cleaned_fact
from tradeloom.plans.summaries import Grain, account_summary, materialize_summaries
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.warehouse import Warehouse

VOLUME_BY_TICKER = Report(
    "spark_analytics_1", "Shares per ticker", analytics.volume_by_ticker
)
PRICE_BY_SECTOR = Report(
    "spark_analytics_2", "Mean price per sector", analytics.avg_price_by_sector
)
WEEKEND_TRADES = Report(
    "spark_analytics_3", "Weekend trades per side", analytics.weekend_trades_by_side
)
ACTIVE_CUSTOMERS = Report(
    "spark_analytics_4",
    "Customers with more than ten trades",
    analytics.active_customers,
    grain=Grain.CUSTOMERS,
)
AMOUNT_BY_WEEKDAY = Report(
    "spark_analytics_5",
    "Amount per working day",
    analytics.amount_by_weekday,
    order=("-total_trade_amount", "day_name"),
)
TOP_TICKERS = Report(
    "spark_sql_1",
    "The five most traded tickers",
    analytics.top_tickers,
    order=("-total_quantity", "stock_ticker"),
)
AMOUNT_BY_ACCOUNT_TYPE = Report(
    "spark_sql_2",
    "Mean amount per account type",
    analytics.avg_amount_by_account_type,
    grain=Grain.CUSTOMERS,
)
HOLIDAY_TRADES = Report(
    "spark_sql_3",
    "Trades on holidays and on other days",
    analytics.holiday_trade_counts,
)
WEEKEND_VOLUME = Report(
    "spark_sql_4",
    "Weekend shares per sector",
    analytics.weekend_volume_by_sector,
    order=("-total_volume", "stock_sector"),
)
AMOUNT_BY_TIER = Report(
    "spark_sql_5",
    "Amount per liquidity tier and side",
    analytics.amount_by_tier_and_side,
    order=("stock_liquidity_tier", "transaction_type"),
)

ANALYTICS = (
    VOLUME_BY_TICKER,
    PRICE_BY_SECTOR,
    WEEKEND_TRADES,
    ACTIVE_CUSTOMERS,
    AMOUNT_BY_WEEKDAY,
    TOP_TICKERS,
    AMOUNT_BY_ACCOUNT_TYPE,
    HOLIDAY_TRADES,
    WEEKEND_VOLUME,
    AMOUNT_BY_TIER,
)


def run_trade_analytics(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild all ten analytics tables from `cleaned_trades` and return their rows in long format.

    The fact table is built first if it is missing, and remains queryable by name in Spark SQL.
    """
    store = Warehouse(spark, warehouse)
    if not store.has(CLEANED_TRADES):
        store_cleaned_trades(InputTables(spark, input_dir), store)
    summaries = materialize_summaries(
        open_cleaned_trades(store), get_required_grains(ANALYTICS)
    )
    report_dfs = publish_all(ANALYTICS, summaries, store)
    return union_by_name(*map(_to_long_format, ANALYTICS, report_dfs))


def _to_long_format(report: Report, stored: DataFrame) -> DataFrame:
    first_key, *remaining_cols = stored.columns
    second_key = (
        F.col(remaining_cols.pop(0)) if report is AMOUNT_BY_TIER else F.lit(None)
    )
    return stored.select(
        F.lit(report.table).alias("table_name"),
        F.col(first_key).cast("string").alias("first_key"),
        second_key.cast("string").alias("second_key"),
        F.col(remaining_cols[0]).cast("double").alias("figure"),
    )


def volume_by_ticker(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute total trading volume by ticker."""
    return VOLUME_BY_TICKER.publish(
        InputTables(spark, input_dir).trades, Warehouse(spark, warehouse)
    )


def avg_price_by_sector(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the average trade price by sector, on the log scale and in currency units."""
    fact_df = cleaned_fact(
        InputTables(spark, input_dir), ["stock_sector", "stock_price"]
    )
    return PRICE_BY_SECTOR.publish(fact_df, Warehouse(spark, warehouse))


def weekend_trades_by_side(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count weekend trades by transaction type."""
    fact_df = cleaned_fact(
        InputTables(spark, input_dir), ["is_weekend", "transaction_type"]
    )
    return WEEKEND_TRADES.publish(fact_df, Warehouse(spark, warehouse))


def active_customers(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """List the customers with more than ten trades."""
    return ACTIVE_CUSTOMERS.publish(
        InputTables(spark, input_dir).trades, Warehouse(spark, warehouse)
    )


def amount_by_weekday(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the total trade amount by weekday, in descending order."""
    fact_df = cleaned_fact(
        InputTables(spark, input_dir), ["day_name", "total_trade_amount"]
    )
    return AMOUNT_BY_WEEKDAY.publish(fact_df, Warehouse(spark, warehouse))


def amount_by_weekday_dense(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the total trade amount for Monday to Friday, zero-filling days with no trades."""
    fact_df = cleaned_fact(
        InputTables(spark, input_dir), ["day_name", "total_trade_amount"]
    )
    return analytics.amount_by_weekday_dense(fact_df)


def top_tickers(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the top five tickers by trading volume."""
    return TOP_TICKERS.publish(
        InputTables(spark, input_dir).trades, Warehouse(spark, warehouse)
    )


def avg_amount_by_account_type(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the average trade amount by account type."""
    account_summary_df = account_summary(InputTables(spark, input_dir))
    return AMOUNT_BY_ACCOUNT_TYPE.publish(
        account_summary_df, Warehouse(spark, warehouse)
    )


def holiday_trade_counts(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count trades on holidays and non-holidays."""
    fact_df = cleaned_fact(InputTables(spark, input_dir), ["is_holiday"])
    return HOLIDAY_TRADES.publish(fact_df, Warehouse(spark, warehouse))


def weekend_volume_by_sector(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rank sectors by weekend trading volume."""
    fact_df = cleaned_fact(
        InputTables(spark, input_dir), ["is_weekend", "stock_sector", "quantity"]
    )
    return WEEKEND_VOLUME.publish(fact_df, Warehouse(spark, warehouse))


def amount_by_tier_and_side(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the total trade amount by liquidity tier and transaction type."""
    columns = ["stock_liquidity_tier", "transaction_type", "total_trade_amount"]
    fact_df = cleaned_fact(InputTables(spark, input_dir), columns)
    return AMOUNT_BY_TIER.publish(fact_df, Warehouse(spark, warehouse))
