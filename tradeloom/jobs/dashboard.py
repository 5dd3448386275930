"""Jobs that build the eight dashboard reports, singly from raw inputs or from the stored fact."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.jobs.cleaning import CLEANED_TRADES
from tradeloom.jobs.encoding import (
    ENCODED_TRADES,
    read_or_refresh_encoded_trades,
    store_encoded_trades,
)
from tradeloom.jobs.publishing import (
    Report,
    build_manifest_row,
    publish_all,
    publish_manifest,
)
from tradeloom.operators.ranking import sort_by_category
from tradeloom.plans import codes, reports
from tradeloom.plans.facts import cleaned_fact
from tradeloom.plans.summaries import (
    Grain,
    Summaries,
    account_summary,
    materialize_summaries,
)
from tradeloom.schemas import DAYS_OF_WEEK
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.warehouse import Warehouse

MEASURES = ("quantity", "stock_price", "total_trade_amount")
MANIFEST_TABLE = "viz_metadata"

TICKER_VOLUME = Report(
    "viz_trading_volume_by_ticker",
    "Shares and trades per ticker",
    reports.trading_volume_by_ticker,
    order=("-total_volume", "stock_ticker"),
)
SECTOR_TRENDS = Report(
    "viz_stock_price_trends_by_sector",
    "Daily mean log price and volume per sector",
    reports.price_trends_by_sector,
    order=("sector", "trade_date"),
    grain=Grain.DAYS,
)
BUY_VS_SELL = Report(
    "viz_buy_vs_sell_transactions",
    "Trades, shares and mean log price per side",
    reports.buy_vs_sell,
)
ACTIVITY_BY_DAY = Report(
    "viz_trading_activity_by_day",
    "Trading per day of the week",
    reports.activity_by_day,
)
CUSTOMERS = Report(
    "viz_customer_transaction_distribution",
    "Trades, shares and traded value per customer",
    reports.customer_distribution,
    grain=Grain.CUSTOMERS,
)
TOP_CUSTOMERS = Report(
    "viz_top_10_customers_by_trade_amount",
    "The ten customers with the largest traded amount",
    reports.top_customers_by_amount,
    order=("-total_trade_amount", "customer_id"),
    grain=Grain.CUSTOMERS,
)
SECTORS = Report(
    "viz_sector_comparison_dashboard",
    "Sectors by trades, shares, mean log price and traded value",
    reports.sector_comparison,
    order=("-total_portfolio_value", "sector"),
)
HOLIDAYS = Report(
    "viz_holiday_vs_nonholiday_patterns",
    "Trading on holidays and on other days",
    reports.holiday_patterns,
)

REPORTS = (
    TICKER_VOLUME,
    SECTOR_TRENDS,
    BUY_VS_SELL,
    ACTIVITY_BY_DAY,
    CUSTOMERS,
    TOP_CUSTOMERS,
    SECTORS,
    HOLIDAYS,
)


def prepare_dashboard_reports(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    created_at: str | None = None,
) -> DataFrame:
    """Rebuild the eight reports from `encoded_trades` and its codebook; return their manifest.

    `encoded_trades` is refreshed first if `cleaned_trades` has a newer load, or built from the
    inputs if neither table exists. Aggregation runs on the encoded labels, and only the summaries
    are decoded. `created_at` is the manifest timestamp and defaults to the current time.
    """
    store = Warehouse(spark, warehouse)
    if not store.has(ENCODED_TRADES) and not store.loads(CLEANED_TRADES):
        store_encoded_trades(InputTables(spark, input_dir), store)
    encoded, codebook = read_or_refresh_encoded_trades(store)
    summaries = materialize_summaries(codes.decode_calendar(encoded))
    decoded = {
        grain: codes.decode_labels(summary, codebook)
        for grain, summary in summaries.items()
    }
    return publish_reports(decoded, store, created_at)


def publish_reports(
    summaries: Summaries, warehouse: Warehouse, created_at: str | None = None
) -> DataFrame:
    """Overwrite the eight report tables and their manifest."""
    stored = publish_all(REPORTS, summaries, warehouse)
    manifest_rows = [
        build_manifest_row(report.table, report.description, table, query_number=number)
        for number, (report, table) in enumerate(zip(REPORTS, stored), start=1)
    ]
    return publish_manifest(warehouse, MANIFEST_TABLE, manifest_rows, created_at)


def viz_trading_volume_by_ticker(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report volume and trade count per ticker, sorted by volume descending."""
    return TICKER_VOLUME.publish(
        InputTables(spark, input_dir).trades, Warehouse(spark, warehouse)
    )


def viz_stock_price_trends_by_sector(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report daily mean log price and volume per sector."""
    fact = cleaned_fact(
        InputTables(spark, input_dir), ["trade_date", "stock_sector", *MEASURES]
    )
    return SECTOR_TRENDS.publish(fact, Warehouse(spark, warehouse))


def viz_buy_vs_sell_transactions(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report trade count, volume and mean log price per transaction type."""
    fact = cleaned_fact(InputTables(spark, input_dir), ["transaction_type", *MEASURES])
    return BUY_VS_SELL.publish(fact, Warehouse(spark, warehouse))


def viz_trading_activity_by_day(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report amount, trade count, volume and mean log price by day of week, Monday first."""
    fact = cleaned_fact(InputTables(spark, input_dir), ["day_name", *MEASURES])
    stored = ACTIVITY_BY_DAY.publish(fact, Warehouse(spark, warehouse))
    return sort_by_category(stored, "day_name", DAYS_OF_WEEK)


def viz_customer_transaction_distribution(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report trade count, volume and traded value per customer."""
    fact = cleaned_fact(InputTables(spark, input_dir), ["customer_id", *MEASURES])
    return CUSTOMERS.publish(fact, Warehouse(spark, warehouse))


def viz_top_10_customers_by_trade_amount(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report the top ten customers by total trade amount."""
    customers = account_summary(InputTables(spark, input_dir))
    return TOP_CUSTOMERS.publish(customers, Warehouse(spark, warehouse))


def viz_sector_comparison_dashboard(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report trade count, volume, mean log price and traded value per sector."""
    fact = cleaned_fact(InputTables(spark, input_dir), ["stock_sector", *MEASURES])
    return SECTORS.publish(fact, Warehouse(spark, warehouse))


def viz_holiday_vs_nonholiday_patterns(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report holiday and non-holiday trading, with each group's percentage of all trades."""
    fact = cleaned_fact(InputTables(spark, input_dir), ["is_holiday", *MEASURES])
    return HOLIDAYS.publish(fact, Warehouse(spark, warehouse))
