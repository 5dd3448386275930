"""Dashboard panel jobs. Pass 'All' to disable a filter.

With a warehouse, a panel reads the stored report tables and never scans the trades.
Without one, it computes the required report data from the raw inputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.jobs.dashboard import (
    CUSTOMERS,
    HOLIDAYS,
    MEASURES,
    SECTOR_TRENDS,
    TICKER_VOLUME,
    TOP_CUSTOMERS,
)
from tradeloom.jobs.publishing import Report
from tradeloom.operators.filters import ALL
from tradeloom.plans import panels
from tradeloom.plans.facts import cleaned_fact
from tradeloom.plans.summaries import account_summary, summarize_non_null_keys
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.storage import materialize
from tradeloom.sources.warehouse import Warehouse

# Minimal source data needed to build each report from the raw inputs.
_REPORT_SOURCES = {
    TICKER_VOLUME: lambda inputs: inputs.trades,
    SECTOR_TRENDS: lambda inputs: cleaned_fact(
        inputs, ["trade_date", "stock_sector", *MEASURES]
    ),
    CUSTOMERS: lambda inputs: cleaned_fact(inputs, ["customer_id", *MEASURES]),
    TOP_CUSTOMERS: account_summary,
    HOLIDAYS: lambda inputs: cleaned_fact(inputs, ["is_holiday", *MEASURES]),
}


def filter_domains(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """List the filter options: tickers, sectors, account types and date range."""
    inputs = InputTables(spark, input_dir)
    if warehouse:
        tickers_df = _load_report(TICKER_VOLUME, inputs, warehouse)
        sector_dates_df = _load_report(SECTOR_TRENDS, inputs, warehouse)
    else:
        tickers_df = _get_ticker_date_bounds(inputs)
        sector_dates_df = tickers_df.dropna()
    return panels.list_filter_options(
        tickers_df, sector_dates_df, _load_report(TOP_CUSTOMERS, inputs, warehouse)
    )


def ticker_kpis(
    spark: SparkSession, input_dir: str, ticker: str = ALL, warehouse: str | None = None
) -> DataFrame:
    """Return the top 20 tickers by volume, with totals across all tickers."""
    tickers_df = _load_report(TICKER_VOLUME, InputTables(spark, input_dir), warehouse)
    return panels.get_ticker_kpis(
        tickers_df if warehouse else materialize(tickers_df), ticker
    )


def dashboard_kpis(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the KPIs for the customer and holiday panels."""
    inputs = InputTables(spark, input_dir)
    customers_df, periods_df = (
        _load_report(report, inputs, warehouse) for report in (CUSTOMERS, HOLIDAYS)
    )
    return panels.dashboard_kpis(customers_df, periods_df)


def holiday_trade_shares(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the percentage of holiday and non-holiday trades, rounded to one decimal place."""
    periods_df = _load_report(HOLIDAYS, InputTables(spark, input_dir), warehouse)
    return panels.add_trade_percentages(
        periods_df if warehouse else materialize(periods_df), "is_holiday"
    )


def sector_price_summary(
    spark: SparkSession,
    input_dir: str,
    start: str | None = None,
    end: str | None = None,
    sector: str = ALL,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the mean, min and max of each sector's daily mean log price within a date range."""
    sector_trends_df = _load_report(
        SECTOR_TRENDS, InputTables(spark, input_dir), warehouse
    )
    return panels.summarize_sector_prices(sector_trends_df, start, end, sector)


def most_active_customers(
    spark: SparkSession, input_dir: str, count: int = 20, warehouse: str | None = None
) -> DataFrame:
    """Return the top customers by trade count, with their share volume and traded value."""
    customers_df = _load_report(CUSTOMERS, InputTables(spark, input_dir), warehouse)
    return panels.get_most_active_customers(customers_df, count)


def top_customers_by_type(
    spark: SparkSession,
    input_dir: str,
    account_type: str = "Retail",
    warehouse: str | None = None,
) -> DataFrame:
    """Filter the overall top ten customers by account type."""
    top_customers_df = _load_report(
        TOP_CUSTOMERS, InputTables(spark, input_dir), warehouse
    )
    return panels.filter_top_customers_by_type(top_customers_df, account_type)


def customer_activity_histogram(
    spark: SparkSession, input_dir: str, bins: int = 50, warehouse: str | None = None
) -> DataFrame:
    """Build an equal-width histogram of trade counts per customer."""
    inputs = InputTables(spark, input_dir)
    if warehouse:
        return panels.build_activity_histogram(
            _load_report(CUSTOMERS, inputs, warehouse), bins
        )
    return panels.build_activity_histogram(
        summarize_non_null_keys(inputs.trades, "customer_id"), bins
    )


def _load_report(
    report: Report, inputs: InputTables, warehouse: str | None
) -> DataFrame:
    if warehouse:
        return Warehouse(inputs.spark, warehouse).read(report.table)
    return report.build(_REPORT_SOURCES[report](inputs))


def _get_ticker_date_bounds(inputs: InputTables) -> DataFrame:
    """Return each traded ticker and its sector, with rows for its min and max `trade_date`."""
    date_bounds_df = (
        cleaned_fact(inputs, ["stock_ticker", "sector", "trade_date"])
        .groupBy("stock_ticker", "sector")
        .agg(F.array(F.min("trade_date"), F.max("trade_date")).alias("ends"))
    )
    return materialize(date_bounds_df.withColumn("trade_date", F.explode("ends")))
