"""Metrics for the dashboard panels, computed from report tables and never from the fact table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.columns import to_label_string
from tradeloom.operators.encoding import distinct_labels
from tradeloom.operators.filters import ALL, filter_date_range, filter_by_values
from tradeloom.operators.profile import histograms
from tradeloom.operators.ranking import percent_of_total, sort_rows, top_k
from tradeloom.operators.reshape import (
    combine_single_rows,
    unpivot_columns,
    union_by_name,
)
from tradeloom.schemas import DOUBLE, INT, STRING, build_schema
from tradeloom.sources.storage import materialize

REPORT_METRICS_SCHEMA = build_schema(
    query_number=INT, first_key=STRING, second_key=STRING, measure=STRING, figure=DOUBLE
)


def unpivot_report(report: DataFrame, query_number: int) -> DataFrame:
    """Unpivot a report to long format, with one row per input row and measure.

    The first column becomes `first_key`. The second becomes `second_key` if it is a string column.
    """
    key_field, *value_fields = report.schema
    second_key = (
        F.col(value_fields.pop(0).name)
        if value_fields[0].dataType == STRING
        else F.lit(None)
    )
    keyed = report.select(
        F.lit(query_number).alias("query_number"),
        to_label_string(F.col(key_field.name), key_field.dataType).alias("first_key"),
        second_key.cast(STRING).alias("second_key"),
        *(F.col(field.name).cast(DOUBLE) for field in value_fields),
    )
    return unpivot_columns(
        keyed,
        [field.name for field in value_fields],
        "measure",
        "figure",
        keyed.columns[:3],
    )


def list_filter_options(
    tickers: DataFrame, sector_daily: DataFrame, customers: DataFrame
) -> DataFrame:
    """List the filter values available in the ticker, sector trend and top customer reports."""
    date_bounds = sector_daily.selectExpr(
        "min(trade_date) AS first_date", "max(trade_date) AS last_date"
    )
    filter_values = union_by_name(
        tickers.selectExpr("stock_ticker AS ticker"),
        sector_daily.select("sector"),
        customers.select("account_type"),
        date_bounds,
    )
    options = distinct_labels(filter_values, filter_values.columns).toDF(
        "filter_name", "filter_value"
    )
    return sort_rows(options, "filter_name", "filter_value")


def get_ticker_kpis(tickers: DataFrame, ticker: str = ALL, k: int = 20) -> DataFrame:
    """Return the top k matching tickers by volume, with overall KPIs that ignore the filter."""
    overall = tickers.agg(
        F.struct(
            F.count("*").alias("ticker_count"),
            F.sum("total_volume").alias("overall_volume"),
            F.try_divide(F.sum("total_volume"), F.count("*")).alias(
                "avg_volume_per_ticker"
            ),
        )
    )
    top_tickers = top_k(
        filter_by_values(tickers, stock_ticker=ticker),
        k,
        "-total_volume",
        "stock_ticker",
    )
    return top_tickers.withColumn("all", overall.scalar()).select(
        "stock_ticker", "total_volume", "all.*"
    )


def summarize_sector_prices(
    sector_daily: DataFrame,
    start: date | str | None = None,
    end: date | str | None = None,
    sector: str = ALL,
) -> DataFrame:
    """Return the unweighted mean, min and max of each sector's daily average prices."""
    filtered = filter_by_values(
        filter_date_range(sector_daily, "trade_date", start, end), sector=sector
    )
    return filtered.groupBy("sector").agg(
        F.avg("avg_stock_price").alias("mean_price"),
        F.min("avg_stock_price").alias("min_price"),
        F.max("avg_stock_price").alias("max_price"),
    )


def get_customer_kpis(customers: DataFrame) -> DataFrame:
    """Return the customer count, mean and max trade count, and total portfolio value."""
    return customers.selectExpr(
        "count(*) AS customer_count",
        "avg(transaction_count) AS avg_transactions",
        "max(transaction_count) AS max_transactions",
        "coalesce(sum(portfolio_value), 0D) AS total_portfolio_value",
    )


def get_holiday_kpis(periods: DataFrame) -> DataFrame:
    """Return the holiday report's totals and the unweighted mean of its average prices."""
    return periods.selectExpr(
        "count(*) AS period_count",
        "coalesce(sum(transaction_count), 0) AS total_transactions",
        "coalesce(sum(total_volume), 0) AS total_volume",
        "avg(avg_stock_price) AS avg_period_price",
    )


def dashboard_kpis(customers: DataFrame, periods: DataFrame) -> DataFrame:
    """Combine the customer and holiday KPIs into a single row."""
    return combine_single_rows(get_customer_kpis(customers), get_holiday_kpis(periods))


def add_trade_percentages(report: DataFrame, key: str, digits: int = 1) -> DataFrame:
    """Return each report row's trade count and percentage of all trades, for pie charts."""
    percent = percent_of_total(report, F.col("transaction_count"), digits)
    return report.select(key, "transaction_count", percent.alias("pct_of_total"))


def get_most_active_customers(customers: DataFrame, k: int = 20) -> DataFrame:
    """Return the top k customers by trade count, breaking ties by ascending customer ID."""
    return top_k(customers, k, "-transaction_count", "customer_id")


def filter_top_customers_by_type(
    top_customers: DataFrame, account_type: str
) -> DataFrame:
    """Filter the overall top customers by account type. The result may have few or no rows."""
    return filter_by_values(top_customers, account_type=account_type)


def build_activity_histogram(customers: DataFrame, bins: int = 50) -> DataFrame:
    """Build an equal-width histogram of customers by trade count."""
    frequencies = materialize(customers.groupBy("transaction_count").count())
    return histograms(
        frequencies, ["transaction_count"], bins, weight="count"
    ).selectExpr("bin_number", "bin_start", "bin_end", "value_count AS customer_count")
