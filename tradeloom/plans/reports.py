"""Dashboard report tables, built from the cleaned fact table or a summary of it.

Trades with a null grouping key can't be charted and are excluded, and null sums become 0. Mean
prices are means of log prices. Buys and sells both add to amounts; they are not netted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.columns import is_true
from tradeloom.functions.numeric import percentage
from tradeloom.operators.ranking import top_k
from tradeloom.plans.summaries import (
    mean_price,
    coalesce_to_zero,
    summarize,
    summarize_non_null_keys,
)
from tradeloom.schemas import DAYS_OF_WEEK


def trading_volume_by_ticker(fact: DataFrame) -> DataFrame:
    """Return volume and trade count per ticker."""
    return summarize_non_null_keys(fact, "stock_ticker").select(
        "stock_ticker",
        coalesce_to_zero("volume").alias("total_volume"),
        "transaction_count",
    )


def price_trends_by_sector(fact: DataFrame) -> DataFrame:
    """Return daily mean price and volume per sector."""
    return summarize_non_null_keys(fact, "trade_date", "stock_sector").select(
        "trade_date",
        F.col("stock_sector").alias("sector"),
        mean_price().alias("avg_stock_price"),
        coalesce_to_zero("volume").alias("total_volume"),
    )


def buy_vs_sell(fact: DataFrame) -> DataFrame:
    """Return trade count, volume and mean price per transaction type."""
    return summarize_non_null_keys(fact, "transaction_type").select(
        "transaction_type", *_get_activity_columns()
    )


def activity_by_day(fact: DataFrame) -> DataFrame:
    """Return trade amount, trade count, volume and mean price per day of the week."""
    return summarize(
        fact.filter(F.col("day_name").isin(*DAYS_OF_WEEK)), "day_name"
    ).select(
        "day_name",
        coalesce_to_zero("amount").alias("total_trade_amount"),
        *_get_activity_columns(),
    )


def customer_distribution(fact: DataFrame) -> DataFrame:
    """Return trade count, volume and trade amount per customer."""
    return summarize_non_null_keys(fact, "customer_id").select(
        "customer_id",
        "transaction_count",
        coalesce_to_zero("volume").alias("total_volume"),
        coalesce_to_zero("amount").alias("portfolio_value"),
    )


def top_customers_by_amount(fact: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k customers by trade amount, excluding those with a null account type."""
    totals = summarize_non_null_keys(
        fact, "customer_id", "customer_account_type"
    ).select(
        "customer_id",
        F.col("customer_account_type").alias("account_type"),
        coalesce_to_zero("amount").alias("total_trade_amount"),
        "transaction_count",
        coalesce_to_zero("volume").alias("total_volume"),
    )
    return top_k(totals, k, "-total_trade_amount", "customer_id")


def sector_comparison(fact: DataFrame) -> DataFrame:
    """Return trade count, volume, mean price and trade amount per sector."""
    return summarize_non_null_keys(fact, "stock_sector").select(
        F.col("stock_sector").alias("sector"),
        *_get_activity_columns("avg_stock_price"),
        coalesce_to_zero("amount").alias("total_portfolio_value"),
    )


def holiday_patterns(fact: DataFrame) -> DataFrame:
    """Compare holiday and non-holiday activity, including each group's percentage of trades."""
    totals = summarize(fact, is_true("is_holiday").alias("is_holiday")).select(
        "is_holiday",
        *_get_activity_columns("avg_stock_price"),
        coalesce_to_zero("amount").alias("total_portfolio_value"),
    )
    # There are at most two rows, so collect them into one to avoid a second scan for the total.
    combined = totals.agg(
        F.collect_list(F.struct("*")).alias("periods"),
        F.sum("transaction_count").alias("total"),
    )
    trade_percent = F.bround(percentage(F.col("transaction_count"), F.col("total")), 2)
    return combined.select(F.inline("periods"), "total").select(
        *totals.columns, trade_percent.alias("transaction_percentage")
    )


def _get_activity_columns(price_alias: str = "avg_price") -> list[Column]:
    return [
        F.col("transaction_count"),
        coalesce_to_zero("volume").alias("total_volume"),
        mean_price().alias(price_alias),
    ]
