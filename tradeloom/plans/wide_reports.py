"""Reports built from the wide fact table or a summary of it. Prices are in currency units.

As in the dashboard reports, trades with a null grouping key are excluded and null sums become 0.
"""

from pyspark.sql import DataFrame

from tradeloom.plans.summaries import (
    mean_price,
    coalesce_to_zero,
    summarize_non_null_keys,
)


def sector_time(wide: DataFrame) -> DataFrame:
    """Return daily mean price and volume per sector."""
    return summarize_non_null_keys(wide, "trade_date", "sector").select(
        "trade_date",
        "sector",
        mean_price().alias("avg_stock_price"),
        coalesce_to_zero("volume").alias("total_volume"),
    )


def liquidity_time(wide: DataFrame) -> DataFrame:
    """Return daily volume per liquidity tier."""
    return summarize_non_null_keys(wide, "trade_date", "liquidity_tier").select(
        "trade_date", "liquidity_tier", coalesce_to_zero("volume").alias("total_volume")
    )


def customer_peaks(wide: DataFrame) -> DataFrame:
    """Return the maximum portfolio value for each customer with a non-null account type."""
    return summarize_non_null_keys(wide, "customer_id", "account_type").selectExpr(
        "customer_id",
        "account_type",
        "transaction_count",
        "portfolio_max AS portfolio_value",
    )


def customer_distribution(wide: DataFrame) -> DataFrame:
    """Count trades per customer."""
    return summarize_non_null_keys(wide, "customer_id").select(
        "customer_id", "transaction_count"
    )


def transaction_summary(wide: DataFrame) -> DataFrame:
    """Return trade count and volume per transaction type."""
    return summarize_non_null_keys(wide, "transaction_type").select(
        "transaction_type",
        "transaction_count",
        coalesce_to_zero("volume").alias("total_volume"),
    )


def sector_comparison(wide: DataFrame) -> DataFrame:
    """Return trade count, volume, mean price and the sum of portfolio values per sector."""
    return summarize_non_null_keys(wide, "sector").select(
        "sector",
        "transaction_count",
        coalesce_to_zero("volume").alias("total_volume"),
        mean_price().alias("avg_stock_price"),
        coalesce_to_zero("portfolio_sum").alias("total_portfolio_value"),
    )
