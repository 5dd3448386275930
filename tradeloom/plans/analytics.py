"""Standard trade analytics over the cleaned fact table or a summary of it.

All trades are included: null keys form their own group, and a sum with no values is null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.ranking import sort_rows, top_k
from tradeloom.operators.reshape import unpivot_columns
from tradeloom.plans.summaries import mean_price, summarize
from tradeloom.schemas import WORKING_DAYS


def volume_by_ticker(fact: DataFrame) -> DataFrame:
    """Return the total share volume per ticker, counting both buys and sells."""
    return summarize(fact, "stock_ticker").selectExpr(
        "stock_ticker", "volume AS total_volume"
    )


def avg_price_by_sector(fact: DataFrame) -> DataFrame:
    """Return the average log price and raw price across each sector's trades."""
    return summarize(fact, "stock_sector").select(
        "stock_sector",
        mean_price().alias("avg_stock_price"),
        F.try_divide("price_exp_sum", "price_count").alias("avg_raw_price"),
    )


def weekend_trades_by_side(fact: DataFrame) -> DataFrame:
    """Count trades by transaction type on days the calendar flags as weekends."""
    totals = summarize(fact.filter("is_weekend"), "transaction_type")
    return totals.select("transaction_type", "transaction_count")


def active_customers(fact: DataFrame, more_than: int = 10) -> DataFrame:
    """Return customers whose trade count exceeds `more_than`."""
    totals = summarize(fact, "customer_id").select("customer_id", "transaction_count")
    return totals.filter(F.col("transaction_count") > more_than)


def amount_by_weekday(fact: DataFrame) -> DataFrame:
    """Sum trade amounts by working day. All other trades are grouped under a null `day_name`."""
    working_day = F.when(F.col("day_name").isin(*WORKING_DAYS), F.col("day_name"))
    totals = summarize(fact, working_day.alias("day_name"))
    return totals.selectExpr("day_name", "amount AS total_trade_amount")


def amount_by_weekday_dense(
    fact: DataFrame, days: Sequence[str] = WORKING_DAYS
) -> DataFrame:
    """Sum trade amounts for each of `days`, sorted descending, with missing totals set to 0."""
    amount_exprs = [
        F.coalesce(
            F.sum(F.when(F.col("day_name") == day, F.col("amount"))), F.lit(0.0)
        ).alias(day)
        for day in days
    ]
    totals = summarize(fact, "day_name").agg(*amount_exprs)
    by_day = unpivot_columns(totals, days, "day_name", "total_trade_amount")
    return sort_rows(by_day, "-total_trade_amount", "day_name")


def top_tickers(fact: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k tickers by share volume, breaking ties by ascending ticker."""
    totals = volume_by_ticker(fact).withColumnRenamed("total_volume", "total_quantity")
    return top_k(totals, k, "-total_quantity", "stock_ticker")


def avg_amount_by_account_type(fact: DataFrame) -> DataFrame:
    """Return the average trade amount per account type."""
    return summarize(fact, "customer_account_type").select(
        F.col("customer_account_type").alias("account_type"),
        F.try_divide("amount", "amount_count").alias("avg_trade_amount"),
    )


def holiday_trade_counts(fact: DataFrame) -> DataFrame:
    """Count holiday and non-holiday trades. A null holiday flag counts as non-holiday."""
    period = F.when(F.col("is_holiday"), "Holiday").otherwise("Non-Holiday")
    return summarize(fact, period.alias("period_type")).select(
        "period_type", "transaction_count"
    )


def weekend_volume_by_sector(fact: DataFrame) -> DataFrame:
    """Return the total weekend share volume per sector."""
    totals = summarize(fact.filter("is_weekend"), "stock_sector")
    return totals.selectExpr("stock_sector", "volume AS total_volume")


def amount_by_tier_and_side(fact: DataFrame) -> DataFrame:
    """Sum trade amounts by liquidity tier and transaction type."""
    keys = ("stock_liquidity_tier", "transaction_type")
    return summarize(fact, *keys).selectExpr(*keys, "amount AS total_amount")
