"""Predefined analyst queries over the cleaned fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.numeric import percentage
from tradeloom.operators.ranking import percent_of_total, top_k
from tradeloom.operators.reshape import combine_single_rows
from tradeloom.plans.summaries import (
    coalesce_to_zero,
    summarize,
    summarize_non_null_keys,
)
from tradeloom.sources.storage import materialize


def sector_volume_last_month(fact: DataFrame, sector: str) -> DataFrame:
    """Return a sector's volume for the month before the latest month with trades in any sector."""
    with_month = fact.withColumn("month", F.trunc("trade_date", "month"))
    monthly_volume = (
        summarize_non_null_keys(with_month, "month", "stock_sector")
        .groupBy("month")
        .agg(
            F.sum(F.when(F.col("stock_sector") == sector, F.col("volume"))).alias(
                "volume"
            )
        )
    )
    last_month = F.add_months(F.max("month"), -1)
    return top_k(monthly_volume, 2, "-month").agg(
        last_month.alias("month_start"),
        F.when(F.min("month") == last_month, F.min_by("volume", "month")).alias(
            "total_volume"
        ),
    )


def top_customers(fact: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k customers by trade amount, including those not in `dim_customer`."""
    totals = summarize_non_null_keys(fact, "customer_id")
    totals = totals.selectExpr("customer_id", "amount AS total_trade_amount")
    return top_k(totals, k, "-total_trade_amount", "customer_id")


def avg_trade_size(fact: DataFrame, account_type: str) -> DataFrame:
    """Return the average capped trade size for an account type."""
    trades = fact.filter(F.col("customer_account_type") == account_type)
    return trades.agg(F.avg("average_trade_size").alias("avg_trade_size"))


def most_liquid_sector(fact: DataFrame, tier: str = "High") -> DataFrame:
    """Return the sector with the largest trade amount within a liquidity tier."""
    totals = summarize(
        fact.filter(F.col("stock_liquidity_tier") == tier), "stock_sector"
    )
    totals = totals.selectExpr("stock_sector", "amount AS total_trade_amount")
    return top_k(totals, 1, "-total_trade_amount", "stock_sector")


def amount_by_side(fact: DataFrame) -> DataFrame:
    """Return each transaction type's amount and its percentage of trades with a non-null type."""
    totals = materialize(summarize(fact, "transaction_type"))
    non_null_count = F.when(
        F.col("transaction_type").isNotNull(), F.col("transaction_count")
    )
    return totals.select(
        "transaction_type",
        F.col("amount").alias("total_trade_amount"),
        "transaction_count",
        percent_of_total(totals, non_null_count).alias("trade_percent"),
    )


def tickers_in_tier(fact: DataFrame, tier: str) -> DataFrame:
    """Return the distinct traded tickers in a liquidity tier."""
    return (
        fact.filter(F.col("stock_liquidity_tier") == tier)
        .select("stock_ticker")
        .distinct()
    )


def trades_by_account_type(fact: DataFrame) -> DataFrame:
    """Count trades per account type, including trades whose account type is unknown."""
    totals = summarize(fact, "customer_account_type")
    return totals.select("customer_account_type", "transaction_count")


def unique_customers(fact: DataFrame) -> DataFrame:
    """Return the exact count of distinct customers."""
    return fact.agg(F.count_distinct("customer_id").alias("unique_customers"))


def get_weekend_holiday_stats(fact: DataFrame) -> DataFrame:
    """Return the number of trades on weekends and the percentage of trades on holidays."""
    trade_count = F.col("transaction_count")
    weekend_count, holiday_count = (
        F.sum(F.when(F.col(flag), trade_count).otherwise(0))
        for flag in ("is_weekend", "is_holiday")
    )
    return summarize(fact, "is_weekend", "is_holiday").agg(
        F.coalesce(weekend_count, F.lit(0)).alias("weekend_trade_count"),
        F.bround(percentage(holiday_count, F.sum(trade_count)), 2).alias(
            "holiday_percent"
        ),
    )


def get_highest_volume_ticker(fact: DataFrame) -> DataFrame:
    """Return the ticker with the highest trading volume."""
    return _get_top_key(fact, "stock_ticker", "volume").toDF("top_ticker")


def get_busiest_weekday(fact: DataFrame, measure: str = "amount") -> DataFrame:
    """Return the day of the week with the highest 'amount', 'volume' or 'transaction_count'."""
    return _get_top_key(fact, "day_name", measure).toDF("busiest_day")


def _get_top_key(fact: DataFrame, key: str, measure: str) -> DataFrame:
    totals = summarize_non_null_keys(fact, key).withColumn(
        measure, coalesce_to_zero(measure)
    )
    return top_k(totals, 1, f"-{measure}", key).select(key)


def headline_answers(trades: DataFrame, fact: DataFrame) -> DataFrame:
    """Return five key metrics in one row, scanning the fact table and customer IDs once each."""
    summary = materialize(
        summarize(fact, "stock_ticker", "day_name", "is_weekend", "is_holiday")
    )
    return combine_single_rows(
        unique_customers(trades),
        get_weekend_holiday_stats(summary),
        get_highest_volume_ticker(summary),
        get_busiest_weekday(summary),
    )


def estimate_distinct_customers(trades: DataFrame, precision: int = 16) -> DataFrame:
    """Estimate the distinct customer count per month and overall ('all') in a single pass.

    Each task shuffles one HyperLogLog sketch of 2 ** `precision` registers per month instead of
    its customer IDs. The standard error is 0.4% at the default precision.
    """
    month = F.trunc("trade_date", "month").alias("month")
    # Merge sketches in two stages so that no single task receives one from every other task.
    bucket = (F.col("source") / 1024).cast("int").alias("lane")
    partial_sketches = (
        trades.withColumn("source", F.spark_partition_id())
        .groupBy(month, bucket)
        .agg(
            F.count("*").alias("trades"),
            F.hll_sketch_agg("customer_id", precision).alias("ids"),
        )
    )
    zero_row = trades.sparkSession.range(1, numPartitions=1).select(
        F.col("id").alias("trades")
    )
    periods = F.array_compact(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    merged = (
        partial_sketches.unionByName(zero_row, allowMissingColumns=True)
        .withColumn("period_name", F.explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("trades").alias("transaction_count"),
            F.hll_union_agg("ids").alias("ids"),
        )
    )
    # A merged sketch is estimated from its registers only, so input order doesn't affect it.
    estimate = F.hll_sketch_estimate(F.hll_union("ids", "ids"))
    return merged.select(
        "period_name", "transaction_count", estimate.alias("unique_customers")
    )
