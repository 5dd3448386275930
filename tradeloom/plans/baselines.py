"""Baseline statistics per ticker and account type, used to evaluate new trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.numeric import sample_stddev
from tradeloom.operators.clipping import sigma_clip
from tradeloom.plans.prices import get_trade_prices


def ticker_price_stats(trades: DataFrame, wide_prices: DataFrame) -> DataFrame:
    """Compute the mean, exact median and stddev of the log price across each ticker's trades.

    A ticker's trades on one day share a price, so they are pre-aggregated into daily counts. The
    statistics then use one weighted row per day, regardless of how heavily the ticker is traded.
    """
    keys = ["stock_ticker", "trade_date"]
    daily_counts = (
        trades.filter(F.col("stock_ticker").isNotNull()).groupBy(*keys).count()
    )
    daily_counts = daily_counts.join(get_trade_prices(wide_prices), keys, "left")

    price = F.col("stock_price")
    weight = F.when(price.isNotNull(), F.col("count")).otherwise(0)
    ticker_window = Window.partitionBy("stock_ticker")
    mean = F.try_divide(
        F.sum(price * weight).over(ticker_window), F.sum(weight).over(ticker_window)
    )
    variance = F.try_divide(
        F.sum(weight * F.pow(price - F.col("mean"), 2)), F.sum(weight) - 1
    )
    stddev = F.when(F.min(price) == F.max(price), 0.0).otherwise(F.sqrt(variance))
    return (
        daily_counts.withColumn("mean", mean)
        .groupBy("stock_ticker")
        .agg(
            F.max("mean").alias("price_mean"),
            F.percentile(price, 0.5, weight).alias("price_median"),
            F.when(F.sum(weight) > 1, stddev).alias("price_std"),
        )
    )


def account_baselines(fact: DataFrame) -> DataFrame:
    """Compute the mean and stddev of capped trade size and of quantity per account type."""
    size = F.col("average_trade_size")
    quantity = F.col("quantity")
    return (
        fact.filter(F.col("customer_account_type").isNotNull())
        .groupBy("customer_account_type")
        .agg(
            F.avg(size).alias("avg_trade_size_mean"),
            sample_stddev(size).alias("avg_trade_size_std"),
            F.avg(quantity).alias("quantity_mean"),
            sample_stddev(quantity).alias("quantity_std"),
        )
    )


def clipped_quantity_baselines(trades: DataFrame) -> DataFrame:
    """Compute the mean and stddev of quantity per ticker after sigma-clipping block trades."""
    clipped = sigma_clip(trades, "stock_ticker", "quantity")
    return clipped.withColumnsRenamed(
        {"mean": "quantity_mean", "deviation": "quantity_std"}
    )
