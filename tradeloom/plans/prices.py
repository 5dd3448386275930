"""Daily prices in long format: `price_date`, `stock_ticker` and `stock_price`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.columns import nan_to_null
from tradeloom.operators.fill import fill_from_lookup, forward_fill
from tradeloom.operators.filters import drop_missing
from tradeloom.operators.outliers import iqr_outliers_by_group, log_transform
from tradeloom.operators.quality import count_with_sample_dates
from tradeloom.operators.reshape import unpivot_columns
from tradeloom.operators.sizing import unshuffled_if_tiny

TRADE_VALUE_COLUMN = "cumulative_portfolio_value"

# A quote more than this factor above or below its rolling median is treated as a bad tick.
BAD_TICK_RATIO = 10


def get_tickers(wide_df: DataFrame) -> list[str]:
    """Return the tickers in the wide price table, i.e. its price column names in upper case."""
    return [name.upper() for name in wide_df.columns if name != "price_date"]


def unpivot_prices(wide_df: DataFrame) -> DataFrame:
    """Unpivot ticker columns into one row per date and ticker, keeping missing prices as null."""
    renamed = wide_df.toDF(
        *(name if name == "price_date" else name.upper() for name in wide_df.columns)
    )
    long_df = unpivot_columns(
        renamed,
        get_tickers(wide_df),
        "stock_ticker",
        "stock_price",
        keep=["price_date"],
    )
    return unshuffled_if_tiny(long_df).withColumn(
        "stock_price", nan_to_null(F.col("stock_price"))
    )


def forward_fill_prices(prices: DataFrame) -> DataFrame:
    """Forward-fill missing prices per ticker, with no limit on the lookback."""
    return forward_fill(prices, "stock_price", ["stock_ticker"], "price_date")


def get_filled_prices(wide_df: DataFrame) -> DataFrame:
    """Return the forward-filled, long-format prices used to price the cleaned fact table."""
    return forward_fill_prices(unpivot_prices(wide_df))


def get_trade_prices(
    wide_df: DataFrame, filled_df: DataFrame | None = None
) -> DataFrame:
    """Return `raw_price` and its logarithm, `stock_price`, per `trade_date` and ticker.

    Pass `filled_df` to reuse forward-filled prices that are already materialized.
    """
    quotes = unpivot_prices(wide_df) if filled_df is None else filled_df
    return (forward_fill_prices(quotes) if filled_df is None else filled_df).select(
        F.col("price_date").alias("trade_date"),
        "stock_ticker",
        F.col("stock_price").alias("raw_price"),
        log_transform(quotes, "stock_price").alias("stock_price"),
    )


def estimate_prices(
    trades: DataFrame, value_col: str = TRADE_VALUE_COLUMN
) -> DataFrame:
    """Estimate the price per date and ticker as total trade value divided by total quantity.

    The default value column is a running total, so the result may not resemble a market price.
    """
    has_shares = F.col("quantity") != 0
    total_value = F.coalesce(F.sum(F.when(has_shares, F.col(value_col))), F.lit(0.0))
    return (
        trades.dropna(subset=["trade_date", "stock_ticker"])
        .groupBy("trade_date", "stock_ticker")
        .agg(F.try_divide(total_value, F.sum("quantity")).alias("estimated_price"))
    )


def impute_prices(
    wide_df: DataFrame, trades: DataFrame, value_col: str = TRADE_VALUE_COLUMN
) -> DataFrame:
    """Impute missing prices from same-day trades, then forward-fill and drop remaining nulls.

    `price_source` records whether a price was 'observed', 'estimated' or 'carried'.
    """
    has_price = F.col("stock_price").isNotNull()

    def tag_source(prices: DataFrame, source: str) -> DataFrame:
        earliest_source = F.coalesce("price_source", F.when(has_price, source))
        return prices.withColumn("price_source", earliest_source)

    join_keys = ["price_date", "stock_ticker"]
    estimates = estimate_prices(trades, value_col).withColumnRenamed(
        "trade_date", "price_date"
    )
    prices = unpivot_prices(wide_df).withColumn(
        "price_source", F.when(has_price, "observed")
    )
    prices = fill_from_lookup(
        prices, "stock_price", estimates, "estimated_price", join_keys
    )
    prices = tag_source(prices, "estimated")
    return drop_missing(
        tag_source(forward_fill_prices(prices), "carried"), ["stock_price"]
    )


def get_last_prices(wide_df: DataFrame) -> DataFrame:
    """Return the latest non-null price as `last_price` for each ticker that has one."""
    return (
        unpivot_prices(wide_df)
        .dropna(subset=["stock_price"])
        .groupBy("stock_ticker")
        .agg(F.max_by("stock_price", "price_date").alias("last_price"))
    )


def mask_invalid_quotes(wide_df: DataFrame) -> DataFrame:
    """Return long-format prices with bad ticks and non-positive prices set to null."""
    price = F.col("stock_price")
    quotes = unpivot_prices(wide_df).withColumn("stock_price", F.when(price > 0, price))
    window = Window.partitionBy("stock_ticker", price.isNull()).orderBy("price_date")
    ratio = price / F.percentile(price, 0.5).over(window.rowsBetween(-3, 3))
    is_valid = ratio.between(1 / BAD_TICK_RATIO, BAD_TICK_RATIO)
    return quotes.withColumn("stock_price", F.when(is_valid, price))


def get_daily_asof_prices(quotes: DataFrame) -> DataFrame:
    """Return the as-of price for every calendar day from a ticker's first quote to its last."""
    date = F.col("price_date")
    window = Window.partitionBy("stock_ticker").orderBy("price_date")
    valid_to = F.coalesce(F.date_sub(F.lead(date).over(window), 1), date)
    intervals = drop_missing(quotes, ["stock_price"]).withColumn("until", valid_to)
    return intervals.withColumn(
        "price_date", F.explode(F.sequence(date, "until"))
    ).drop("until")


def compute_daily_returns(wide_df: DataFrame) -> DataFrame:
    """Mask invalid quotes, forward-fill the prices and add `daily_return`.

    A missing price between two quotes has a zero return, since the next quote captures the change.
    The return is unknown (null) up to and including a ticker's first quote, and after its last.
    """
    price = F.col("stock_price")
    date = F.col("price_date")
    ticker_window = Window.partitionBy("stock_ticker")
    last_quote_date = F.max(F.when(price.isNotNull(), date)).over(ticker_window)
    prices = forward_fill_prices(
        mask_invalid_quotes(wide_df).withColumn("last_quoted", last_quote_date)
    )
    daily_return = price / F.lag(price).over(ticker_window.orderBy(date)) - 1
    return prices.withColumn(
        "daily_return", F.when(date <= F.col("last_quoted"), daily_return)
    )


def audit_missing_prices(wide_df: DataFrame) -> DataFrame:
    """Report the null count and earliest affected dates for each ticker with missing prices."""
    missing_prices = unpivot_prices(wide_df).filter(F.col("stock_price").isNull())
    return count_with_sample_dates(missing_prices, "stock_ticker", "price_date").select(
        F.format_string("stock_price (%s)", "stock_ticker").alias("column_name"),
        "stock_ticker",
        F.col("row_count").alias("null_count"),
        F.lit("last known price carried forward").alias("imputation_method"),
        "sample_dates",
    )


def detect_price_outliers(prices: DataFrame) -> DataFrame:
    """Report each ticker's IQR bounds and outliers on the 'raw' and 'log' scales."""
    price = F.col("stock_price")
    scaled = prices.select(
        "stock_ticker", price.alias("raw"), F.log(price).alias("log")
    )
    long_df = unpivot_columns(
        scaled, ["raw", "log"], "price_scale", "price", keep=["stock_ticker"]
    )
    return iqr_outliers_by_group(
        long_df, ["stock_ticker", "price_scale"], "price"
    ).drop("row_count")
