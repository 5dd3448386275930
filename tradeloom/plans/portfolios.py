"""Customer portfolio positions, profit and loss, and one-day risk metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.numeric import percentage
from tradeloom.operators.joins import Lookup, join_lookups
from tradeloom.operators.losses import RISK_METRICS_SCHEMA, with_risk_metrics
from tradeloom.plans.prices import (
    compute_daily_returns,
    get_last_prices,
    mask_invalid_quotes,
    get_daily_asof_prices,
)
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.storage import materialize

# Minimum value at risk (VaR) for each risk level, as a fraction of gross exposure.
RISK_LEVELS = {"high": 0.03, "medium": 0.015, "low": 0.0}


def _get_valid_orders(trades: DataFrame) -> DataFrame:
    """Filter to buys and sells with all required fields, adding the signed quantity as `shares`."""
    side = F.col("transaction_type")
    quantity = F.col("quantity")
    return (
        trades.dropna(subset=["customer_id", "stock_ticker", "quantity"])
        .filter(side.isin("BUY", "SELL"))
        .withColumn("shares", F.when(side == "BUY", quantity).otherwise(-quantity))
    )


def compute_net_positions(trades: DataFrame) -> DataFrame:
    """Compute the net quantity per customer and ticker, including zero and short positions."""
    grouped_orders = _get_valid_orders(trades).groupBy("customer_id", "stock_ticker")
    return grouped_orders.agg(F.sum("shares").alias("net_quantity"))


def positions(trades: DataFrame, wide_prices: DataFrame) -> DataFrame:
    """Value each net position at its ticker's last known price."""
    priced = join_lookups(
        compute_net_positions(trades),
        Lookup(get_last_prices(wide_prices), ["stock_ticker"]),
    )
    return priced.selectExpr(
        "customer_id",
        "stock_ticker",
        "net_quantity",
        "last_price",
        "net_quantity * last_price AS market_value",
    )


def compute_portfolio_performance(
    trades: DataFrame, wide_prices: DataFrame
) -> DataFrame:
    """Compute each customer's holdings, cash spent and received, and profit.

    Orders are priced at the latest valid quote as of the trade date, and holdings at the last
    valid quote. All orders count towards holdings. Orders with no date, or dated before the
    ticker's first quote, have no known cost and are excluded from cash flows and profit. The
    return is expressed as a percentage of turnover.
    """
    quotes = materialize(get_daily_asof_prices(mask_invalid_quotes(wide_prices)))
    latest_quotes = quotes.groupBy("stock_ticker").agg(
        F.max("price_date").alias("last_date"),
        F.max_by("stock_price", "price_date").alias("last_price"),
    )
    daily_quotes = quotes.withColumnRenamed("price_date", "trade_date")
    orders = join_lookups(
        _get_valid_orders(trades),
        Lookup(daily_quotes, ["trade_date", "stock_ticker"]),
        Lookup(latest_quotes, ["stock_ticker"]),
    )
    is_after_last_quote = F.col("trade_date") > F.col("last_date")
    cost = F.col("shares") * F.when(is_after_last_quote, F.col("last_price")).otherwise(
        F.col("stock_price")
    )
    market_value = F.col("shares") * F.col("last_price")
    zero = F.lit(0.0)
    totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.count_if(cost.isNull()).alias("unpriced_orders"),
        F.sum("shares").alias("shares_held"),
        F.sum(F.greatest(cost, zero)).alias("spent"),
        F.sum(F.greatest(-cost, zero)).alias("received"),
        F.sum(F.coalesce(market_value, zero)).alias("market_value"),
        F.sum(F.coalesce(market_value - cost, zero)).alias("profit"),
    )
    turnover = F.col("spent") + F.col("received")
    return totals.withColumn("return_percent", percentage(F.col("profit"), turnover))


def compute_portfolio_risk(inputs: InputTables, confidence: float = 0.95) -> DataFrame:
    """Compute risk metrics by historical simulation for every customer with an open position.

    Current holdings are revalued using the returns of every past day on which all of them have a
    return, which preserves correlations between stocks without a covariance matrix. The result
    includes one-day volatility, value at risk at `confidence`, expected shortfall, and the number
    of `history_days` used. Unpriced positions are counted but excluded from the metrics.
    """
    history = materialize(_get_ticker_history(inputs.prices))
    open_positions = join_lookups(
        compute_net_positions(inputs.trades).filter(F.col("net_quantity") != 0),
        Lookup(history.drop("returns"), ["stock_ticker"]),
        Lookup(inputs.stocks.select("stock_ticker", "sector"), ["stock_ticker"]),
    )
    portfolios = _aggregate_holdings(
        open_positions.withColumn("value", F.col("net_quantity") * F.col("last_price"))
    )
    accounts = inputs.customers.select("customer_id", "account_type")
    portfolios = portfolios.join(accounts, "customer_id", "left")
    returns = history.selectExpr("stock_ticker AS asset", "returns")

    gross_exposure = F.col("gross_exposure")
    var_ratio = F.try_divide("value_at_risk", gross_exposure)
    risk_level = F.coalesce(
        *(
            F.when(var_ratio >= threshold, name)
            for name, threshold in RISK_LEVELS.items()
        )
    )
    return with_risk_metrics(portfolios, "customer_id", returns, confidence).select(
        "customer_id",
        "account_type",
        "position_count",
        "unpriced_positions",
        "net_exposure",
        "gross_exposure",
        F.try_divide("largest_position", gross_exposure).alias(
            "largest_position_share"
        ),
        F.col("top.sector").alias("top_sector"),
        F.try_divide("top.gross", gross_exposure).alias("top_sector_share"),
        *RISK_METRICS_SCHEMA.names,
        F.try_divide("separate_volatility", "daily_volatility").alias(
            "diversification_ratio"
        ),
        risk_level.alias("risk_level"),
    )


def _get_ticker_history(wide_prices: DataFrame) -> DataFrame:
    """Return each quoted ticker's last price, volatility and `returns` for all price dates."""
    dated_returns = F.collect_list(F.struct("price_date", "daily_return"))
    return (
        compute_daily_returns(wide_prices)
        .groupBy("stock_ticker")
        .agg(
            F.max_by("stock_price", "price_date").alias("last_price"),
            F.stddev_samp("daily_return").alias("volatility"),
            F.sort_array(dated_returns)["daily_return"].alias("returns"),
        )
        .filter(F.col("last_price").isNotNull())
    )


def _aggregate_holdings(open_positions: DataFrame) -> DataFrame:
    """Aggregate positions into one row per customer, with at most one holding per quoted ticker."""
    exposure = F.abs("value")
    asset = F.col("stock_ticker").alias("asset")
    holding = F.when(F.col("value").isNotNull(), F.struct(asset, "value"))
    sector_totals = (
        open_positions.repartition("customer_id")
        .groupBy("customer_id", "sector")
        .agg(
            F.count("*").alias("positions"),
            F.count_if(F.col("value").isNull()).alias("unpriced"),
            F.sum("value").alias("net"),
            F.sum(exposure).alias("gross"),
            F.max(exposure).alias("largest"),
            F.sum(exposure * F.col("volatility")).alias("separate_volatility"),
            F.collect_list(holding).alias("holdings"),
        )
    )
    return sector_totals.groupBy("customer_id").agg(
        F.sum("positions").alias("position_count"),
        F.sum("unpriced").alias("unpriced_positions"),
        F.sum("net").alias("net_exposure"),
        F.sum("gross").alias("gross_exposure"),
        F.max("largest").alias("largest_position"),
        F.max(F.when(F.col("sector").isNotNull(), F.struct("gross", "sector"))).alias(
            "top"
        ),
        F.sum("separate_volatility").alias("separate_volatility"),
        F.flatten(F.collect_list("holdings")).alias("holdings"),
    )
