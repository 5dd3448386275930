"""Parameterized jobs that answer recurring business questions.

With a warehouse, a job reads `cleaned_trades` and never opens the raw inputs. Without one, it
derives the required columns from the raw inputs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.jobs.cleaning import CLEANED_TRADES, TRADE_MONTH
from tradeloom.plans import questions
from tradeloom.plans.facts import cleaned_fact, build_customer_fact
from tradeloom.plans.summaries import account_summary
from tradeloom.schemas import CLEANED_FACT
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.warehouse import Warehouse


def sector_volume_last_month(
    spark: SparkSession,
    input_dir: str,
    sector: str = "Technology",
    warehouse: str | None = None,
) -> DataFrame:
    """Sum a sector's volume for the previous month, relative to the latest date in the data."""
    if warehouse:
        fact_df = _read_latest_months(Warehouse(spark, warehouse))
    else:
        fact_df = cleaned_fact(
            InputTables(spark, input_dir), ["trade_date", "stock_sector", "quantity"]
        )
    return questions.sector_volume_last_month(fact_df, sector)


def top_customers(
    spark: SparkSession, input_dir: str, count: int = 10, warehouse: str | None = None
) -> DataFrame:
    """Return the top customers by trade amount, including any missing from `dim_customer`."""
    fact_df = _load_fact(
        InputTables(spark, input_dir), warehouse, ["customer_id", "total_trade_amount"]
    )
    return questions.top_customers(fact_df, count)


def retail_avg_trade_size(
    spark: SparkSession,
    input_dir: str,
    account_type: str = "Retail",
    warehouse: str | None = None,
) -> DataFrame:
    """Compute the average capped trade size for an account type (retail by default)."""
    columns = ["customer_account_type", "average_trade_size"]
    fact_df = _load_fact(InputTables(spark, input_dir), warehouse, columns)
    return questions.avg_trade_size(fact_df, account_type)


def most_liquid_sector(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the sector with the highest total trade amount among high-liquidity stocks."""
    columns = ["stock_liquidity_tier", "stock_sector", "total_trade_amount"]
    return questions.most_liquid_sector(
        _load_fact(InputTables(spark, input_dir), warehouse, columns)
    )


def customer_trades(
    spark: SparkSession,
    input_dir: str,
    customer_id: int = 4747,
    warehouse: str | None = None,
) -> DataFrame:
    """Return all cleaned trades for one customer."""
    inputs = InputTables(spark, input_dir)
    if not warehouse:
        return build_customer_fact(inputs, customer_id)
    return _load_fact(inputs, warehouse, CLEANED_FACT.names).filter(
        F.col("customer_id") == customer_id
    )


def amount_by_side(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare buys and sells by total amount and percentage of trades."""
    fact_df = _load_fact(
        InputTables(spark, input_dir),
        warehouse,
        ["transaction_type", "total_trade_amount"],
    )
    return questions.amount_by_side(fact_df)


def busiest_weekday(
    spark: SparkSession,
    input_dir: str,
    by: str = "transaction_count",
    warehouse: str | None = None,
) -> DataFrame:
    """Return the busiest day of the week by 'transaction_count', 'volume' or 'amount'."""
    measure = "total_trade_amount" if by == "amount" else "quantity"
    fact_df = _load_fact(
        InputTables(spark, input_dir), warehouse, ["day_name", measure]
    )
    return questions.get_busiest_weekday(fact_df, by)


def tickers_in_tier(
    spark: SparkSession,
    input_dir: str,
    tier: str = "High",
    warehouse: str | None = None,
) -> DataFrame:
    """List the traded tickers in a liquidity tier."""
    fact_df = _load_fact(
        InputTables(spark, input_dir),
        warehouse,
        ["stock_ticker", "stock_liquidity_tier"],
    )
    return questions.tickers_in_tier(fact_df, tier)


def trades_by_account_type(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count trades for each account type."""
    inputs = InputTables(spark, input_dir)
    if warehouse:
        return questions.trades_by_account_type(
            _load_fact(inputs, warehouse, ["customer_account_type"])
        )
    return questions.trades_by_account_type(account_summary(inputs, inputs.trades))


def headline_answers(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return customer and weekend trade counts, holiday percentage, top ticker and busiest day."""
    inputs = InputTables(spark, input_dir)
    group_keys = ["stock_ticker", "day_name", "is_weekend", "is_holiday"]
    fact_df = _load_fact(
        inputs, warehouse, [*group_keys, "quantity", "total_trade_amount"]
    )
    return questions.headline_answers(
        _load_fact(inputs, warehouse, ["customer_id"]), fact_df
    )


def approx_unique_customers(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the number of distinct customers who traded, per month and overall."""
    trades_df = _load_fact(
        InputTables(spark, input_dir), warehouse, ["trade_date", "customer_id"]
    )
    return questions.estimate_distinct_customers(trades_df)


def _load_fact(
    inputs: InputTables, warehouse: str | None, columns: Sequence[str]
) -> DataFrame:
    if warehouse:
        return (
            Warehouse(inputs.spark, warehouse)
            .read(CLEANED_TRADES, columns)
            .select(*columns)
        )
    return cleaned_fact(inputs, columns)


def _read_latest_months(warehouse: Warehouse) -> DataFrame:
    """Read only the partitions for the latest month with a non-null sector and the prior month."""
    fact_df = warehouse.read(CLEANED_TRADES)
    month_col = F.col(TRADE_MONTH)
    for partition_value in reversed(warehouse.partitions(CLEANED_TRADES)):
        latest_month = F.lit(partition_value).cast("date")
        if not fact_df.filter(
            (month_col == latest_month) & F.isnotnull("stock_sector")
        ).isEmpty():
            return fact_df.filter(
                month_col.between(F.add_months(latest_month, -1), latest_month)
            )
    return fact_df
