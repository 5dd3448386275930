"""Jobs that profile and validate the raw inputs before downstream processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import profile
from tradeloom.operators.joins import join_lookups
from tradeloom.operators.reshape import literal_table, union_by_name
from tradeloom.operators.sampling import sample_rows
from tradeloom.plans import validation
from tradeloom.plans.facts import build_dimension_lookups
from tradeloom.plans.prices import get_filled_prices, get_tickers
from tradeloom.schemas import RAW_TABLES, STRING, TRADE_MEASURES, build_schema
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.warehouse import Warehouse


def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the data type and null count of every column in the five raw input tables."""
    inputs = InputTables(spark, input_dir)
    inputs.require(*RAW_TABLES)
    profiles = {
        name: profile.null_profile(inputs.delivered(name)) for name in RAW_TABLES
    }
    return union_by_name(
        *(
            df.select(F.lit(name).alias("table_name"), "*")
            for name, df in profiles.items()
        )
    )


def describe_numeric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and quartiles of each numeric trade column."""
    return profile.describe_numeric(InputTables(spark, input_dir).trades)


def value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count trades by ticker, type, sector and industry to inspect categories before encoding."""
    inputs = InputTables(spark, input_dir)
    columns = ["stock_ticker", "transaction_type", "stock_sector", "stock_industry"]
    trade_counts_df = inputs.trades.groupBy("stock_ticker", "transaction_type").count()
    enriched_df = join_lookups(
        trade_counts_df, *build_dimension_lookups(inputs, columns)
    )
    value_counts_df = profile.value_counts(enriched_df, columns, weight="count")
    return value_counts_df.withColumnRenamed("row_count", "trade_count")


def skew_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the skewness of the trade measures, the customer baseline and each ticker's price."""
    inputs = InputTables(spark, input_dir)
    all_tickers_df = literal_table(
        spark, [*zip(get_tickers(inputs.prices))], build_schema(stock_ticker=STRING)
    )
    prices_df = union_by_name(get_filled_prices(inputs.prices), all_tickers_df)
    return union_by_name(
        profile.skew_profile(inputs.trades, TRADE_MEASURES),
        profile.skew_profile(inputs.table("dim_customer"), ["avg_trade_size_baseline"]),
        profile.skew_by_group(prices_df, "stock_ticker", "stock_price"),
    )


def measure_histograms(
    spark: SparkSession, input_dir: str, bins: int = 50
) -> DataFrame:
    """Build equal-width histograms of each trade measure on raw and log scales."""
    trades_df = InputTables(spark, input_dir).trades
    return profile.histograms(
        trades_df, TRADE_MEASURES, bins, (profile.RAW, profile.LOG)
    )


def quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicate keys, orphaned foreign keys and negative measures, with an overall total."""
    return validation.quality_report(InputTables(spark, input_dir))


def key_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all duplicate keys and orphaned foreign keys so they can be fixed at the source."""
    return validation.find_key_violations(InputTables(spark, input_dir))


def calendar_consistency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the day names and weekend flags in `dim_date` against the calendar dates."""
    return validation.check_calendar_consistency(
        InputTables(spark, input_dir).table("dim_date")
    )


def sample_trades(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    size: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Write a reproducible random sample of exactly `size` trades and export it as CSV."""
    output_warehouse = Warehouse(spark, warehouse)
    sample_df = sample_rows(
        InputTables(spark, input_dir).trades, "transaction_id", size, seed
    )
    stored_df = output_warehouse.replace("trade_sample", sample_df)
    output_warehouse.export_csv("trade_sample", stored_df)
    return stored_df
