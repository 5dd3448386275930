"""Jobs that impute missing prices and build the two fact tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.outliers import Caps, fit_caps
from tradeloom.operators.reshape import literal_table
from tradeloom.plans import prices
from tradeloom.plans.facts import CAPPED_COLUMN, cleaned_fact, build_wide_fact
from tradeloom.schemas import CLEANED_FACT, DOUBLE, RAW_TABLES, build_schema
from tradeloom.session import run_concurrently
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CLEANED_TRADES = "cleaned_trades"
TRADE_SIZE_CAPS = "trade_size_caps"

# Derived partition column of `cleaned_trades`: the first day of each trade's month.
TRADE_MONTH = "trade_month"

_CAPS_SCHEMA = build_schema(low_cap=DOUBLE, high_cap=DOUBLE)


def clean_missing_prices(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the prices in long format, forward-filling missing values per ticker."""
    return store_filled_prices(
        InputTables(spark, input_dir), Warehouse(spark, warehouse)
    )


def estimate_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate a price for every traded day and ticker from portfolio values and quantities."""
    return prices.estimate_prices(InputTables(spark, input_dir).trades)


def impute_prices_from_trades(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing prices from same-day trades, else by forward fill, and record the method."""
    inputs = InputTables(spark, input_dir)
    return prices.impute_prices(inputs.prices, inputs.trades)


def imputation_audit(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write each ticker's missing price count and sample dates to `lookup_imputation`."""
    audit = prices.audit_missing_prices(InputTables(spark, input_dir).prices)
    return Warehouse(spark, warehouse).replace("lookup_imputation", audit)


def clean_and_integrate_trades(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Enrich trades with prices and attributes, write `cleaned_trades` and export it as CSV."""
    store = Warehouse(spark, warehouse)
    stored = store_cleaned_trades(InputTables(spark, input_dir), store)
    store.export_fact(CLEANED_TRADES, stored)
    return stored


def integrate_wide(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write `wide_trades`: every raw trade with all attributes and a price in currency units."""
    inputs = InputTables(spark, input_dir)
    store = Warehouse(spark, warehouse)
    inputs.require(*RAW_TABLES)
    return store.replace(
        "wide_trades", build_wide_fact(inputs), expected_rows=inputs.trades.count()
    )


def store_filled_prices(inputs: InputTables, warehouse: Warehouse) -> DataFrame:
    """Overwrite `cleaned_prices` and log the null price counts before and after forward fill."""
    before, after = Observation(), Observation()
    null_count = F.count_if(F.col("stock_price").isNull()).alias("missing")
    quotes = prices.unpivot_prices(inputs.prices).observe(before, null_count)
    filled_prices = prices.forward_fill_prices(quotes).observe(after, null_count)
    stored = warehouse.replace("cleaned_prices", filled_prices)
    counts = before.get["missing"], after.get["missing"]
    log.info("missing prices: %s before filling, %s after", *counts)
    return stored


def store_cleaned_trades(
    inputs: InputTables, warehouse: Warehouse, trade_count: int | None = None
) -> DataFrame:
    """Overwrite the filled prices, `cleaned_trades` and its caps, verifying the trade count."""
    inputs.require(*RAW_TABLES)
    filled_prices, caps, expected_rows = run_concurrently(
        inputs.spark,
        [
            partial(store_filled_prices, inputs, warehouse),
            partial(fit_caps, inputs.trades, CAPPED_COLUMN),
            lambda: inputs.trades.count() if trade_count is None else trade_count,
        ],
    )
    stored = store_partitioned_by_month(
        cleaned_fact(inputs, prices=filled_prices, caps=caps), warehouse, expected_rows
    )
    warehouse.replace(
        TRADE_SIZE_CAPS, literal_table(inputs.spark, [caps], _CAPS_SCHEMA)
    )
    return stored


def store_partitioned_by_month(
    fact: DataFrame, warehouse: Warehouse, expected_rows: int | None = None
) -> DataFrame:
    """Overwrite `cleaned_trades`, partitioned by month, and return the stored fact table."""
    fact_with_month = fact.withColumn(TRADE_MONTH, F.trunc("trade_date", "month"))
    return warehouse.replace(
        CLEANED_TRADES, fact_with_month, expected_rows, TRADE_MONTH
    ).drop(TRADE_MONTH)


def read_trade_size_caps(warehouse: Warehouse) -> Caps:
    """Read the bounds used to cap trade sizes in `cleaned_trades`."""
    return tuple(warehouse.read(TRADE_SIZE_CAPS, _CAPS_SCHEMA.names).first())


def open_cleaned_trades(warehouse: Warehouse) -> DataFrame:
    """Read `cleaned_trades`, validate its columns and register a temp view of the same name."""
    fact = warehouse.read(CLEANED_TRADES, required=CLEANED_FACT.names)
    fact.createOrReplaceTempView(CLEANED_TRADES)
    return fact.drop(TRADE_MONTH)
