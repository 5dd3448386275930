"""The cleaned and wide fact tables: trades enriched with customer, stock, calendar and price data.

Both have one row per row of `trades`, and unmatched lookups produce nulls. Request only the
columns you need: inputs required only by other columns are neither read nor joined.
"""

from collections.abc import Collection, Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.functions.numeric import clamp
from tradeloom.operators.joins import Lookup, join_lookups
from tradeloom.operators.outliers import Caps, winsorized
from tradeloom.operators.reshape import union_by_name
from tradeloom.operators.salting import POSITION_COLUMN, with_row_position
from tradeloom.plans.prices import impute_prices, get_trade_prices
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.storage import materialize

CAPPED_COLUMN = "average_trade_size"

# Maps cleaned fact column names to their dimension source columns, where the names differ.
_DIMENSION_COLUMN_MAP = {
    "customer_account_type": "account_type",
    "stock_liquidity_tier": "liquidity_tier",
    "stock_sector": "sector",
    "stock_industry": "industry",
}

_PRICE_KEYS = ("trade_date", "stock_ticker")


def cleaned_fact(
    inputs: InputTables,
    columns: Sequence[str] = tuple(schemas.CLEANED_FACT.names),
    prices: DataFrame | None = None,
    caps: Caps | None = None,
    trades: DataFrame | None = None,
) -> DataFrame:
    """Build the fact table with log prices, amounts in currency units and capped trade sizes.

    `columns` may also include any dimension attribute, and `POSITION_COLUMN` to salt later joins.
    Pass `prices` (gap-filled, long format) and `caps` (trade size bounds) to reuse stored results.
    Pass `trades` to clean those rows instead of `inputs.trades`.
    """
    trades = inputs.trades if trades is None else trades
    return _build_cleaned_fact(
        inputs, trades, build_dimension_lookups(inputs, columns), columns, prices, caps
    )


def build_customer_fact(inputs: InputTables, customer_id: int) -> DataFrame:
    """Build the cleaned fact for one customer. Caps are still computed from all trades."""
    columns = schemas.CLEANED_FACT.names
    customer_filter = F.col("customer_id") == customer_id
    account_type = (
        inputs.customers.filter(customer_filter).select("account_type").scalar()
    )
    trades = inputs.trades.filter(customer_filter).withColumn(
        "customer_account_type", account_type
    )
    lookups = build_dimension_lookups(
        inputs, [name for name in columns if name not in trades.columns]
    )
    return _build_cleaned_fact(inputs, trades, lookups, columns)


def _build_cleaned_fact(
    inputs: InputTables,
    trades: DataFrame,
    lookups: Sequence[Lookup],
    columns: Sequence[str],
    prices: DataFrame | None = None,
    caps: Caps | None = None,
) -> DataFrame:
    derived = {}
    if "stock_price" in columns or "total_trade_amount" in columns:
        lookups = [
            *lookups,
            Lookup(get_trade_prices(inputs.prices, prices), _PRICE_KEYS),
        ]
        derived["total_trade_amount"] = F.col("raw_price") * F.col("quantity")
    if CAPPED_COLUMN in columns:
        derived[CAPPED_COLUMN] = (
            clamp(F.col(CAPPED_COLUMN), *caps)
            if caps
            else winsorized(inputs.trades, CAPPED_COLUMN)
        )
    if POSITION_COLUMN in columns:
        trades = with_row_position(trades)
    return (
        join_lookups(trades, *lookups, is_scan=True)
        .withColumns(derived)
        .select(*columns)
    )


def build_wide_fact(
    inputs: InputTables, columns: Sequence[str] = tuple(schemas.WIDE_FACT.names)
) -> DataFrame:
    """Build the uncleaned fact. Missing prices are imputed from trades, then forward-filled."""
    lookups = build_dimension_lookups(inputs, columns)
    if "stock_price" in columns:
        prices = impute_prices(inputs.prices, inputs.trades).drop("price_source")
        prices = materialize(prices.withColumnRenamed("price_date", "trade_date"))
        lookups.append(Lookup(prices, _PRICE_KEYS))
    joined = join_lookups(inputs.trades, *lookups, is_scan=True)
    return joined.withColumn("calendar_date", F.col("trade_date")).select(*columns)


def observed_labels(inputs: InputTables, columns: Sequence[str]) -> DataFrame:
    """Return a compact table covering every label in `columns` with its first transaction_id.

    Fitting a codebook on the result is equivalent to fitting on the full fact table. Trades are
    pre-aggregated by ticker and side, by date and by customer, so only those keys are joined.
    """

    def first_transaction_ids(*grouping_sets: Sequence[str]) -> DataFrame:
        grouped = inputs.trades.groupingSets(grouping_sets, *chain(*grouping_sets))
        return grouped.agg(F.min("transaction_id").alias("transaction_id"))

    if any(name in ("trade_date", *schemas.DIM_DATE.names) for name in columns):
        market_keys = first_transaction_ids(
            ["stock_ticker", "transaction_type"], ["trade_date"]
        )
        market_keys = market_keys.withColumn("calendar_date", F.col("trade_date"))
    else:
        market_keys = first_transaction_ids(["stock_ticker", "transaction_type"])
    lookups = build_dimension_lookups(inputs, columns)
    return union_by_name(
        join_lookups(market_keys, *(lookup for lookup in lookups if not lookup.grows)),
        *(
            first_transaction_ids(lookup.keys).join(lookup.table, list(lookup.keys))
            for lookup in lookups
            if lookup.grows
        ),
    )


def build_dimension_lookups(
    inputs: InputTables, columns: Collection[str]
) -> list[Lookup]:
    """Build the lookups for the customer, stock and calendar attributes in `columns`."""
    lookups = []
    if column_map := _resolve_source_columns(
        columns, schemas.DIM_CUSTOMER.names, "customer_id"
    ):
        table = _project(inputs.customers, {"customer_id": "customer_id", **column_map})
        lookups.append(Lookup(table, ["customer_id"], grows=True, hashed=True))
    if column_map := _resolve_source_columns(
        columns, schemas.DIM_STOCK.names, "stock_ticker"
    ):
        table = _project(inputs.stocks, {"stock_ticker": "stock_ticker", **column_map})
        lookups.append(Lookup(table, ["stock_ticker"]))
    if column_map := _resolve_source_columns(
        columns, schemas.DIM_DATE.names, "calendar_date"
    ):
        table = _project(inputs.calendar, {"trade_date": "calendar_date", **column_map})
        lookups.append(Lookup(table, ["trade_date"]))
    return lookups


def _resolve_source_columns(
    columns: Collection[str], available: Sequence[str], join_key: str
) -> dict[str, str]:
    column_map = {
        name: _DIMENSION_COLUMN_MAP.get(name, name)
        for name in columns
        if name != join_key
    }
    return {name: source for name, source in column_map.items() if source in available}


def _project(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    return df.select(*column_map.values()).toDF(*column_map)
