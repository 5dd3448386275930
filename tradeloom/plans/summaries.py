"""Additive aggregates of a fact table, from which every report is derived.

Aggregates can be rolled up to any coarser grain, so a report accepts a fact table or any summary
that has its grouping keys. A job that builds many reports scans the fact table once per grain.
"""

from collections.abc import Collection, Mapping
from enum import Enum
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.sizing import unshuffled_if_tiny
from tradeloom.plans.facts import cleaned_fact
from tradeloom.session import run_concurrently
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.storage import materialize


class _Measure(NamedTuple):
    """A fact column, with SQL templates to aggregate it from trades and to roll up summaries."""

    source: str
    from_trades: str
    from_totals: str = "sum({})"


_MEASURES = {
    "volume": _Measure("quantity", "sum({})"),
    "amount": _Measure("total_trade_amount", "sum({})"),
    "amount_count": _Measure("total_trade_amount", "count({})"),
    "price_sum": _Measure("stock_price", "sum({})"),
    "price_exp_sum": _Measure("stock_price", "sum(exp({}))"),
    "price_count": _Measure("stock_price", "count({})"),
    "portfolio_sum": _Measure("cumulative_portfolio_value", "sum({})"),
    "portfolio_max": _Measure("cumulative_portfolio_value", "max({})", "max({})"),
}

_STOCK_ATTRIBUTES = ("stock_sector", "stock_liquidity_tier", "sector", "liquidity_tier")
_DAY_ATTRIBUTES = ("day_name", "is_weekend", "is_holiday")


class Grain(Enum):
    """Grouping keys of a shared summary, as named in both the cleaned and wide fact tables.

    No grain includes both date and ticker: their combined cardinality would make partial
    aggregation ineffective.
    """

    STOCKS = ("stock_ticker", "transaction_type", *_STOCK_ATTRIBUTES, *_DAY_ATTRIBUTES)
    DAYS = ("trade_date", *_STOCK_ATTRIBUTES)
    CUSTOMERS = ("customer_id", "customer_account_type", "account_type")


Summaries = Mapping[Grain, DataFrame]


def summarize(fact: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate a fact table or summary by `keys` into `transaction_count` and available measures."""
    if "transaction_count" in fact.columns:
        aggs = {"transaction_count": "coalesce(sum(transaction_count), 0)"}
        aggs |= {
            n: m.from_totals.format(n)
            for n, m in _MEASURES.items()
            if n in fact.columns
        }
    else:
        aggs = {"transaction_count": "count(*)"}
        aggs |= {
            name: measure.from_trades.format(measure.source)
            for name, measure in _MEASURES.items()
            if measure.source in fact.columns
        }
    return fact.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggs.items())
    )


def summarize_non_null_keys(fact: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by `keys`, excluding rows where any key is null."""
    for key in keys:
        fact = fact.filter(F.col(key).isNotNull())
    return summarize(fact, *keys)


def summarize_at_grain(fact: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate a cleaned, encoded or wide fact table by the grain's keys present in its schema."""
    return summarize(fact, *(key for key in grain.value if key in fact.columns))


def materialize_summaries(
    fact: DataFrame, grains: Collection[Grain] = Grain
) -> Summaries:
    """Materialize a summary of the fact table at each of the given grains."""
    writes = [partial(materialize, summarize_at_grain(fact, grain)) for grain in grains]
    materialized = run_concurrently(fact.sparkSession, writes)
    return dict(zip(grains, map(unshuffled_if_tiny, materialized)))


def account_summary(inputs: InputTables, fact: DataFrame | None = None) -> DataFrame:
    """Aggregate trades per customer, then join `customer_account_type`.

    Aggregating first leaves one row per customer, which avoids skew in the join. If `fact` is
    omitted, only quantities and amounts are aggregated.
    """
    if fact is None:
        fact = cleaned_fact(inputs, ["customer_id", "quantity", "total_trade_amount"])
    accounts = inputs.customers.selectExpr(
        "customer_id", "account_type AS customer_account_type"
    )
    return summarize(fact, "customer_id").join(accounts, "customer_id", "left")


def mean_price() -> Column:
    """Return a summary row's mean non-null price, on its fact table's scale (log or raw)."""
    return F.try_divide("price_sum", "price_count")


def coalesce_to_zero(measure: str) -> Column:
    """Return the measure column with nulls replaced by 0."""
    return F.coalesce(measure, F.lit(0))
