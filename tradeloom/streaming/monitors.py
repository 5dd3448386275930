"""Monitoring queries for the trade stream. They also work on batch DataFrames."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.numeric import z_score
from tradeloom.operators.encoding import unpivot_labels
from tradeloom.operators.joins import Lookup, join_lookups
from tradeloom.operators.outliers import Z_SCORE_THRESHOLD
from tradeloom.plans.codes import LABEL_COLUMNS
from tradeloom.plans.summaries import mean_price, coalesce_to_zero, summarize

_TICKER_DAY_KEYS = ["stock_ticker", "trade_date"]

# A finite price divided by this can be multiplied by any volume without overflow.
_TURNOVER_SCALE = 2.0**64


def deduplicate_payloads(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by payload, emitting `columns` in the micro-batch where a payload first appears.

    Duplicates can arrive arbitrarily late, so there is no watermark. The state store holds only a
    16-byte digest per payload. A stream cannot aggregate before deduplicating, so each Arrow batch
    is deduplicated first to prevent a heavily repeated payload from skewing the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    digest = F.unhex(F.left(F.sha2("payload", 256), F.lit(32))).alias("digest")
    hashed_df = records.select(digest, *columns)
    batch_deduped_df = hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
    return batch_deduped_df.dropDuplicates(["digest"]).select(*columns)


def get_sector_trades(records: DataFrame) -> DataFrame:
    """Return the records that have a trade date and sector, deduplicating redelivered messages."""
    valid_df = records.dropna(subset=["trade_date", "stock_sector"])
    return deduplicate_payloads(
        valid_df, ["trade_date", "stock_sector", "stock_price", "quantity"]
    )


def sector_totals(trades: DataFrame) -> DataFrame:
    """Aggregate trades, or merge partial aggregates, by day and sector."""
    return summarize(trades, "trade_date", "stock_sector")


def sector_trends(totals: DataFrame) -> DataFrame:
    """Return the daily trade count, mean log price and volume for each sector."""
    return totals.select(
        "trade_date",
        F.col("stock_sector").alias("sector"),
        "transaction_count",
        mean_price().alias("avg_stock_price"),
        coalesce_to_zero("volume").alias("total_volume"),
    )


def aggregate_market_totals(trades: DataFrame, *keys: str) -> DataFrame:
    """Compute partial aggregates of priced trades by ticker and day for `market_indicators`."""
    price = F.col("price")
    quantity = F.col("quantity")
    valid_df = trades.dropna(subset=_TICKER_DAY_KEYS).withColumn(
        "price", F.exp("stock_price")
    )
    valid_df = valid_df.filter((price < math.inf) & (quantity > 0))
    return valid_df.groupBy(*keys, *_TICKER_DAY_KEYS).agg(
        F.min(F.struct("transaction_id", price)).alias("first"),
        F.max(F.struct("transaction_id", price)).alias("last"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.count("*").alias("trades"),
        F.sum(quantity).alias("volume"),
        F.sum(price * quantity).alias("turnover"),
        F.sum(price / _TURNOVER_SCALE * quantity).alias("scaled_turnover"),
    )


def market_indicators(totals: DataFrame) -> DataFrame:
    """Return each ticker's daily OHLC prices, volume and volume-weighted average price (VWAP)."""
    turnover = F.sum("turnover")
    volume = F.sum("volume")
    overflow_safe_vwap = F.sum("scaled_turnover") / volume * _TURNOVER_SCALE
    vwap = F.when(turnover < math.inf, turnover / volume).otherwise(overflow_safe_vwap)
    by_ticker_day = totals.dropna(subset=_TICKER_DAY_KEYS).groupBy(*_TICKER_DAY_KEYS)
    return by_ticker_day.agg(
        F.min("first")["price"].alias("open_price"),
        F.max("high").alias("high_price"),
        F.min("low").alias("low_price"),
        F.max("last")["price"].alias("close_price"),
        F.sum("trades").alias("transaction_count"),
        volume.alias("total_volume"),
        vwap.alias("weighted_price"),
    )


def explode_labels(records: DataFrame) -> DataFrame:
    """Unpivot records into one row per non-null label occurrence."""
    return unpivot_labels(records, LABEL_COLUMNS, keep=["sent_at"]).selectExpr(
        "column_name",
        "original_value AS label",
        "1L AS record_count",
        "sent_at AS first_sent_at",
        "sent_at AS last_sent_at",
    )


def sighting_totals(sightings: DataFrame) -> DataFrame:
    """Aggregate label occurrences into a record count and first and last send times per label."""
    return sightings.groupBy("column_name", "label").agg(
        F.sum("record_count").alias("record_count"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
    )


def unseen_labels(sightings: DataFrame, codebook: DataFrame) -> DataFrame:
    """Return the occurrences of labels that are missing from the codebook."""
    known_labels_df = codebook.selectExpr("column_name", "original_value AS label")
    return sightings.join(known_labels_df, ["column_name", "label"], "left_anti")


def detect_anomalies(
    records: DataFrame,
    ticker_stats: DataFrame,
    account_stats: DataFrame,
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Return records whose log price or quantity has an absolute z-score above `threshold`."""
    scored_df = join_lookups(
        records,
        Lookup(ticker_stats, ["stock_ticker"]),
        Lookup(account_stats, ["customer_account_type"]),
    ).select(
        "message_id",
        "transaction_id",
        "stock_ticker",
        z_score(*map(F.col, ("stock_price", "price_mean", "price_std"))).alias(
            "price_z"
        ),
        z_score(*map(F.col, ("quantity", "quantity_mean", "quantity_std"))).alias(
            "quantity_z"
        ),
    )
    return scored_df.filter(
        (F.abs("price_z") > threshold) | (F.abs("quantity_z") > threshold)
    )
