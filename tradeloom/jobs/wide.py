"""The second daily pipeline and its reports, built on the wide fact without outlier treatment."""

from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.jobs import analytics, encoding
from tradeloom.jobs.publishing import (
    Report,
    get_required_grains,
    build_manifest_row,
    publish_all,
    publish_manifest,
)
from tradeloom.jobs.runs import Run
from tradeloom.jobs.streams import FINAL_STOCKS, consume_wide_trades
from tradeloom.plans import codes, wide_reports
from tradeloom.plans.facts import cleaned_fact, build_wide_fact
from tradeloom.plans.summaries import Grain, account_summary, materialize_summaries
from tradeloom.session import run_concurrently
from tradeloom.sources.codebooks import read_json_codebook
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.warehouse import Warehouse
from tradeloom.streaming.topics import FolderTopic, overwrite_topic

ENCODED_WIDE_TRADES = "encoded_wide_trades"
DRILL_DOWN_TABLE = "visualization_main_data"
MANIFEST_TABLE = "visualization_metadata"

SECTOR_TIME = Report(
    "viz_sector_time",
    "Daily mean price and volume per sector",
    wide_reports.sector_time,
    grain=Grain.DAYS,
)
LIQUIDITY_TIME = Report(
    "viz_liquidity_time",
    "Daily volume per liquidity tier",
    wide_reports.liquidity_time,
    grain=Grain.DAYS,
)
CUSTOMER_PEAKS = Report(
    "viz_top_customers",
    "Customers by the highest portfolio value they reached",
    wide_reports.customer_peaks,
    order=("-portfolio_value", "customer_id"),
    grain=Grain.CUSTOMERS,
)
CUSTOMER_TRADES = Report(
    "viz_customer_distribution",
    "Trades per customer",
    wide_reports.customer_distribution,
    grain=Grain.CUSTOMERS,
)
TRANSACTION_SUMMARY = Report(
    "viz_transaction_summary",
    "Trades and shares per side",
    wide_reports.transaction_summary,
)
SECTORS = Report(
    "viz_sector_comparison",
    "Sectors by trades, shares, mean price and portfolio values",
    wide_reports.sector_comparison,
)

WIDE_REPORTS = (
    SECTOR_TIME,
    LIQUIDITY_TIME,
    CUSTOMER_PEAKS,
    CUSTOMER_TRADES,
    TRANSACTION_SUMMARY,
    SECTORS,
)

# Standard analytics reports that this job republishes, keyed by their dashboard table names.
REPUBLISHED_REPORTS = {
    "viz_volume_by_ticker": analytics.VOLUME_BY_TICKER,
    "viz_avg_price_by_sector": analytics.PRICE_BY_SECTOR,
    "viz_weekend_transactions": analytics.WEEKEND_TRADES,
    "viz_active_customers": analytics.ACTIVE_CUSTOMERS,
    "viz_trade_by_day": analytics.AMOUNT_BY_WEEKDAY,
    "viz_holiday_comparison": analytics.HOLIDAY_TRADES,
    "viz_liquidity_by_transaction": analytics.AMOUNT_BY_TIER,
}

_WIDE_COLUMN_NAMES = {
    "stock_sector": "sector",
    "stock_liquidity_tier": "liquidity_tier",
}
_UNUSED_BY_ANALYTICS = ("average_trade_size", "customer_account_type", "stock_industry")


def wide_warehouse_run(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build and encode the wide fact, publish its 14 tables, and return their manifest.

    Also streams a 5% sample of the trades into `final_stocks` with the wide schema, so it must not
    share a warehouse with `daily_warehouse_run`. Rerunning with the same run ID resumes the run.
    """
    inputs = InputTables(spark, input_dir)
    store = Warehouse(spark, warehouse)
    inputs.require(*schemas.RAW_TABLES)
    run = Run(store, run_id)
    codebook_path = store.json_path(encoding.FIRST_SEEN_LOOKUP)
    get_codebook = cache(partial(read_json_codebook, spark, codebook_path))
    read_drill_down = partial(store.read_as, DRILL_DOWN_TABLE, schemas.WIDE_FACT)

    def fit() -> None:
        encoding.export_first_seen_codebook(inputs, store)

    def republish() -> None:
        columns = [
            c for c in schemas.CLEANED_FACT.names if c not in _UNUSED_BY_ANALYTICS
        ]
        reports = [
            _adapt_report(report, table)
            for table, report in REPUBLISHED_REPORTS.items()
        ]
        summaries = materialize_summaries(
            cleaned_fact(inputs, columns), get_required_grains(reports)
        )
        publish_all(reports, summaries, store)

    def encode() -> None:
        encoded_df = codes.encode_wide(build_wide_fact(inputs), get_codebook())
        encoding.store_with_codebook(
            store, ENCODED_WIDE_TRADES, encoded_df, get_codebook()
        )

    def decode() -> None:
        decoded_df = codes.decode_wide(store.read(ENCODED_WIDE_TRADES), get_codebook())
        store.replace(DRILL_DOWN_TABLE, decoded_df, expected_rows=inputs.trades.count())

    def report() -> None:
        publish_all(WIDE_REPORTS, materialize_summaries(read_drill_down()), store)

    def publish() -> None:
        overwrite_topic(
            run.work,
            "topic",
            read_drill_down().filter(encoding.stream_draw(read_drill_down())),
        )

    def consume() -> None:
        topic = FolderTopic(spark, run.work.path("topic"))
        streamed_df = consume_wide_trades(topic, get_codebook(), run.work).drop(
            "message_id"
        )
        encoding.store_with_codebook(store, FINAL_STOCKS, streamed_df, get_codebook())

    run.stages([fit, republish], [encode], [decode], [report, publish], [consume])
    return _publish_manifest(store)


def _adapt_report(report: Report, table: str) -> Report:
    def build(fact_df: DataFrame) -> DataFrame:
        return report.build(fact_df).withColumnsRenamed(_WIDE_COLUMN_NAMES)

    return replace(report, table=table, build=build, order=())


def _publish_manifest(warehouse: Warehouse) -> DataFrame:
    def describe_table(table: str, description: str, source: str) -> DataFrame:
        return build_manifest_row(
            table, description, warehouse.read(table), source_name=source
        )

    entries = [
        *(
            (table, report.description, report.table)
            for table, report in REPUBLISHED_REPORTS.items()
        ),
        *((report.table, report.description, "Stage 5") for report in WIDE_REPORTS),
        (DRILL_DOWN_TABLE, "Every trade with all its attributes", "Stage 2"),
    ]
    manifest_rows = run_concurrently(
        warehouse.spark, [partial(describe_table, *entry) for entry in entries]
    )
    return publish_manifest(warehouse, MANIFEST_TABLE, manifest_rows)


def viz_sector_time(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report daily mean untransformed price and total volume per sector."""
    wide_df = build_wide_fact(
        InputTables(spark, input_dir),
        ["trade_date", "sector", "stock_price", "quantity"],
    )
    return SECTOR_TIME.publish(wide_df, Warehouse(spark, warehouse))


def viz_liquidity_time(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report daily trading volume per liquidity tier."""
    wide_df = build_wide_fact(
        InputTables(spark, input_dir), ["trade_date", "liquidity_tier", "quantity"]
    )
    return LIQUIDITY_TIME.publish(wide_df, Warehouse(spark, warehouse))


def viz_top_customers(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report all customers, ranked by peak portfolio value."""
    inputs = InputTables(spark, input_dir)
    customers_df = account_summary(inputs, inputs.trades)
    customers_df = customers_df.withColumnRenamed(
        "customer_account_type", "account_type"
    )
    return CUSTOMER_PEAKS.publish(customers_df, Warehouse(spark, warehouse))


def viz_customer_distribution(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report the trade count per customer."""
    return CUSTOMER_TRADES.publish(
        InputTables(spark, input_dir).trades, Warehouse(spark, warehouse)
    )


def viz_transaction_summary(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report trade count and volume per transaction type."""
    return TRANSACTION_SUMMARY.publish(
        InputTables(spark, input_dir).trades, Warehouse(spark, warehouse)
    )


def viz_sector_comparison(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report trade count, volume, mean untransformed price and total portfolio value per sector."""
    columns = ["sector", "quantity", "stock_price", "cumulative_portfolio_value"]
    wide_df = build_wide_fact(InputTables(spark, input_dir), columns)
    return SECTORS.publish(wide_df, Warehouse(spark, warehouse))
