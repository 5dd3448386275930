"""Daily end-to-end jobs that build the warehouse tables from the raw inputs.

Jobs run in stages, each reading the persisted output of earlier ones. A failed stage is retried
once, and a job restarted with the same warehouse and run id skips its completed stages.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, Row, SparkSession

from tradeloom import schemas
from tradeloom.errors import VerificationError
from tradeloom.jobs import analyst, dashboard, encoding
from tradeloom.jobs.analytics import ANALYTICS, HOLIDAY_TRADES
from tradeloom.jobs.cleaning import (
    CLEANED_TRADES,
    open_cleaned_trades,
    store_cleaned_trades,
)
from tradeloom.jobs.publishing import publish_all
from tradeloom.jobs.runs import Run
from tradeloom.jobs.streams import (
    FINAL_STOCKS,
    STREAMED_TRADES,
    consume_trades,
    encode_and_merge,
)
from tradeloom.operators.quality import KeyFingerprint, key_fingerprint
from tradeloom.operators.reshape import literal_table, union_by_name
from tradeloom.plans import codes
from tradeloom.plans.facts import cleaned_fact
from tradeloom.plans.summaries import materialize_summaries
from tradeloom.session import run_concurrently
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.storage import scratch_scope
from tradeloom.sources.warehouse import Warehouse
from tradeloom.streaming.topics import FolderTopic, overwrite_topic

DAILY_TABLES = (
    CLEANED_TRADES,
    FINAL_STOCKS,
    *(report.table for report in (*ANALYTICS, *dashboard.REPORTS)),
    dashboard.MANIFEST_TABLE,
    analyst.QUERY_RESULTS,
)

_SHARE_COLUMNS = ("quantity", "total_quantity", "total_volume")

_CONTROL_TOTALS = schemas.build_schema(
    table_name=schemas.STRING,
    row_count=schemas.BIGINT,
    quantity_total=schemas.BIGINT,
    trade_total=schemas.BIGINT,
)


def build_final_stocks(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Clean the trades, stream 5%, encode both splits with one codebook, write `final_stocks`."""
    inputs = InputTables(spark, input_dir)
    run = Run(Warehouse(spark, warehouse), run_id)
    inputs.require(*schemas.RAW_TABLES)
    get_fingerprint = partial(key_fingerprint, inputs.trades, "transaction_id")
    with scratch_scope(spark):
        _stream_and_merge(
            run, inputs.trades, partial(cleaned_fact, inputs), get_fingerprint
        )
    return run.warehouse.read(FINAL_STOCKS)


def daily_warehouse_run(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build facts, lookups, analytics, reports and the query log; return their control totals.

    Nothing is published until `final_stocks` is written and verified.
    """
    inputs = InputTables(spark, input_dir)
    store = Warehouse(spark, warehouse)
    inputs.require(*schemas.RAW_TABLES, "analyst_queries")
    run = Run(store, run_id)
    # Lazy and memoized: several stages share these, and a resumed run may not need them at all.
    get_fingerprint = cache(partial(key_fingerprint, inputs.trades, "transaction_id"))
    get_fact = cache(partial(open_cleaned_trades, store))
    get_summaries = cache(lambda: materialize_summaries(get_fact()))

    def clean() -> None:
        store.export_fact(
            CLEANED_TRADES, store_cleaned_trades(inputs, store, get_fingerprint().rows)
        )

    def lookups() -> None:
        encoding.replace_lookup_tables(_codebook(run), store)

    def analytics() -> None:
        publish_all(ANALYTICS, get_summaries(), store)

    def reports() -> None:
        dashboard.publish_reports(get_summaries(), store)

    def queries() -> None:
        analyst.run_query_batch(spark, input_dir, store.root, run.id)

    with scratch_scope(spark):
        run.stages([clean])
        _stream_and_merge(run, inputs.trades, get_fact, get_fingerprint)
        run.stages([lookups, analytics], [reports, queries])

    totals = _compute_control_totals(store)
    _verify_totals(totals, get_fingerprint().rows)
    return literal_table(spark, totals, _CONTROL_TOTALS)


def _codebook(run: Run) -> DataFrame:
    return run.work.read_as("codebook", schemas.CODEBOOK)


def _stream_and_merge(
    run: Run,
    trades: DataFrame,
    get_fact: Callable[[], DataFrame],
    ids: Callable[[], KeyFingerprint],
) -> None:
    """Build `final_stocks` from the cleaned fact and check its key fingerprint against `ids`."""
    store = run.warehouse
    staging = run.work
    spark = run.warehouse.spark
    read_split = partial(store.read_as, schema=schemas.CLEANED_FACT)

    def split() -> None:
        fact, is_streamed = run_concurrently(
            spark, [get_fact, partial(encoding.stream_draw, trades)]
        )
        encoding.store_sides(fact, is_streamed, store)

    def fit() -> None:
        staging.replace(
            "codebook", codes.fit_codebook(read_split(encoding.BATCH_SPLIT))
        )

    def publish() -> None:
        overwrite_topic(staging, "topic", read_split(encoding.STREAM_SPLIT))

    def consume() -> None:
        consume_trades(
            FolderTopic(spark, staging.path("topic")), _codebook(run), staging
        )

    def verify(stored: DataFrame) -> None:
        if key_fingerprint(stored, "transaction_id") != ids():
            raise VerificationError(f"{FINAL_STOCKS} has lost or doubled trades")

    def merge() -> None:
        batch = read_split(encoding.BATCH_SPLIT)
        streamed = staging.read(STREAMED_TRADES)
        merged = encode_and_merge(batch, streamed, _codebook(run))
        encoding.store_with_codebook(
            store, FINAL_STOCKS, merged, _codebook(run), verify
        )

    run.stages([split], [fit, publish], [consume], [merge])


def _compute_control_totals(warehouse: Warehouse) -> list[Row]:
    """Compute control totals for all daily tables in one query that scans each table once."""

    def select_measures(name: str) -> DataFrame:
        table = warehouse.read(name)
        quantity_col, trade_count_col = (
            next((column for column in candidates if column in table.columns), "NULL")
            for candidates in (_SHARE_COLUMNS, ["transaction_count"])
        )
        exprs = (
            f"'{name}'",
            "1L",
            f"bigint({quantity_col})",
            f"bigint({trade_count_col})",
        )
        return table.selectExpr(*map("{} AS {}".format, exprs, _CONTROL_TOTALS.names))

    key_col, *sum_cols = _CONTROL_TOTALS.names
    measures = union_by_name(*map(select_measures, DAILY_TABLES))
    totals = {
        row[0]: row[1:] for row in measures.groupBy(key_col).sum(*sum_cols).collect()
    }
    return [
        Row(key_col, *sum_cols)(name, *totals.get(name, (0, None, None)))
        for name in DAILY_TABLES
    ]


def _verify_totals(totals: list[Row], trade_count: int) -> None:
    """Reconcile both fact tables and the two unfiltered reports against the source trade count."""
    facts = (CLEANED_TRADES, FINAL_STOCKS)
    reports = (HOLIDAY_TRADES.table, dashboard.HOLIDAYS.table)
    counts = {
        row.table_name: row.row_count for row in totals if row.table_name in facts
    }
    counts |= {
        row.table_name: row.trade_total or 0
        for row in totals
        if row.table_name in reports
    }
    if mismatches := {
        name: count for name, count in counts.items() if count != trade_count
    }:
        raise VerificationError(
            f"there are {trade_count} trades, but tables account for {mismatches}"
        )
