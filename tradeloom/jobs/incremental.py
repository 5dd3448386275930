"""Incremental loading of newly landed trade files, at a cost proportional to the new data.

Each increment is a numbered run that writes all its rows to its own staging warehouse before
moving the files into the target tables. Both phases are idempotent, so an interruption never loses
or duplicates rows. Incremental state is scoped to one full load of `cleaned_trades` and is reset
by the next.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.errors import VerificationError
from tradeloom.jobs import cleaning, encoding
from tradeloom.jobs.cleaning import CLEANED_TRADES
from tradeloom.jobs.dashboard import publish_reports
from tradeloom.jobs.landing import QUARANTINE_TABLE
from tradeloom.jobs.runs import Run
from tradeloom.jobs.streams import FINAL_STOCKS, consume_trades
from tradeloom.plans import codes, trade_files
from tradeloom.plans.facts import cleaned_fact
from tradeloom.plans.summaries import Grain, summarize_at_grain
from tradeloom.plans.trade_files import LINE_KEY_COLUMNS
from tradeloom.session import run_concurrently
from tradeloom.sources.codebooks import read_exported_codebook
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.storage import materialize
from tradeloom.sources.warehouse import Warehouse
from tradeloom.streaming.topics import FolderTopic, overwrite_topic

# Field name for `trade_date` in an increment's messages.
DATE_FIELD = "timestamp"

_LOADED_LINES = "loaded_lines"
_SUMMARY_TABLES = {grain: f"summary_of_{grain.name.lower()}" for grain in Grain}


def incremental_warehouse_run(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Clean, stream and encode newly landed lines; return the full `final_stocks` table.

    A full load of `cleaned_trades` is run if none exists. The first call after a full load exports
    the master lookup and encodes that load as the batch; caps and codes then stay fixed. Landed
    files are hashed into `increments` buckets and loaded one bucket at a time. The eight reports
    are then refreshed from the stored summaries of the batch and of every increment.
    """
    if increments < 1:
        raise ValueError("increments must be at least 1")
    inputs = InputTables(spark, input_dir)
    store = Warehouse(spark, warehouse)
    inputs.require(*schemas.RAW_TABLES[1:], "trade_file_lines")
    if not store.has(CLEANED_TRADES) or not store.has(cleaning.TRADE_SIZE_CAPS):
        cleaning.store_cleaned_trades(inputs, store)
    base = Run(store, f"additions {store.loads(CLEANED_TRADES)[0]}")
    base.stage("start", partial(_start, base))

    increment_runs = (Run(base.work, f"increment {number}") for number in count())
    pending_runs = (run for run in increment_runs if not run.is_done("absorb"))
    run = next(pending_runs)
    if run.is_done("claim"):
        _load_increment(run, base, inputs)
        run = next(pending_runs)
    parsed = materialize(trade_files.parse_lines(inputs.table("trade_file_lines")))
    new_lines = materialize(base.work.new_rows(_LOADED_LINES, parsed, LINE_KEY_COLUMNS))
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(increments))
    for (bucket_id,) in sorted(new_lines.select(bucket).distinct().collect()):
        run.stage(
            "claim",
            partial(run.work.replace, "lines", new_lines.filter(bucket == bucket_id)),
        )
        _load_increment(run, base, inputs)
        run = next(pending_runs)

    facts = [store.read(name) for name in (CLEANED_TRADES, FINAL_STOCKS)]
    cleaned_count, final_count = run_concurrently(spark, [fact.count for fact in facts])
    if final_count != cleaned_count:
        raise VerificationError(
            f"{FINAL_STOCKS} holds {final_count} rows instead of {cleaned_count}"
        )
    publish_reports(
        {grain: base.work.read(name) for grain, name in _SUMMARY_TABLES.items()}, store
    )
    return facts[1]


def _start(base: Run) -> None:
    """Fit and export the full load's codebook, and write its encoded trades and summaries."""
    store = base.warehouse
    fact = cleaning.open_cleaned_trades(store)
    codebook = materialize(codes.fit_codebook(fact))
    batch = codes.encode_trades(fact, codebook).withColumn("origin", F.lit("batch"))
    writes = [
        partial(store.export_csv, encoding.MASTER_LOOKUP, codebook),
        partial(encoding.store_with_codebook, store, FINAL_STOCKS, batch, codebook),
        partial(_store_summaries, fact, base.work),
    ]
    run_concurrently(store.spark, writes)


def _load_increment(run: Run, base: Run, inputs: InputTables) -> None:
    """Process the lines assigned to an increment and commit the results to the warehouse."""
    store, staging = base.warehouse, run.work
    lines = staging.read("lines")

    def read_fact() -> DataFrame:
        return staging.read(CLEANED_TRADES).drop(cleaning.TRADE_MONTH)

    def quarantine() -> None:
        store.append_new(
            QUARANTINE_TABLE, trade_files.get_rejected_lines(lines), LINE_KEY_COLUMNS
        )
        staging.replace(_LOADED_LINES, lines.select(*LINE_KEY_COLUMNS))

    def clean() -> None:
        trades = trade_files.get_accepted_lines(lines).drop(*LINE_KEY_COLUMNS)
        cleaned = cleaned_fact(
            inputs, caps=cleaning.read_trade_size_caps(store), trades=trades
        )
        cleaning.store_partitioned_by_month(cleaned, staging, trades.count())

    def summarize() -> None:
        _store_summaries(read_fact(), staging)

    def publish() -> None:
        overwrite_topic(
            staging, "topic", read_fact().withColumnRenamed("trade_date", DATE_FIELD)
        )

    def consume() -> None:
        topic = FolderTopic(store.spark, staging.path("topic"))
        codebook = _read_exported_codebook(store)
        streamed = consume_trades(topic, codebook, staging, DATE_FIELD).drop(
            "message_id"
        )
        version_stamp = encoding.get_version_stamp(store.read(FINAL_STOCKS))
        versioned = streamed.withMetadata("transaction_id", version_stamp)
        staging.replace(
            FINAL_STOCKS,
            versioned.withColumn("origin", F.lit("stream")),
            read_fact().count(),
        )

    def absorb() -> None:
        for name in (CLEANED_TRADES, FINAL_STOCKS):
            store.absorb(name, staging)
        for name in (_LOADED_LINES, *_SUMMARY_TABLES.values()):
            base.work.absorb(name, staging)

    run.stages([quarantine, clean], [summarize, publish], [consume], [absorb])


def _read_exported_codebook(warehouse: Warehouse) -> DataFrame:
    """Read the master lookup; raise if another job refitted it to codes the batch did not use."""
    exported = read_exported_codebook(
        warehouse.spark, warehouse.csv_path(encoding.MASTER_LOOKUP)
    )
    _, stored_codebook = encoding.read_with_codebook(warehouse, FINAL_STOCKS)
    if not exported.subtract(stored_codebook).isEmpty():
        raise VerificationError(
            f"{encoding.MASTER_LOOKUP} has other codes than {FINAL_STOCKS}"
        )
    return exported


def _store_summaries(fact: DataFrame, warehouse: Warehouse) -> None:
    warehouse.replace_all(
        {
            name: summarize_at_grain(fact, grain)
            for grain, name in _SUMMARY_TABLES.items()
        }
    )
