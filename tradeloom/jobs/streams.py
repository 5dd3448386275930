"""Producer and consumer jobs for the trade topics.

`topic` is a message directory or `kafka://servers/name`, and defaults to the input message table.
A consumer returns once the topic is drained. When rerun against the same warehouse, it processes
only new messages and reuses the codebook frozen by its first run.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.errors import EmptyStreamError
from tradeloom.jobs import encoding, models
from tradeloom.jobs.encoding import get_codebook_table_name
from tradeloom.jobs.runs import Run
from tradeloom.operators.encoding import fit_sorted
from tradeloom.operators.packing import pack_integers
from tradeloom.operators.ranking import sort_with_salt
from tradeloom.operators.reshape import align_schema, literal_table, union_by_name
from tradeloom.operators.salting import POSITION_COLUMN, with_row_position
from tradeloom.plans import codes
from tradeloom.plans.facts import observed_labels
from tradeloom.session import run_concurrently
from tradeloom.sources.codebooks import read_exported_codebook
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.warehouse import Warehouse
from tradeloom.streaming import monitors
from tradeloom.streaming.records import classify_messages, parse_records
from tradeloom.streaming.sinks import append_stream, update_report_incrementally
from tradeloom.streaming.topics import (
    MAX_FILES_PER_TRIGGER,
    Topic,
    open_topic,
    overwrite_topic,
)
from tradeloom.streaming.upsert import KEY_RANGE, UpsertTable

FINAL_STOCKS = "final_stocks"
STREAMED_TRADES = "streamed_trades"
STREAMED_WIDE_TRADES = "streamed_wide_trades"
MARKET_INDICATORS = "market_indicators"

_CURRENT_TRADES = schemas.build_schema(
    transaction_id=schemas.BIGINT,
    trade_date=schemas.DATE,
    customer_id=schemas.BIGINT,
    stock_ticker=schemas.STRING,
    transaction_type=schemas.STRING,
    quantity=schemas.BIGINT,
    message_id=schemas.BIGINT,
    sent_at=schemas.TIMESTAMP,
)

_PRICED_TRADES = schemas.build_schema(
    transaction_id=schemas.BIGINT,
    trade_date=schemas.DATE,
    stock_ticker=schemas.STRING,
    stock_price=schemas.DOUBLE,
    quantity=schemas.BIGINT,
    message_id=schemas.BIGINT,
    sent_at=schemas.TIMESTAMP,
)

# Ordering columns for upserts: the record with the highest values is kept for each trade.
_RECENCY = ("sent_at", "message_id")


def publish_trade_records(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish each trade as JSON, then an end-of-stream marker, and return the topic's messages.

    Appends to `topic` if given; otherwise overwrites the warehouse's `published_trades` topic.
    """
    trades_df = InputTables(spark, input_dir).trades
    if topic is None:
        target_topic = overwrite_topic(
            Warehouse(spark, warehouse), "published_trades", trades_df
        )
    else:
        target_topic = open_topic(spark, topic)
        target_topic.publish(trades_df)
    return classify_messages(target_topic.messages())


def encode_stream(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    topic: str | None = None,
    lookup: str | None = None,
    date_field: str = "trade_date",
    files_per_increment: int = MAX_FILES_PER_TRIGGER,
    one_increment: bool = False,
) -> DataFrame:
    """Encode the topic's records with the frozen codebook and append them to `streamed_trades`.

    The first run freezes the codebook, loading it from the exported file `lookup` if given and
    fitting it on the trades otherwise. `date_field` is the message field holding the trade date.
    If `one_increment` is set, the job stops after one micro-batch and leaves the remaining
    messages for the next run.
    """
    inputs = InputTables(spark, input_dir)
    store = Warehouse(spark, warehouse)
    source_topic = _open_input_topic(
        inputs, topic, files_per_increment=files_per_increment
    )
    codebook = _get_or_fit_codebook(inputs, store, lookup)
    return consume_trades(source_topic, codebook, store, date_field, one_increment)


def decode_streamed_trades(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Decode `streamed_trades` with its codebook, running the stream first if the table is missing."""
    store = Warehouse(spark, warehouse)
    if not store.has(STREAMED_TRADES):
        encode_stream(spark, input_dir, store.root)
    decoded_df = codes.decode_trades(
        store.read(STREAMED_TRADES),
        store.read(get_codebook_table_name(STREAMED_TRADES)),
    )
    return decoded_df.select("message_id", "transaction_id", *codes.ENCODED_COLUMNS)


def consume_and_merge_stream(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    topic: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Encode the topic with the batch codebook and write batch and stream rows to `final_stocks`.

    If `warehouse` is given, it must contain `encoded_trades` and its codebook, or a newer
    `cleaned_trades` to rebuild them from. Each run ID replays the topic from the beginning, because
    the batch codebook may have been refitted since the previous run.
    """
    inputs = InputTables(spark, input_dir)
    store = Warehouse(spark, warehouse)
    if warehouse is None:
        encoding.store_encoded_trades(inputs, store)
    batch_df, codebook = encoding.read_or_refresh_encoded_trades(store)
    streamed_df = consume_trades(
        _open_input_topic(inputs, topic), codebook, Run(store, run_id).work
    )
    merged_df = union_batch_and_stream(batch_df, streamed_df)
    sorted_df = _sort_by_id(
        union_batch_and_stream(
            with_row_position(batch_df), with_row_position(streamed_df)
        )
    )
    write_tasks = [
        partial(encoding.store_with_codebook, store, FINAL_STOCKS, merged_df, codebook),
        partial(store.export_fact, FINAL_STOCKS, sorted_df),
    ]
    return run_concurrently(spark, write_tasks)[0]


def materialize_wide_stream(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Append wide records to `streamed_wide_trades`, encoding the labels found in the codebook.

    If `warehouse` is given, it must contain `first_seen_codebook`. Raises `EmptyStreamError` if the
    resulting table is empty.
    """
    inputs = InputTables(spark, input_dir)
    store = Warehouse(spark, warehouse)
    if warehouse is None:
        encoding.store_first_seen_codebook(inputs, store)
    read_codebook = partial(store.read, encoding.FIRST_SEEN_CODEBOOK)
    codebook = _get_or_create_table(
        store, get_codebook_table_name(STREAMED_WIDE_TRADES), read_codebook
    )
    streamed_df = consume_wide_trades(
        _open_input_topic(inputs, topic, "wide_trade_messages"), codebook, store
    )
    if streamed_df.isEmpty():
        raise EmptyStreamError("the topic of wide trades held no record")
    return streamed_df


def stream_upsert_trades(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Seed `current_trades` from the batch trades, then upsert the latest record per trade ID."""
    inputs = InputTables(spark, input_dir)
    store = Warehouse(spark, warehouse)
    table = UpsertTable(store, "current_trades", "transaction_id", _RECENCY)
    table.load_once(align_schema(inputs.trades, _CURRENT_TRADES))
    table.consume(align_schema(_read_trade_stream(inputs, topic), _CURRENT_TRADES))
    return store.read(table.name).drop("sent_at", KEY_RANGE)


def stream_market_indicators(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Maintain `market_indicators`: daily OHLC, volume and volume-weighted price per stock.

    Only the latest record for each trade counts, so an amendment can move a trade to another stock
    or day, or cancel it. The latest records and their aggregates are partitioned by ID range, and
    each micro-batch recomputes only the affected partitions.
    """
    inputs = InputTables(spark, input_dir)
    store = Warehouse(spark, warehouse)
    state_store = Warehouse(
        spark, store.path(f"{MARKET_INDICATORS}_ledger", "checkpoints")
    )
    records_df = align_schema(_read_trade_stream(inputs, topic), _PRICED_TRADES)
    latest_trades = UpsertTable(state_store, "trades", "transaction_id", _RECENCY)
    empty_trades_df = literal_table(spark, [], _PRICED_TRADES)
    empty_totals_df = monitors.aggregate_market_totals(
        empty_trades_df.withColumn(KEY_RANGE, F.col("transaction_id")), KEY_RANGE
    )

    def publish_indicators() -> DataFrame:
        totals_df = state_store.read_as("totals", empty_totals_df.schema)
        return store.replace(MARKET_INDICATORS, monitors.market_indicators(totals_df))

    def refresh_totals(affected_df: DataFrame) -> None:
        # Add a placeholder row per key range so that a partition is still overwritten when all of
        # its trades have been canceled.
        totals_df = union_by_name(
            monitors.aggregate_market_totals(affected_df, KEY_RANGE),
            affected_df.select(KEY_RANGE).distinct(),
        )
        state_store.replace_partitions(
            "totals", totals_df.repartition(KEY_RANGE), KEY_RANGE
        )
        publish_indicators()

    if not state_store.has("totals"):
        state_store.replace("totals", empty_totals_df, partition_by=KEY_RANGE)
    latest_trades.load_once(empty_trades_df)
    latest_trades.consume(records_df, refresh_totals)
    return (
        store.read(MARKET_INDICATORS)
        if store.has(MARKET_INDICATORS)
        else publish_indicators()
    )


def stream_sector_trends(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Incrementally update `sector_trends` (daily price and volume per sector) from the topic."""
    inputs = InputTables(spark, input_dir)
    store = Warehouse(spark, warehouse)
    trades_df = monitors.get_sector_trades(_read_trade_stream(inputs, topic))
    return update_report_incrementally(
        trades_df,
        store,
        "sector_trends",
        monitors.sector_totals,
        monitors.sector_trends,
    )


def stream_unseen_labels(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Track labels missing from the frozen codebook in `unseen_labels`, to signal when to refit."""
    inputs = InputTables(spark, input_dir)
    store = Warehouse(spark, warehouse)
    find_unseen = partial(
        monitors.unseen_labels, codebook=_get_or_fit_codebook(inputs, store)
    )
    labels_df = monitors.explode_labels(_read_trade_stream(inputs, topic))
    return update_report_incrementally(
        labels_df, store, "unseen_labels", monitors.sighting_totals, find_unseen
    )


def stream_anomaly_flags(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Append records over three standard deviations from the batch baselines to `flagged_trades`.

    Uses the stored baselines, fitting them first if they are missing.
    """
    store = Warehouse(spark, warehouse)

    def get_or_fit_baselines(table: str, fit: Callable[..., DataFrame]) -> DataFrame:
        return (
            store.read(table) if store.has(table) else fit(spark, input_dir, store.root)
        )

    ticker_baselines_df, account_baselines_df = run_concurrently(
        spark,
        [
            partial(
                get_or_fit_baselines, models.TICKER_BASELINES, models.ticker_price_stats
            ),
            partial(
                get_or_fit_baselines, models.ACCOUNT_BASELINES, models.account_baselines
            ),
        ],
    )
    records_df = _read_trade_stream(InputTables(spark, input_dir), topic)
    flagged_df = monitors.detect_anomalies(
        records_df, ticker_baselines_df, account_baselines_df
    )
    return append_stream(flagged_df, store, "flagged_trades")


def consume_trades(
    topic: Topic,
    codebook: DataFrame,
    warehouse: Warehouse,
    date_field: str = "trade_date",
    one_increment: bool = False,
) -> DataFrame:
    """Consume cleaned trades from a topic, encode them and append them to `streamed_trades`."""
    records_df = parse_records(
        topic.stream(), schemas.CLEANED_FACT, {"trade_date": date_field}
    )
    encoded_df = codes.encode_trades(records_df.drop("sent_at", "payload"), codebook)
    return append_stream(encoded_df, warehouse, STREAMED_TRADES, one_increment)


def consume_wide_trades(
    topic: Topic, codebook: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Consume wide trades from a topic into `streamed_wide_trades`, encoding known labels."""
    records_df = parse_records(topic.stream(), schemas.WIDE_FACT).drop(
        "sent_at", "payload"
    )
    encoded_df = codes.encode_wide_records(records_df, codebook)
    return append_stream(encoded_df, warehouse, STREAMED_WIDE_TRADES)


def union_batch_and_stream(batch: DataFrame, streamed: DataFrame) -> DataFrame:
    """Union batch and stream rows, tagging each with its `origin`. Duplicates are kept."""
    return union_by_name(
        batch.withColumn("origin", F.lit("batch")),
        streamed.drop("message_id").withColumn("origin", F.lit("stream")),
    )


def encode_and_merge(
    batch: DataFrame, streamed: DataFrame, codebook: DataFrame
) -> DataFrame:
    """Encode a stored batch, union it with stored, encoded stream rows and sort by trade ID."""
    encoded_df = codes.encode_trades(with_row_position(batch), codebook)
    return _sort_by_id(union_batch_and_stream(encoded_df, with_row_position(streamed)))


def _sort_by_id(merged_df: DataFrame) -> DataFrame:
    """Sort encoded rows by trade ID, packing codes for the shuffle. Requires `POSITION_COLUMN`."""
    packed_df, unpack = pack_integers(
        merged_df, without=["transaction_id", POSITION_COLUMN]
    )
    return unpack(sort_with_salt(packed_df, "transaction_id"))


def _open_input_topic(
    inputs: InputTables,
    topic_uri: str | None,
    table: str = "trade_messages",
    files_per_increment: int = MAX_FILES_PER_TRIGGER,
) -> Topic:
    if topic_uri is None:
        inputs.require(table)
    return open_topic(
        inputs.spark, topic_uri or inputs.path(table), files_per_increment
    )


def _read_trade_stream(inputs: InputTables, topic_uri: str | None) -> DataFrame:
    return parse_records(
        _open_input_topic(inputs, topic_uri).stream(), schemas.CLEANED_FACT
    )


def _get_or_create_table(
    warehouse: Warehouse, table: str, build: Callable[[], DataFrame]
) -> DataFrame:
    return (
        warehouse.read(table)
        if warehouse.has(table)
        else warehouse.replace(table, build())
    )


def _get_or_fit_codebook(
    inputs: InputTables, warehouse: Warehouse, lookup: str | None = None
) -> DataFrame:
    def build_codebook() -> DataFrame:
        if lookup is not None:
            return read_exported_codebook(inputs.spark, lookup)
        return fit_sorted(
            observed_labels(inputs, codes.LABEL_COLUMNS), codes.LABEL_COLUMNS
        )

    return _get_or_create_table(
        warehouse, get_codebook_table_name(STREAMED_TRADES), build_codebook
    )
