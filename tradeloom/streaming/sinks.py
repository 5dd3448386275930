"""Streaming sinks that write to the warehouse.

Each call processes the messages available in the topic in micro-batches and then returns. Progress
is checkpointed in `<warehouse>/checkpoints/<table>`, so the next call resumes from there, even
after a crash, with exactly-once semantics.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.operators.reshape import literal_table
from tradeloom.operators.sizing import get_shuffle_partitions
from tradeloom.session import session_settings
from tradeloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# With this interval, a query runs one micro-batch immediately and then idles until it is stopped.
_ONE_SHOT_TRIGGER_INTERVAL = "36500 days"
_POLL_INTERVAL_SECONDS = 0.1


def run_streaming_query(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    table: str,
    settings: Mapping[str, str] | None = None,
    one_increment: bool = False,
) -> None:
    """Run a query from the checkpoint of `table` over all available data, or for one micro-batch."""
    checkpoint_dir = warehouse.path(table, "checkpoints")
    trigger = (
        {"processingTime": _ONE_SHOT_TRIGGER_INTERVAL}
        if one_increment
        else {"availableNow": True}
    )
    # A query copies the session configuration when it starts.
    with session_settings(warehouse.spark, settings or {}):
        query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
    try:
        while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
            if one_increment and query.status["message"].startswith("Waiting"):
                break
    finally:
        query.stop()
    for progress in query.recentProgress:
        log.info(
            "%s: %d messages in increment %d",
            table,
            progress.numInputRows,
            progress.batchId,
        )


def append_stream(
    stream: DataFrame, warehouse: Warehouse, table: str, one_increment: bool = False
) -> DataFrame:
    """Append a stream to a table and return the full table."""
    writer = stream.writeStream.format("parquet").option("path", warehouse.path(table))
    run_streaming_query(writer, warehouse, table, one_increment=one_increment)
    return warehouse.read_as(table, stream.schema)


def update_report_incrementally(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge each micro-batch into running totals, then overwrite and return the report table.

    `aggregate_fn` aggregates rows and must also accept its own output; `report_fn` builds the
    report from the totals. The totals alternate between two tables, so a replayed micro-batch finds
    the previous batch's totals intact. Any streaming state is stored off-heap in RocksDB, unless
    the session configures its own state store provider.
    """
    totals_store = Warehouse(
        warehouse.spark, warehouse.path(f"{table}_totals", "checkpoints")
    )
    empty_totals = aggregate_fn(literal_table(warehouse.spark, [], stream.schema))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_table, current_table = (
            ("even", "odd") if batch_id % 2 else ("odd", "even")
        )
        totals = aggregate_fn(batch_df)
        if batch_id:
            totals = aggregate_fn(
                totals.unionByName(totals_store.read_as(previous_table, totals.schema))
            )
        warehouse.replace(table, report_fn(totals_store.replace(current_table, totals)))

    state_settings = {
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(stream)),
        _STATE_STORE_SETTING: warehouse.spark.conf.get(
            _STATE_STORE_SETTING, _ROCKSDB_PROVIDER
        ),
    }
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    run_streaming_query(writer, warehouse, table, state_settings)
    if not warehouse.has(table):
        return warehouse.replace(table, report_fn(empty_totals))
    return warehouse.read_as(table, report_fn(empty_totals).schema)
