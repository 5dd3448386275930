"""Tests for topics and consumers: record parsing and idempotent restarts."""

import gzip
import json
import math
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import MALFORMED_PAYLOADS
from tests.support import (
    assert_matches_sql,
    publish_messages,
    get_physical_plan,
    rows,
    write_inputs,
)
from tradeloom.errors import EmptyStreamError, MissingTableError
from tradeloom.jobs import streams, streams_sql
from tradeloom.jobs.encoding import (
    encode_trades,
    first_seen_codebook,
    read_with_codebook,
)
from tradeloom.schemas import CLEANED_FACT, TRADES
from tradeloom.sources.files import read_csv
from tradeloom.sources.inputs import InputTables
from tradeloom.streaming.records import parse_records, to_payloads
from tradeloom.streaming.sinks import append_stream
from tradeloom.streaming.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_rows,
    open_topic,
)


def delete_last_commit(root):
    """Delete the latest checkpoint commit to simulate a crash between the write and the commit."""
    commits = [path for path in Path(root).rglob("commits/*") if path.name.isdigit()]
    last_commit = max(commits, key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_parses_only_complete_json_objects_with_integer_id(table):
    records_df = parse_records(
        table("payload string", MALFORMED_PAYLOADS), CLEANED_FACT
    ).drop("payload")
    assert rows(records_df) == [
        *((transaction_id, *[None] * 15) for transaction_id in (6, 15, 16, 17)),
        (18, None, None, "", *[None] * 12),
        (22, *[None] * 15),
        (23, None, None, '{"a":1}', *[None] * 12),
    ]


def test_payload_is_parsed_once(spark, sample):
    records_df = parse_records(
        InputTables(spark, sample).table("trade_messages"), CLEANED_FACT
    )
    assert get_physical_plan(records_df.filter("quantity > 5")).count("from_json") == 1


def test_payload_round_trip_is_lossless(table):
    schema = "transaction_id bigint, d date, text string, x double, flag boolean"
    input_rows = [
        (2**63 - 1, date(1, 1, 1), ' "}\n\\ é😀', 0.1 + 0.2, True),
        (-(2**63), date(9999, 12, 31), "", 5e-324, False),
        (0, None, None, -math.inf, None),
    ]
    df = table(schema, input_rows)
    assert rows(parse_records(to_payloads(df), df.schema).drop("payload")) == rows(df)


@pytest.mark.parametrize("inputs", ["awkward", "empty"])
def test_publishes_all_trades_followed_by_one_eos_marker(
    spark, request, inputs, warehouse
):
    input_dir = request.getfixturevalue(inputs)
    streams.publish_trade_records(spark, input_dir, warehouse.root)
    eos_marker, *records = rows(
        streams.publish_trade_records(spark, input_dir, warehouse.root)
    )
    assert (*eos_marker[:2], json.loads(eos_marker[2])) == ("end", None, {"EOS": True})

    trades = [
        dict(zip(TRADES.names, row))
        for row in rows(InputTables(spark, input_dir).trades)
    ]
    json_trades = json.loads(json.dumps(trades, default=str))
    expected = [("record", trade["transaction_id"], trade) for trade in json_trades]
    assert [
        (kind, key, json.loads(payload)) for kind, key, payload in records
    ] == expected
    assert rows(warehouse.read("published_trades"))[-1][2] == eos_marker[2]


def test_topic_is_read_in_micro_batches_past_earlier_eos_markers(
    spark, table, tmp_path, warehouse
):
    topic = FolderTopic(spark, str(tmp_path / "topic"), files_per_increment=1)
    for ids in ([1, 2], [3]):
        topic.publish(table("transaction_id bigint", ids).coalesce(1))
    records_df = parse_records(topic.stream(), TRADES).select(
        "message_id", "transaction_id"
    )
    assert [row[1] for row in rows(append_stream(records_df, warehouse, "ids"))] == [
        1,
        2,
        3,
    ]
    assert len([*Path(warehouse.root).rglob("commits/[0-9]*")]) == 4


@pytest.mark.parametrize(
    "name",
    [
        "encode_stream",
        "materialize_wide_stream",
        "stream_upsert_trades",
        "stream_market_indicators",
        "stream_sector_trends",
        "stream_unseen_labels",
        "stream_anomaly_flags",
    ],
)
def test_output_is_unaffected_by_late_data_crash_recovery_and_changed_inputs(
    spark, awkward, empty, tmp_path, warehouse, name
):
    source_table = "wide_trade_messages" if "wide" in name else "trade_messages"
    messages = pq.read_table(Path(awkward, f"{source_table}.parquet"))
    job = getattr(streams, name)
    topic = tmp_path / "topic"
    topic.mkdir()
    if "wide" in name:
        first_seen_codebook(spark, awkward, warehouse.root)

    pq.write_table(messages.slice(60), topic / "newer.parquet")
    job(spark, awkward, warehouse.root, str(topic))
    delete_last_commit(warehouse.root)
    pq.write_table(messages.slice(0, 60), topic / "older.parquet")
    os.utime(topic / "older.parquet", (1e9, 1e9))
    resumed_df = job(spark, empty, warehouse.root, str(topic))
    assert_matches_sql(resumed_df, getattr(streams_sql, name.upper()), awkward)


def test_consumer_supports_single_micro_batch_and_initial_lookup_file(
    spark, tmp_path, warehouse
):
    topic = tmp_path / "topic"
    lookup_path = tmp_path / "lookup.json"
    for transaction_id, ticker in enumerate(["AAA", "NEW"]):
        publish_messages(
            topic,
            {
                "transaction_id": transaction_id,
                "timestamp": "2026-01-02",
                "stock_ticker": ticker,
            },
        )
    options = {
        "lookup": str(lookup_path),
        "date_field": "timestamp",
        "files_per_increment": 1,
    }

    def consume(**kwargs):
        encoded_df = streams.encode_stream(
            spark, "no inputs", warehouse.root, str(topic), **options, **kwargs
        )
        return rows(encoded_df.select("trade_date", "stock_ticker"))

    with pytest.raises(MissingTableError, match="lookup.json"):
        consume()
    lookup_path.write_text('{"stock_ticker": {"7": "AAA"}}')
    assert len(consume(one_increment=True)) == 1
    assert (
        consume()
        == consume(one_increment=True)
        == [(date(2026, 1, 2), -1), (date(2026, 1, 2), 7)]
    )


def test_sector_trends_deduplication_state_stores_only_payload_digests(
    spark, tmp_path, warehouse
):
    trade = {
        "transaction_id": 1,
        "trade_date": "2026-01-02",
        "stock_sector": "A",
        "quantity": 5,
    }
    for records in ([trade] * 3, [trade, trade | {"quantity": 2, "stock_price": 4.0}]):
        topic = publish_messages(tmp_path / "topic", *records)
        trends_df = streams.stream_sector_trends(
            spark, "no inputs", warehouse.root, topic
        )
    assert rows(trends_df) == [(date(2026, 1, 2), "A", 2, 4.0, 7)]
    state_df = spark.read.format("statestore").load(
        warehouse.path("sector_trends", "checkpoints")
    )
    assert [len(row.key.digest) for row in state_df.collect()] == [16, 16]
    assert "quantity" not in state_df.schema.simpleString()


def test_merge_requires_batch_table_and_exports_in_id_order(spark, awkward, warehouse):
    with pytest.raises(MissingTableError, match="encoded_trades"):
        streams.consume_and_merge_stream(spark, awkward, warehouse.root)

    encode_trades(spark, awkward, warehouse.root)
    streams.consume_and_merge_stream(spark, awkward, warehouse.root, run_id="monday")
    delete_last_commit(warehouse.root)
    merged_df = streams.consume_and_merge_stream(
        spark, awkward, warehouse.root, run_id="monday"
    )
    assert_matches_sql(merged_df, streams_sql.CONSUME_AND_MERGE_STREAM, awkward)
    _, codebook_df = read_with_codebook(warehouse, "final_stocks")
    assert rows(codebook_df) == rows(warehouse.read("encoded_trades_codebook"))

    part_files = sorted(Path(warehouse.csv_path("final_stocks")).glob("part-*"))
    ids = [
        int(line.split(",")[0])
        for part in part_files
        for line in part.read_text().splitlines()[1:]
    ]
    assert ids == [key for (key,) in rows(merged_df.select("transaction_id"))]


def test_large_merge_is_exported_compressed_in_id_order(
    spark, awkward, warehouse, monkeypatch
):
    encode_trades(spark, awkward, warehouse.root)
    monkeypatch.setattr("tradeloom.operators.sizing.SINGLE_TASK_BYTES", 0)
    merged_df = streams.consume_and_merge_stream(spark, awkward, warehouse.root)
    export_path = warehouse.csv_path("final_stocks")
    part_contents = [
        gzip.decompress(part.read_bytes())
        for part in sorted(Path(export_path).glob("part-*"))
    ]
    ids = [
        int(line.split(b",")[0])
        for content in part_contents
        for line in content.splitlines()[1:]
    ]
    assert ids == [key for (key,) in rows(merged_df.select("transaction_id"))]
    assert rows(read_csv(spark, export_path, merged_df.schema)) == rows(merged_df)


def test_wide_stream_requires_stored_codebook(spark, awkward, warehouse):
    with pytest.raises(MissingTableError, match="first_seen_codebook"):
        streams.materialize_wide_stream(spark, awkward, warehouse.root)


def test_wide_stream_with_only_eos_markers_raises(spark, tmp_path):
    eos_marker = {"message_id": 1, "sent_at": datetime.now(UTC), "payload": '"EOS"'}
    with pytest.raises(EmptyStreamError):
        streams.materialize_wide_stream(
            spark, write_inputs(tmp_path, wide_trade_messages=[eos_marker])
        )


@pytest.mark.parametrize(
    "name",
    [
        "encode_stream",
        "stream_sector_trends",
        "stream_upsert_trades",
        "stream_market_indicators",
    ],
)
def test_empty_topic_returns_empty_table(spark, empty, tmp_path, name):
    assert getattr(streams, name)(spark, empty, topic=str(tmp_path)).count() == 0


def test_kafka_url_parsing_and_row_conversion(spark, table):
    topic = open_topic(
        spark, "kafka://one:9092,two:9092/trades?maxOffsetsPerTrigger=100"
    )
    options = {"maxOffsetsPerTrigger": "100"}
    assert topic == KafkaTopic(spark, "one:9092,two:9092", "trades", options)

    now = datetime.now(UTC)
    kafka_rows = [(0, 0, now, "é".encode()), (1, 0, now, None), (0, 1, now, b"{}")]
    messages_df = from_kafka_rows(
        table(
            "partition int, offset bigint, timestamp timestamp, value binary",
            kafka_rows,
        )
    )
    assert rows(messages_df) == [(0, now, "é"), (1, now, None), (65536, now, "{}")]
