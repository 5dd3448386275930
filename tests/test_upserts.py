"""Tests for streaming upserts that rewrite only the affected key-range partitions."""

import math
from datetime import date
from pathlib import Path

import pytest

from tests.support import publish_messages, rows, write_inputs
from tradeloom.jobs import streams
from tradeloom.jobs.analyst import run_select
from tradeloom.sources import storage
from tradeloom.sources.warehouse import Warehouse
from tradeloom.streaming import upsert


@pytest.fixture(autouse=True)
def ranges_of_sixteen_ids(monkeypatch):
    monkeypatch.setattr(upsert, "ROWS_PER_RANGE", 10)


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, warehouse):
    trades = [{"transaction_id": trade_id, "quantity": 1} for trade_id in range(48)]
    input_dir = write_inputs(tmp_path / "inputs", trades=trades)
    topic = tmp_path / "topic"

    def publish_and_consume(*records, sent_at):
        publish_messages(topic, *records, sent_at=sent_at)
        streams.stream_upsert_trades(spark, input_dir, warehouse.root, str(topic))
        return set(Path(warehouse.path("current_trades")).glob("*/part-*"))

    before = publish_and_consume({"transaction_id": 20, "quantity": 2}, sent_at=5)
    after = publish_and_consume(
        {"transaction_id": 20, "quantity": 9}, {"transaction_id": 50}, sent_at=4
    )
    assert {path.parent.name for path in before ^ after} == {
        "key_range=1",
        "key_range=3",
    }
    sql = "SELECT count(*), sum(quantity), count(message_id) FROM current_trades"
    assert rows(run_select(spark, input_dir, sql, warehouse.root)) == [(49, 49, 2)]


@pytest.mark.parametrize("moves_before_the_stop", [1, 3, 4])
def test_upsert_recovers_from_crash_between_partition_moves(
    table, warehouse, monkeypatch, moves_before_the_stop
):
    def open_upsert_table():
        return upsert.UpsertTable(
            Warehouse(warehouse.spark, warehouse.root), "things", "id", ["at"]
        )

    open_upsert_table().load_once(
        table("id bigint, at int", [(key, None) for key in range(32)])
    )
    updates_df = table("id bigint, at int", [(1, 7), (17, 7)])
    remaining_moves = [0] * moves_before_the_stop
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            "tradeloom.sources.warehouse.move",
            lambda *args: remaining_moves.pop() or storage.move(*args),
        )
        open_upsert_table().upsert(updates_df)
    open_upsert_table().upsert(updates_df)
    expected = [(key, 7 if key in (1, 17) else None) for key in range(32)]
    assert rows(warehouse.read("things").select("id", "at")) == expected


def test_market_indicators_reflect_amended_and_cancelled_trades(
    spark, tmp_path, warehouse
):
    def make_trade(trade_id, price, quantity, ticker="A"):
        fields = {
            "transaction_id": trade_id,
            "stock_price": math.log(price),
            "quantity": quantity,
        }
        return fields | {"stock_ticker": ticker, "trade_date": "2026-01-02"}

    def publish_and_consume(*records, sent_at):
        topic = publish_messages(tmp_path / "topic", *records, sent_at=sent_at)
        actual = rows(
            streams.stream_market_indicators(spark, "no inputs", warehouse.root, topic)
        )
        assert actual == rows(warehouse.read("market_indicators"))
        assert all(row[1] == date(2026, 1, 2) for row in actual)
        return {row[0]: pytest.approx(row[2:]) for row in actual}

    initial = publish_and_consume(
        make_trade(40, 20, 1),
        make_trade(1, 10, 1),
        make_trade(2, 50, 2),
        make_trade(20, 5, 4),
        sent_at=5,
    )
    assert initial == {"A": (10, 50, 5, 20, 4, 8, 150 / 8)}
    amended = publish_and_consume(
        make_trade(40, 20, 0), make_trade(2, 1e308, 9, "B"), sent_at=6
    )
    assert amended == {"A": (10, 10, 5, 5, 2, 5, 6), "B": (*[1e308] * 4, 1, 9, 1e308)}
    assert publish_and_consume(make_trade(40, 20, 1), sent_at=4)["A"] == (
        10,
        10,
        5,
        5,
        2,
        5,
        6,
    )
