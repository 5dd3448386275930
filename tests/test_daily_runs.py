"""Tests for the output tables and crash recovery of multi-stage jobs."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import HEADER
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    rows,
    run_sql,
    write_inputs,
)
from tradeloom.errors import MissingColumnError, MissingTableError, VerificationError
from tradeloom.jobs import cleaning_sql, daily, daily_sql, wide, wide_sql
from tradeloom.jobs.analytics import run_trade_analytics
from tradeloom.jobs.analytics_sql import ANALYTICS_TABLES
from tradeloom.jobs.cleaning import clean_and_integrate_trades
from tradeloom.jobs.dashboard import prepare_dashboard_reports
from tradeloom.jobs.dashboard_sql import REPORT_TABLES
from tradeloom.jobs.encoding import read_with_codebook
from tradeloom.jobs.encoding_sql import ENCODE_TRADES
from tradeloom.jobs.incremental import incremental_warehouse_run
from tradeloom.jobs.incremental_sql import INCREMENTAL_WAREHOUSE_RUN
from tradeloom.jobs.runs import Run
from tradeloom.schemas import CLEANED_FACT
from tradeloom.sources import storage
from tradeloom.sources.files import read_csv


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException so retry logic cannot catch it."""


def assert_tables_match(warehouse, sql_by_table, input_dir):
    for name, statement in sql_by_table.items():
        stored_df = warehouse.read(name).drop("trade_month")
        assert_tables_equal(stored_df.toArrow(), run_sql(statement, input_dir))


def run_with_crash_in_each_stage(job, monkeypatch):
    """Crash each stage once, just before its completion marker is written, and restart the job."""
    attempts = Counter()

    def crash_or_write_marker(spark, marker):
        attempts[Path(marker).name] += 1
        if attempts[Path(marker).name] == 1:
            raise SimulatedCrash
        storage.touch(spark, marker)

    monkeypatch.setattr("tradeloom.jobs.runs.touch", crash_or_write_marker)
    while True:
        try:
            return job(), attempts
        except SimulatedCrash:
            continue


def test_daily_run_resumes_after_crash_in_each_stage(
    spark, awkward, warehouse, monkeypatch
):
    totals, attempts = run_with_crash_in_each_stage(
        lambda: daily.daily_warehouse_run(
            spark, awkward, warehouse.root, "2026-02-03T04:00/1"
        ),
        monkeypatch,
    )
    assert len(attempts) == 10
    assert set(attempts.values()) == {2}
    assert_matches_sql(totals, daily_sql.DAILY_WAREHOUSE_RUN, awkward)
    fact_sql = {"cleaned_trades": cleaning_sql.CLEAN_AND_INTEGRATE_TRADES}
    assert_tables_match(warehouse, fact_sql | ANALYTICS_TABLES | REPORT_TABLES, awkward)
    assert warehouse.has("lookup_master_encoding")


def test_next_run_overwrites_tables_and_appends_to_query_log(
    spark, awkward, sample, warehouse
):
    daily.daily_warehouse_run(spark, awkward, warehouse.root, "monday")
    actual = set(
        rows(daily.daily_warehouse_run(spark, sample, warehouse.root, "tuesday"))
    )
    single_run = set(rows(run_sql(daily_sql.DAILY_WAREHOUSE_RUN, sample)))
    ((table_name, row_count, *_),) = single_run - actual
    assert actual - single_run == {(table_name, row_count + 2, None, None)}
    assert table_name == "agent_query_results"


def test_wide_run_resumes_after_crash_in_each_stage(
    spark, awkward, warehouse, monkeypatch
):
    manifest, attempts = run_with_crash_in_each_stage(
        lambda: wide.wide_warehouse_run(spark, awkward, warehouse.root, "monday"),
        monkeypatch,
    )
    assert set(attempts.values()) == {2}
    assert_matches_sql(manifest, wide_sql.WIDE_WAREHOUSE_RUN, awkward)
    drill_down_sql = {"visualization_main_data": cleaning_sql.INTEGRATE_WIDE}
    assert_tables_match(
        warehouse, drill_down_sql | wide_sql.WIDE_REPORT_TABLES, awkward
    )
    for name, source in wide_sql.REPUBLISHED_SOURCES.items():
        expected = run_sql(ANALYTICS_TABLES[source], awkward)
        renames = {"stock_sector": "sector", "stock_liquidity_tier": "liquidity_tier"}
        expected = expected.rename_columns(
            [renames.get(c, c) for c in expected.column_names]
        )
        assert_tables_equal(warehouse.read(name).toArrow(), expected)
    assert (
        warehouse.read("final_stocks").select("transaction_id").distinct().count()
        == 401 // 20
    )


@pytest.mark.parametrize(("inputs", "streamed"), [("awkward", 401 // 20), ("empty", 0)])
def test_streaming_preserves_trades(spark, request, warehouse, inputs, streamed):
    input_dir = request.getfixturevalue(inputs)
    final_df = daily.build_final_stocks(spark, input_dir, warehouse.root)
    assert_matches_sql(final_df.drop("origin"), ENCODE_TRADES, input_dir)
    origins = rows(final_df.select("transaction_id", "origin").distinct())
    assert len(dict(origins)) == len(origins)
    assert Counter(origin for _, origin in origins)["stream"] == streamed

    assert read_with_codebook(warehouse, "final_stocks")[1].count() >= 4

    parts = sorted(Path(warehouse.path("final_stocks")).glob("part-*"))
    ids = [
        key
        for part in parts
        for key in pq.read_table(part)["transaction_id"].to_pylist()
    ]
    assert ids == sorted(ids)


def test_stream_only_labels_are_encoded_as_unseen(spark, tmp_path):
    trades = [
        {"transaction_id": number, "stock_ticker": f"T{number:02}"}
        for number in range(40)
    ]
    final_df = daily.build_final_stocks(spark, write_inputs(tmp_path, trades=trades))
    encoded_rows = rows(final_df.select("origin", "transaction_id", "stock_ticker"))
    assert [code for _, _, code in encoded_rows] == [*range(38), -1, -1]


def test_dropped_trades_fail_run_before_publishing(
    spark, awkward, warehouse, monkeypatch
):
    merge = daily.encode_and_merge
    monkeypatch.setattr(
        daily, "encode_and_merge", lambda a, b, codes: merge(a, b.limit(3), codes)
    )
    with pytest.raises(VerificationError, match="lost or doubled"):
        daily.daily_warehouse_run(spark, awkward, warehouse.root)
    output_prefixes = ("final_", "spark_", "viz_", "lookup_", "agent_")
    assert [
        name for name in warehouse.table_names() if name.startswith(output_prefixes)
    ] == []


def test_dashboard_refresh_uses_latest_load(spark, tmp_path, warehouse):
    old_dir, new_dir = (
        write_inputs(
            tmp_path / name,
            trades=[{"transaction_id": 1, "stock_ticker": name}] * copies,
        )
        for name, copies in (("OLD", 1), ("NEW", 3))
    )
    prepare_dashboard_reports(spark, old_dir, warehouse.root)
    clean_and_integrate_trades(spark, new_dir, warehouse.root)
    prepare_dashboard_reports(spark, old_dir, warehouse.root)
    assert rows(warehouse.read("viz_trading_volume_by_ticker")) == [("NEW", 0, 3)]


def test_incremental_run_resumes_after_crash_in_each_stage(
    spark, awkward, warehouse, monkeypatch
):
    final_df, attempts = run_with_crash_in_each_stage(
        lambda: incremental_warehouse_run(spark, awkward, warehouse.root, increments=1),
        monkeypatch,
    )
    assert (len(attempts), set(attempts.values())) == (8, {2})
    assert_matches_sql(final_df, INCREMENTAL_WAREHOUSE_RUN, awkward)
    assert warehouse.read("quarantined_lines").count() == 16


def test_incremental_run_reuses_caps_and_codebook_and_updates_reports(
    spark, tmp_path, warehouse
):
    day, lines = date(2026, 1, 2), []
    base_trade = {"trade_date": day, "stock_ticker": "AAA", "quantity": 1}
    trades = [
        base_trade | {"transaction_id": n, "average_trade_size": 10.0 * n}
        for n in (1, 2)
    ]

    def ingest_file(name, *csv_lines):
        numbered = enumerate([HEADER, *csv_lines], start=1)
        lines.extend(
            {"file_name": name, "line_number": n, "line_text": t} for n, t in numbered
        )
        quotes = [{"price_date": day, "aaa": 3.0}]
        tables = {
            "trades": trades,
            "daily_trade_prices": quotes,
            "trade_file_lines": lines,
        }
        final_df = incremental_warehouse_run(
            spark, write_inputs(tmp_path / name, **tables), warehouse.root
        )
        cols = (
            "trade_date",
            "stock_ticker",
            "average_trade_size",
            "total_trade_amount",
            "origin",
        )
        return rows(final_df.select("transaction_id", *cols))

    ingest_file("monday", "3,2026-01-02,,AAA,,5,99,", "not a trade")
    trades.clear()
    assert ingest_file("tuesday", "1,2026-02-03,,AA,,7,0,") == [
        (1, day, 0, 10, 3, "batch"),
        (1, date(2026, 2, 3), -1, 10, None, "stream"),
        (2, day, 0, 20, 3, "batch"),
        (3, day, 0, 20, 15, "stream"),
    ]
    assert rows(warehouse.read("viz_trading_volume_by_ticker")) == [
        ("AA", 7, 1),
        ("AAA", 7, 3),
    ]
    assert warehouse.partitions("cleaned_trades") == ["2026-01-01", "2026-02-01"]
    assert [row[2] for row in rows(warehouse.read("quarantined_lines"))] == [
        "not a trade"
    ]

    Path(warehouse.csv_path("master_encoding_lookup")).rename(tmp_path / "mislaid")
    with pytest.raises(MissingTableError, match="master_encoding_lookup"):
        ingest_file("wednesday", "4,,,,,,,")
    mismatched_codebook = warehouse.read("final_stocks_codebook").replace("AAA", "AA")
    warehouse.export_csv("master_encoding_lookup", mismatched_codebook)
    with pytest.raises(VerificationError, match="other codes"):
        ingest_file("thursday")
    assert warehouse.read("cleaned_trades").count() == 4


def test_missing_input_fails_before_any_write(spark, tmp_path, warehouse):
    input_dir = write_inputs(tmp_path / "inputs")
    Path(input_dir, "analyst_queries.parquet").unlink()
    with pytest.raises(MissingTableError, match="analyst_queries"):
        daily.daily_warehouse_run(spark, input_dir, warehouse.root)
    assert warehouse.table_names() == []


def test_stage_is_retried_once_and_skipped_when_complete(warehouse):
    calls = []

    def fail_three_times():
        calls.append(len(calls))
        if len(calls) <= 3:
            raise OSError("storage is away")

    with pytest.raises(OSError, match="storage is away"):
        Run(warehouse, "a").stage("load", fail_three_times)
    assert len(calls) == 2
    for _ in range(2):
        Run(warehouse, "a").stage("load", fail_three_times)
    assert len(calls) == 4


def test_similar_run_ids_get_distinct_work_directories(warehouse):
    assert (
        len({Run(warehouse, run_id).work.root for run_id in ("a/b", "a:b", "../a b")})
        == 3
    )


def test_cleaning_logs_null_counts_and_exports_fact_table(
    spark, awkward, warehouse, caplog
):
    caplog.set_level("INFO", "tradeloom")
    fact = clean_and_integrate_trades(spark, awkward, warehouse.root)
    assert rows(
        read_csv(spark, warehouse.csv_path("cleaned_trades"), CLEANED_FACT)
    ) == rows(fact)
    filled = run_sql(cleaning_sql.CLEAN_MISSING_PRICES, awkward)
    before = sum(
        run_sql(cleaning_sql.IMPUTATION_AUDIT, awkward)["null_count"].to_pylist()
    )
    assert (
        f"{before} before filling, {filled['stock_price'].null_count} after"
        in caplog.text
    )


def test_daily_run_compresses_large_fact_table(spark, awkward, warehouse, monkeypatch):
    monkeypatch.setattr("tradeloom.operators.sizing.SINGLE_TASK_BYTES", 0)
    daily.daily_warehouse_run(spark, awkward, warehouse.root)
    export_path = warehouse.csv_path("cleaned_trades")
    assert {part.suffix for part in Path(export_path).glob("part-*")} == {".gz"}
    exported_df = read_csv(spark, export_path, CLEANED_FACT)
    assert_matches_sql(exported_df, cleaning_sql.CLEAN_AND_INTEGRATE_TRADES, awkward)
    parts = Path(warehouse.path("final_stocks")).glob("part-*")
    assert {part.suffixes[-2] for part in parts} == {".zstd"}


def test_reports_decode_labels_from_encoded_fact_table(spark, awkward, warehouse):
    prepare_dashboard_reports(spark, awkward, warehouse.root)
    assert_tables_match(warehouse, REPORT_TABLES, awkward)
    assert warehouse.read("viz_metadata").columns[-2:] == ["description", "created_at"]


def test_analytics_validates_stored_fact_table_schema(spark, table, empty, warehouse):
    warehouse.replace("cleaned_trades", table("transaction_id bigint", [1]))
    with pytest.raises(MissingColumnError, match="cleaned_trades"):
        run_trade_analytics(spark, empty, warehouse.root)
