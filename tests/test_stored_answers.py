"""Tests for queries and dashboards served from a loaded warehouse without the raw inputs."""

import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, get_physical_plan, rows, collect_tuples
from tradeloom.cli import find_module_jobs
from tradeloom.jobs import analyst, analyst_sql, questions, serving, serving_sql
from tradeloom.jobs.analytics import run_trade_analytics
from tradeloom.jobs.dashboard import prepare_dashboard_reports
from tradeloom.sources.warehouse import Warehouse

MISSING_INPUT_DIR = "no such folder"


@pytest.fixture(scope="module")
def loaded(spark, awkward, tmp_path_factory):
    warehouse_root = str(tmp_path_factory.mktemp("loaded"))
    run_trade_analytics(spark, awkward, warehouse_root)
    prepare_dashboard_reports(
        spark, MISSING_INPUT_DIR, warehouse_root, created_at="2026-02-03T04:05:06Z"
    )
    return warehouse_root


@pytest.mark.parametrize("name", find_module_jobs(questions))
def test_warehouse_results_match_raw_input_results(spark, awkward, loaded, name):
    job = getattr(questions, name)
    actual_df = job(spark, MISSING_INPUT_DIR, warehouse=loaded)
    expected_df = job(spark, awkward)
    assert actual_df.dtypes == expected_df.dtypes
    assert rows(actual_df) == [pytest.approx(row) for row in rows(expected_df)]


def test_last_month_query_prunes_to_two_partitions(spark, loaded):
    plan = get_physical_plan(
        questions.sector_volume_last_month(spark, MISSING_INPUT_DIR, warehouse=loaded)
    )
    assert re.search(r"PartitionFilters: .*>= 2026-01-01.*<= 2026-02-01", plan)


def test_predefined_queries_are_logged_once_and_modify_no_other_table(
    spark, awkward, loaded
):
    paths_before = set(Path(loaded, "tables").rglob("*"))
    for _ in range(2):
        answers_df = analyst.answer_standing_questions(
            spark, MISSING_INPUT_DIR, loaded, "monday"
        )
    assert_matches_sql(answers_df, analyst_sql.ANSWER_STANDING_QUESTIONS, awkward)
    changed_paths = paths_before ^ set(Path(loaded, "tables").rglob("*"))
    assert all("agent_query_results" in path.parts for path in changed_paths)
    log_df = (
        Warehouse(spark, loaded)
        .read("agent_query_results")
        .select("query_number", "status")
    )
    assert rows(log_df) == [(query_number, "success") for query_number in range(1, 16)]


def test_query_with_missing_table_does_not_block_other_queries(spark, table, warehouse):
    warehouse.replace("spark_analytics_3", table("transaction_count bigint", [2, 3]))
    answers_df = analyst.answer_standing_questions(
        spark, MISSING_INPUT_DIR, warehouse.root
    )
    assert rows(answers_df) == [(4, None, 5)]
    status_counts_df = warehouse.read("agent_query_results").groupBy("status").count()
    assert rows(status_counts_df) == [("failed", 14), ("success", 1)]


def test_dashboard_filters_apply_only_to_relevant_reports(spark, loaded):
    def get_dashboard_rows(**filters):
        return rows(
            serving.serve_dashboard(spark, MISSING_INPUT_DIR, loaded, **filters)
        )

    all_rows = get_dashboard_rows(sector="All", transaction_type="All")
    assert {row[-1] for row in all_rows} == {datetime(2026, 2, 3, 4, 5, 6, tzinfo=UTC)}
    report_predicates = {
        1: lambda ticker, _: ticker == "CCC",
        2: lambda day, sector: "2026-01-05" <= day <= "2026-01-20"
        and sector == "Énergie",
        3: lambda transaction_type, _: transaction_type == "SELL",
        6: lambda _, account_type: account_type == "Retail",
        7: lambda sector, _: sector == "Énergie",
    }
    date_range = {"start": "2026-01-05", "end": "2026-01-20"}
    filtered_rows = get_dashboard_rows(
        ticker="CCC",
        sector="Énergie",
        transaction_type="SELL",
        account_type="Retail",
        **date_range
    )
    assert filtered_rows == [
        r
        for r in all_rows
        if r[0] not in report_predicates or report_predicates[r[0]](*r[1:3])
    ]
    assert {row[0] for row in filtered_rows} == set(range(1, 9))


def test_dashboard_logs_missing_report_and_serves_the_rest(
    spark, table, warehouse, caplog
):
    buy_sell_df = table(
        "transaction_type string, total_volume bigint, avg_price double",
        [("BUY", 3, None)],
    )
    warehouse.replace("viz_buy_vs_sell_transactions", buy_sell_df)
    assert rows(serving.serve_dashboard(spark, MISSING_INPUT_DIR, warehouse.root)) == [
        (3, "BUY", None, "avg_price", None, None),
        (3, "BUY", None, "total_volume", 3, None),
    ]
    assert "viz_trading_activity_by_day is missing" in caplog.text


def test_recent_trades_limit_is_exact_with_ties_and_duplicates(spark, table, warehouse):
    tied_rows = [(1, 5, origin) for origin in (None, "b", "b", "a")]
    input_rows = [(9, None, "a"), *tied_rows, (2, 5, "z"), (3, 4, "a")]
    warehouse.replace(
        "final_stocks",
        table("transaction_id int, trade_date int, origin string", input_rows),
    )
    recent_df = serving.recent_trades(spark, MISSING_INPUT_DIR, warehouse.root, count=3)
    assert collect_tuples(recent_df) == [(2, 5, "z"), (1, 5, "a"), (1, 5, "b")]


def test_recent_trades_load_writes_compressed_export(
    spark, awkward, warehouse, monkeypatch
):
    monkeypatch.setattr("tradeloom.operators.sizing.SINGLE_TASK_BYTES", 0)
    monkeypatch.setattr(
        "tradeloom.sources.warehouse.scratch_folder", lambda _: warehouse.root
    )
    assert_matches_sql(
        serving.recent_trades(spark, awkward), serving_sql.RECENT_TRADES, awkward
    )
    part_files = Path(warehouse.csv_path("final_stocks")).glob("part-*")
    assert {part.suffix for part in part_files} == {".gz"}
