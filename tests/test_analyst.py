"""Tests for running LLM-generated SQL. All questions, responses and malicious SQL are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from tests.support import rows, run_sql, write_inputs
from tradeloom.errors import RejectedStatementError
from tradeloom.jobs import analyst
from tradeloom.plans.adhoc import clean_sql, measure
from tradeloom.sources.run_logs import read_run_logs

TRADES = [{"transaction_id": number, "quantity": number} for number in range(30)]

ACCEPTED_QUERIES = {
    "```sql\nselect * FROM trades;\n```": 30,
    "-- first\nWITH t AS (SELECT * FROM trades) SELECT count(*) FROM t; -- last": 1,
    "(SELECT 1) UNION (SELECT 2)": 2,
    "SELECT * FROM trades WHERE stock_ticker = 'x; DROP VIEW trades using ScriptTransformation'": 0,
    "SELECT * FROM trades a JOIN trades b ON a.quantity = b.quantity": 30,
    'SELECT DISTINCT "quantity" FROM trades ORDER BY 1': 30,
    "SELECT * FROM trades WHERE 1 = 0": 0,
    "SELECT * FROM trades JOIN dim_stock USING (stock_ticker)": 0,
    "SELECT NULL, INTERVAL 1 MONTH, map(1, 2), X'00' FROM trades LIMIT 7": 7,
}

REJECTED_QUERIES = [
    None,
    " \n",
    "```sql```",
    "I cannot answer that.",
    "trades",
    "DROP VIEW trades",
    "SELECT 1; DROP VIEW trades",
    "SELECT 1) UNION (SELECT 2",
    "WITH t AS (SELECT * FROM trades) INSERT INTO trades SELECT * FROM t",
    "FROM trades INSERT INTO trades SELECT *",
    "BEGIN DROP VIEW trades; END",
    "EXECUTE IMMEDIATE 'DROP VIEW trades'",
    "CREATE TEMPORARY VIEW copy AS SELECT 1",
    "SELECT * FROM copy",
    "SET spark.sql.ansi.enabled = false",
    "SHOW TABLES",
    "SELECT missing FROM trades",
    "SELECT * FROM callers_own_view",
    "SELECT 1 / (quantity - 29) FROM trades",
    "SELECT reflect('java.lang.System', 'getProperty', 'user.name')",
]


def questions(sql_texts):
    return [
        {
            "query_number": number,
            "user_query": f"Question {number}?",
            "sql_text": sql_text,
        }
        for number, sql_text in enumerate(sql_texts)
    ]


def test_runs_only_single_read_only_queries_without_side_effects(spark, tmp_path):
    input_path = tmp_path / "inputs"
    marker_path = tmp_path / "trace"
    rejected = [
        *REJECTED_QUERIES,
        f"SELECT * FROM parquet.`{input_path}/trades.parquet`",
        f"INSERT OVERWRITE DIRECTORY '{marker_path}' USING parquet SELECT 1",
        f"SELECT (SELECT max(key) FROM (SELECT TRANSFORM(1) USING 'touch {marker_path}' FROM trades))",
    ]
    query_rows = questions([*rejected, *ACCEPTED_QUERIES])
    input_dir = write_inputs(input_path, trades=TRADES, analyst_queries=query_rows)
    spark.range(1).createOrReplaceTempView("callers_own_view")

    results = [row[2:] for row in rows(analyst.run_query_batch(spark, input_dir))]
    assert results[: len(rejected)] == [("ERROR", 0, "failed")] * len(rejected)
    assert results[len(rejected) :] == [
        (clean_sql(q), n, "success") for q, n in ACCEPTED_QUERIES.items()
    ]
    assert not marker_path.exists()
    assert not spark.catalog.tableExists("trades")


def test_sample_query_row_counts_match_duckdb(spark, sample):
    results = analyst.run_query_batch(spark, sample).collect()
    assert [row.query_number for row in results if row.status == "failed"] == [
        5,
        *range(18, 29),
    ]
    for row in results:
        if row.status == "success":
            assert row.row_count == run_sql(row.sql_generated, sample).num_rows


def test_run_is_logged_as_json_and_appended_idempotently(spark, awkward, warehouse):
    for run_id in ("monday", "monday", "tuesday"):
        analyst.run_query_batch(spark, awkward, warehouse.root, run_id)
    stored_df = warehouse.read("agent_query_results")
    assert rows(stored_df.select("dag_run_id", "status")) == [
        (day, status)
        for day in ("monday", "tuesday")
        for status in ("failed", "success")
    ]
    assert max(len(row.agent_response) for row in stored_df.collect()) == 500
    logs_df = read_run_logs(spark, f"{warehouse.root}/files/query_log_*")
    summary_df = logs_df.selectExpr("dag_run_id", "total_queries", "size(queries)")
    assert rows(summary_df) == [("monday", 2, 2), ("tuesday", 2, 2)]


def test_empty_input_returns_empty_log(spark, empty):
    assert analyst.run_query_batch(spark, empty).count() == 0


def test_preview_skips_empty_leading_partitions(spark):
    last_partition_df = spark.range(100, numPartitions=10).filter("id >= 95")
    for df in (last_partition_df, last_partition_df.orderBy("id")):
        row_count, preview = measure(df)
        assert (row_count, json.loads(preview)) == (
            5,
            [{"id": n} for n in range(95, 100)],
        )


def test_prompt_includes_schemas_and_retry_includes_error(
    spark, table, tmp_path, warehouse
):
    input_dir = write_inputs(tmp_path / "inputs", analyst_queries=questions([None]))
    warehouse.replace("goals", table("shares int", [12]))
    prompts = []

    def stub_model(prompt):
        prompts.append(prompt)
        return (
            "SELECT shares FROM goals"
            if "failed with" in prompt
            else "SELECT stake FROM goals"
        )

    answers = analyst.answer_free_text_questions(
        spark, input_dir, warehouse.root, model=stub_model
    )
    (answer,) = answers.collect()
    assert (answer.status, json.loads(answer.answer)) == ("success", [{"shares": 12}])
    assert all(
        part in prompts[0] for part in ("goals(shares int)", "trades(", "Question 0?")
    )
    assert "Put text in single quotes" in prompts[0]
    assert "`stake` cannot be resolved" in prompts[1]


def test_model_error_fails_only_the_affected_question(spark, awkward):
    def failing_model(prompt):
        if "Tidy" in prompt:
            raise ConnectionError("quota used up")
        return "SELECT 1"

    answers = analyst.answer_free_text_questions(
        spark, awkward, model=failing_model
    ).collect()
    assert [row.status for row in answers] == ["success", "failed"]
    assert "quota used up" in answers[1].answer


def test_reads_questions_from_text_file(spark, empty, tmp_path):
    path = tmp_path / "questions.txt"
    path.write_bytes(b"How many trades? \r\n\n  And stocks?\n")
    answers = analyst.answer_free_text_questions(
        spark, empty, model=lambda _prompt: "SELECT 1", questions=str(path)
    )
    assert rows(answers.select("query_number", "user_query", "status")) == [
        (1, "How many trades?", "success"),
        (2, "And stocks?", "success"),
    ]


def test_replays_recorded_responses_when_no_model_is_given(spark, awkward):
    answers = analyst.answer_free_text_questions(spark, awkward)
    assert rows(answers.select("row_count", "status")) == [
        (0, "failed"),
        (609, "success"),
    ]


def test_run_select_and_catalog_cover_input_and_warehouse_tables(
    spark, table, awkward, warehouse
):
    warehouse.replace("goals", table("quantity int", [7]))
    sql = "SELECT DISTINCT quantity FROM trades JOIN goals USING (quantity)"
    assert rows(analyst.run_select(spark, awkward, sql, warehouse.root)) == [(7,)]
    with pytest.raises(RejectedStatementError):
        analyst.run_select(spark, awkward, "DROP VIEW trades")
    catalog = rows(analyst.describe_catalog(spark, awkward, warehouse.root))
    assert {
        ("goals", 1, "quantity", "int"),
        ("trades", 2, "trade_date", "date"),
    } <= set(catalog)


def test_append_query_log_is_idempotent_and_preserves_existing_rows(
    spark, sample, awkward, warehouse
):
    initial_count = analyst.append_query_log(spark, sample, warehouse.root).count()
    combined_rows = rows(analyst.append_query_log(spark, awkward, warehouse.root))
    assert (
        len(combined_rows)
        == initial_count + analyst.append_query_log(spark, awkward).count()
    )
    assert (
        rows(analyst.append_query_log(spark, awkward, warehouse.root)) == combined_rows
    )


def test_loads_multiline_json_log_with_naive_timestamps(spark, empty, tmp_path):
    entry = {
        "query_number": 1,
        "status": "success",
        "timestamp": "2026-01-02T03:04:05.000006",
    }
    run_metadata = {"dag_run_id": "old", "execution_date": "2026-01-02T03:00:00+00:00"}
    (tmp_path / "log.json").write_text(
        json.dumps(run_metadata | {"queries": [entry, None]}, indent=2)
    )
    stored_df = analyst.append_query_log(spark, empty, json_logs=str(tmp_path))
    logged_at = datetime(2026, 1, 2, 3, 4, 5, 6, UTC)
    assert rows(stored_df) == [("old", 1, None, None, None, None, "success", logged_at)]
