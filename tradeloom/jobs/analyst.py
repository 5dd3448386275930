"""Jobs that run LLM-generated SQL for analysts and report on the resulting query logs.

Logs are read from the `query_run_logs` input table, or from the JSON files at `json_logs`.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.errors import RejectedStatementError
from tradeloom.jobs.analytics import ANALYTICS
from tradeloom.jobs.cleaning import store_cleaned_trades
from tradeloom.jobs.dashboard import publish_reports
from tradeloom.jobs.publishing import publish_all
from tradeloom.jobs.runs import Run
from tradeloom.operators.reshape import align_schema, literal_table, union_by_name
from tradeloom.plans import adhoc, query_logs
from tradeloom.plans.query_logs import FAILED, SUCCESS
from tradeloom.plans.standing_questions import PREDEFINED_QUERIES
from tradeloom.plans.summaries import materialize_summaries
from tradeloom.session import run_concurrently
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.run_logs import read_run_logs
from tradeloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUERY_RESULTS = "agent_query_results"

PROMPT = """\
You write Spark SQL for a stock-trade warehouse with these tables:

{tables}

Raw tables may repeat rows, and a customer's current entry has the highest customer_key.
Put text in single quotes, as in 'BUY'. Double quotes enclose the name of a column or table.
Reply with one read-only query, and nothing else, that answers: {question}
"""

RETRY_PROMPT = """
Your last reply was:
{reply}
It failed with: {error}
Reply with a corrected query.
"""

_ANSWER_SCHEMA = schemas.build_schema(
    question_number=schemas.INT, label=schemas.STRING, figure=schemas.DOUBLE
)


class _QueryLogEntry(NamedTuple):
    query_number: int
    user_query: str | None
    sql_generated: str
    row_count: int
    agent_response: str
    status: str
    logged_at: datetime


def run_query_batch(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run each recorded query in `analyst_queries` against the raw tables and log the outcome.

    Anything but a single read-only query is rejected. A failed query does not affect the others.
    """
    inputs = InputTables(adhoc.create_query_session(spark), input_dir)
    _load_and_register_tables(inputs)
    questions_df = inputs.table("analyst_queries")
    entries = _run_questions_concurrently(
        questions_df, lambda row: _execute_query(inputs.spark, row, row.sql_text)
    )
    log_df = _log_run(entries, Run(Warehouse(spark, warehouse), run_id))
    return log_df.select(
        "query_number", "user_query", "sql_generated", "row_count", "status"
    )


def answer_free_text_questions(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    run_id: str | None = None,
    model: Callable[[str], str] | None = None,
    attempts: int = 2,
    questions: str | None = None,
) -> DataFrame:
    """Generate SQL for each natural-language question with an LLM, then run and log it.

    `model` is any callable that maps a prompt to a response. The prompt includes the raw and
    warehouse table schemas, and is retried with the error message if the query fails. No model is
    bundled: without one, each question's recorded response is replayed. `questions` is the path to
    a text file with one question per line, used instead of `analyst_queries`.
    """
    store = Warehouse(spark, warehouse)
    inputs = InputTables(adhoc.create_query_session(spark), input_dir)
    table_definitions = adhoc.format_table_definitions(
        _load_and_register_tables(inputs, store.root)
    )

    def answer_question(row: Row) -> _QueryLogEntry:
        if model is None:
            return _answer_with_model(
                inputs.spark,
                row,
                table_definitions,
                lambda _prompt: row.sql_text,
                attempts=1,
            )
        return _answer_with_model(inputs.spark, row, table_definitions, model, attempts)

    questions_df = (
        _read_question_file(spark, questions)
        if questions
        else inputs.table("analyst_queries")
    )
    log_df = _log_run(
        _run_questions_concurrently(questions_df, answer_question), Run(store, run_id)
    )
    return log_df.drop("dag_run_id", "logged_at").withColumnRenamed(
        "agent_response", "answer"
    )


def answer_standing_questions(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the fifteen predefined queries against warehouse tables only, and log the run.

    A query that fails (e.g. on a missing table) is logged and returns no rows. If `warehouse` is
    omitted, a temporary one is first populated with the fact, analytics and report tables.
    """
    store = Warehouse(spark, warehouse)
    if warehouse is None:
        summaries = materialize_summaries(
            store_cleaned_trades(InputTables(spark, input_dir), store)
        )
        publish_all(ANALYTICS, summaries, store)
        publish_reports(summaries, store)
    run = Run(store, run_id)
    session = adhoc.create_query_session(spark)
    _register_views(_read_warehouse_tables(session, store.root))

    def save_answer(query_number: int, result_df: DataFrame) -> DataFrame:
        answer_df = align_schema(
            result_df.withColumn("question_number", F.lit(query_number)), _ANSWER_SCHEMA
        )
        return run.work.replace(f"answer_{query_number}", answer_df).drop(
            "question_number"
        )

    def answer_question(query_number: int, question: str) -> _QueryLogEntry:
        question_row = Row(query_number=query_number, user_query=question)
        return _execute_query(
            session,
            question_row,
            PREDEFINED_QUERIES[question],
            partial(save_answer, query_number),
        )

    actions = [
        partial(answer_question, *args)
        for args in enumerate(PREDEFINED_QUERIES, start=1)
    ]
    entries = run_concurrently(session, actions)
    _log_run(entries, run)
    answer_tables = [
        f"answer_{entry.query_number}" for entry in entries if entry.status == SUCCESS
    ]
    return union_by_name(
        literal_table(spark, [], _ANSWER_SCHEMA), *map(run.work.read, answer_tables)
    )


def describe_catalog(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """List the raw and warehouse tables with their columns and data types."""
    return adhoc.describe_tables(
        spark, _read_all_tables(InputTables(spark, input_dir), warehouse)
    )


def run_select(
    spark: SparkSession, input_dir: str, sql: str, warehouse: str | None = None
) -> DataFrame:
    """Run a single read-only query against the raw and warehouse tables."""
    inputs = InputTables(adhoc.create_query_session(spark), input_dir)
    _load_and_register_tables(inputs, warehouse)
    return adhoc.select(inputs.spark, adhoc.clean_sql(sql))


def append_query_log(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    json_logs: str | None = None,
) -> DataFrame:
    """Append entries from previous run logs to `agent_query_results`, skipping duplicates."""
    entries_df = query_logs.flatten_log_entries(
        _read_run_logs(spark, input_dir, json_logs)
    ).distinct()
    entries_df = entries_df.withColumn(
        "query_number", F.col("query_number").cast("bigint")
    )
    stored_df = Warehouse(spark, warehouse).append_new(
        QUERY_RESULTS, entries_df, entries_df.columns
    )
    return stored_df.withColumn("query_number", F.col("query_number").try_cast("int"))


def query_run_health(
    spark: SparkSession, input_dir: str, json_logs: str | None = None
) -> DataFrame:
    """Check whether each logged run has a query success rate of at least 80%."""
    return query_logs.evaluate_run_health(_read_run_logs(spark, input_dir, json_logs))


def latest_query_log_entries(
    spark: SparkSession, input_dir: str, count: int = 20, json_logs: str | None = None
) -> DataFrame:
    """List the most recently logged queries across all runs."""
    latest_df = query_logs.get_latest_entries(
        _read_run_logs(spark, input_dir, json_logs), count
    )
    return latest_df.withColumn("query_number", F.col("query_number").try_cast("int"))


def _read_run_logs(
    spark: SparkSession, input_dir: str, json_logs: str | None
) -> DataFrame:
    if json_logs:
        return read_run_logs(spark, json_logs)
    return InputTables(spark, input_dir).delivered("query_run_logs")


def _read_warehouse_tables(
    session: SparkSession, warehouse: str
) -> dict[str, DataFrame]:
    store = Warehouse(session, warehouse)
    names = store.table_names()
    return dict(
        zip(
            names,
            run_concurrently(session, [partial(store.read, name) for name in names]),
        )
    )


def _read_all_tables(
    inputs: InputTables, warehouse: str | None
) -> dict[str, DataFrame]:
    inputs.require(*schemas.RAW_TABLES)
    warehouse_tables = (
        _read_warehouse_tables(inputs.spark, warehouse) if warehouse else {}
    )
    return warehouse_tables | {
        name: inputs.delivered(name) for name in schemas.RAW_TABLES
    }


def _load_and_register_tables(
    inputs: InputTables, warehouse: str | None = None
) -> dict[str, DataFrame]:
    return _register_views(_read_all_tables(inputs, warehouse))


def _register_views(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    adhoc.register_views(tables)
    log.info("tables open to queries:\n%s", adhoc.format_table_definitions(tables))
    return tables


def _read_question_file(spark: SparkSession, path: str) -> DataFrame:
    lines = F.regexp_extract_all("value", F.lit(r"\S(?:.*\S)?"), F.lit(0))
    lines_df = spark.read.text(path, wholetext=True).select(F.posexplode(lines))
    return lines_df.selectExpr(
        "pos + 1L AS query_number", "col AS user_query", "'' AS sql_text"
    )


def _run_questions_concurrently(
    questions: DataFrame, answer_fn: Callable[[Row], _QueryLogEntry]
) -> list[_QueryLogEntry]:
    """Fetch the questions to the driver and run them concurrently, each as its own Spark query."""
    actions = (partial(answer_fn, row) for row in questions.toLocalIterator())
    entries = run_concurrently(questions.sparkSession, actions)
    return sorted(entries, key=lambda entry: entry.query_number)


def _answer_with_model(
    session: SparkSession,
    question: Row,
    table_definitions: str,
    model: Callable[[str], str],
    attempts: int,
) -> _QueryLogEntry:
    if not (question.user_query or "").strip():
        return _build_failure_entry(question, "there is no question")
    prompt = PROMPT.format(tables=table_definitions, question=question.user_query)
    for _ in range(max(attempts, 1)):
        try:
            response = model(prompt)
        except Exception as error:
            entry = _build_failure_entry(question, f"the model did not reply: {error}")
            continue
        entry = _execute_query(session, question, response)
        if entry.status == SUCCESS:
            break
        prompt += RETRY_PROMPT.format(reply=response, error=entry.agent_response)
    return entry


def _execute_query(
    session: SparkSession,
    question: Row,
    raw_sql: str | None,
    save_result: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> _QueryLogEntry:
    sql = adhoc.clean_sql(raw_sql)
    try:
        row_count, preview = adhoc.measure(save_result(adhoc.select(session, sql)))
    except (RejectedStatementError, PySparkException, Py4JJavaError) as error:
        return _build_failure_entry(question, str(error))
    query_number = question.query_number
    user_query = question.user_query
    return _QueryLogEntry(
        query_number, user_query, sql, row_count, preview, SUCCESS, datetime.now(UTC)
    )


def _build_failure_entry(question: Row, error: str) -> _QueryLogEntry:
    query_number = question.query_number
    user_query = question.user_query
    response = f"Error: {error}"[: adhoc.PREVIEW_CHARACTERS]
    return _QueryLogEntry(
        query_number, user_query, "ERROR", 0, response, FAILED, datetime.now(UTC)
    )


def _log_run(entries: Sequence[_QueryLogEntry], run: Run) -> DataFrame:
    """Write the run's JSON log, idempotently append its entries to the results, and return them."""
    started_at = min((entry.logged_at for entry in entries), default=datetime.now(UTC))
    run_record = (
        run.id,
        started_at,
        len(entries),
        [entry._asdict() for entry in entries],
    )
    run_log_df = literal_table(
        run.warehouse.spark, [run_record], schemas.QUERY_RUN_LOGS
    )
    entries_df = query_logs.flatten_log_entries(run_log_df)
    run.warehouse.export_json(f"query_log_{run.name}", run_log_df)
    run.warehouse.append_new(QUERY_RESULTS, entries_df, ["dag_run_id", "query_number"])
    success_count = sum(entry.status == SUCCESS for entry in entries)
    log.info(
        "run %s: %d queries succeeded, %d failed",
        run.id,
        success_count,
        len(entries) - success_count,
    )
    return entries_df
