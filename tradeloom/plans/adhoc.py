"""Sandboxed execution of untrusted SQL, such as LLM-generated queries."""

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradeloom.errors import RejectedStatementError
from tradeloom.operators.reshape import literal_table
from tradeloom.schemas import INT, STRING, build_schema
from tradeloom.session import create_isolated_session

PREVIEW_CHARACTERS = 500
PREVIEW_ROWS = 20

_SESSION_CONF = {
    "spark.sql.runSQLOnFiles": "false",
    # LLMs write ANSI SQL, in which double quotes delimit identifiers rather than string literals.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}

# A query could still execute arbitrary code through these functions or TRANSFORM ... USING.
_JVM_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")
_SCRIPT_TRANSFORM_PATTERN = re.compile(
    r"^\(\d+\) \w*ScriptTransformation", re.MULTILINE
)

_CATALOG_SCHEMA = build_schema(
    table_name=STRING, column_number=INT, column_name=STRING, data_type=STRING
)


class QueryResultSummary(NamedTuple):
    """A query result's total row count and a preview of its first rows."""

    row_count: int
    preview: str


def create_query_session(spark: SparkSession) -> SparkSession:
    """Create a session for untrusted SQL, with no views, direct file access or JVM reflection."""
    session = create_isolated_session(spark, _SESSION_CONF)

    def reject_call(*_args: object) -> str:
        raise PermissionError("queries may not call Java methods")

    for name in _JVM_REFLECTION_FUNCTIONS:
        session.udf.register(name, reject_call)
    return session


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view in the session it belongs to."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def describe_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column, with its position, name and data type."""
    catalog_rows = [
        (table_name, column_number, column_name, data_type)
        for table_name, df in tables.items()
        for column_number, (column_name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return literal_table(spark, catalog_rows, _CATALOG_SCHEMA)


def format_table_definitions(tables: Mapping[str, DataFrame]) -> str:
    """Format each table's schema as `table(column type, ...)`, one table per line."""
    return "\n".join(
        f"{name}({', '.join(' '.join(field) for field in df.dtypes)})"
        for name, df in tables.items()
    )


def clean_sql(response: str | None) -> str:
    """Strip Markdown code fences and surrounding whitespace from an LLM response."""
    return (response or "").replace("```sql", "").replace("```", "").strip()


def select(session: SparkSession, sql: str) -> DataFrame:
    """Return a DataFrame for a single read-only query, rejecting anything else before it runs.

    Spark executes commands eagerly. DESCRIBE QUERY accepts only a query and analyzes it without
    running it, so prefixing the SQL with it lets Spark's own parser do the validation.
    """
    if not sql:
        raise RejectedStatementError("there is no SQL")
    try:
        session.sql(f"DESCRIBE QUERY\n{sql}")
    except ParseException as error:
        raise RejectedStatementError(
            f"not a single query: {str(error).strip()}"
        ) from error
    if "using" in sql.lower():
        plan = session.sql(f"EXPLAIN FORMATTED\n{sql}").first()[0]
        if _SCRIPT_TRANSFORM_PATTERN.search(plan):
            raise RejectedStatementError("queries may not run scripts")
    return session.sql(sql)


def measure(result_df: DataFrame) -> QueryResultSummary:
    """Execute a query in full, collecting only its row count and a preview.

    `count()` would prune the selected expressions and hide any errors they raise.
    """
    indexed_df = result_df.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")
    )
    row_json = F.left(
        F.to_json("row", {"ignoreNullFields": "false"}), F.lit(PREVIEW_CHARACTERS)
    )
    preview_expr = F.collect_list(F.when(F.col("place") < PREVIEW_ROWS, row_json))
    observation = Observation()
    observed_df = indexed_df.observe(
        observation, F.count("*").alias("rows"), preview_expr.alias("head")
    )
    observed_df.write.save(format="noop", mode="append")
    row_count = observation.get["rows"]
    preview_rows = observation.get["head"]
    # The observed preview comes from the first partition only, which may have too few rows.
    if len(preview_rows) < min(row_count, PREVIEW_ROWS):
        preview_rows = [
            row[0] for row in indexed_df.select(row_json).take(PREVIEW_ROWS)
        ]
    return QueryResultSummary(
        row_count, f"[{', '.join(preview_rows)}]"[:PREVIEW_CHARACTERS]
    )
