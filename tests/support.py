"""Shared test helpers for building small inputs and comparing results against DuckDB."""

import io
import json
import math
import re
from collections.abc import Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tradeloom import schemas


def write_inputs(
    folder: Path, tickers: Sequence[str] = ("aaa",), **tables: Sequence[Mapping]
) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    price_schema = schemas.build_schema(
        price_date=schemas.DATE, **dict.fromkeys(tickers, schemas.DOUBLE)
    )
    for name, schema in (
        schemas.INPUT_SCHEMAS | {"daily_trade_prices": price_schema}
    ).items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def publish_messages(topic_dir: Path, *records: Mapping, sent_at: int = 0) -> str:
    """Add a Parquet file of JSON messages to a topic, timestamped `sent_at` (epoch seconds)."""
    topic_dir.mkdir(exist_ok=True)
    first_id = 1000 * len([*topic_dir.iterdir()])
    timestamp = datetime.fromtimestamp(sent_at, UTC)
    messages = [
        {"message_id": message_id, "sent_at": timestamp, "payload": json.dumps(record)}
        for message_id, record in enumerate(records, start=first_id)
    ]
    table = pa.Table.from_pylist(messages, to_arrow_schema(schemas.MESSAGES))
    pq.write_table(table, topic_dir / f"{first_id}.parquet")
    return str(topic_dir)


def run_sql(statement: str, input_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.INPUT_SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with nulls last."""
    return sorted(
        collect_tuples(result),
        key=lambda row: [(value is None, value) for value in row],
    )


def assert_matches_sql(result: DataFrame, statement: str, input_dir: str) -> None:
    """Assert that schema and rows match DuckDB's, in order if the query ends with ORDER BY."""
    is_ordered = bool(re.search(r"ORDER BY [^()]*(\([^()]*\)[^()]*)?$", statement))
    assert_tables_equal(result.toArrow(), run_sql(statement, input_dir), is_ordered)


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that two tables are equal, tolerating floating-point error from summation order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    if not ordered:
        fields = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in fields]
        actual = actual.sort_by(sort_keys)
        expected = expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if not actual[name].equals(expected[name]):
            pairs = enumerate(zip(actual[name].to_pylist(), expected[name].to_pylist()))
            mismatches = [
                (index, a, b) for index, (a, b) in pairs if not _values_equal(a, b)
            ]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows: {mismatches[:3]}"


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
