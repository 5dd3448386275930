"""Tests for input tables, file I/O, warehouse tables and JDBC access."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import rows
from tradeloom.errors import (
    MissingColumnError,
    MissingTableError,
    VerificationError,
    WarehouseError,
)
from tradeloom.jobs.analytics import amount_by_weekday
from tradeloom.jobs.export import export_tables, import_table
from tradeloom.session import run_concurrently
from tradeloom.sources import files, storage
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.jdbc import Database
from tradeloom.sources.warehouse import Warehouse

TEXTS = [
    " padded ",
    "",
    None,
    'a,"b"',
    "two\nlines",
    "back\\slash",
    "#hash",
    "ＴＫＲ é",
]


def test_csv_round_trip(spark, table, tmp_path):
    df = table("text string, x double", [(text, 0.1 + 0.2) for text in TEXTS])
    files.write_csv(df, str(tmp_path / "out"))
    assert rows(
        files.read_csv(spark, str(tmp_path / "out"), df.schema, multiline=True)
    ) == rows(df)


def test_json_round_trip_preserves_microseconds(spark, table, tmp_path):
    timestamp = datetime(2026, 1, 2, 3, 4, 5, 678901, tzinfo=UTC)
    df = table("text string, at timestamp", [(text, timestamp) for text in TEXTS])
    files.write_json(df, str(tmp_path / "out"))
    assert rows(files.read_json(spark, str(tmp_path / "out"), df.schema)) == rows(df)


def test_reads_csv_inputs_with_source_column_names(spark, tmp_path):
    (tmp_path / "trades.csv").write_text(
        "quantity,transaction_id,timestamp,customer_id,stock_ticker,transaction_type,"
        "average_trade_size,cumulative_portfolio_value\n"
        "3,1,2026-01-06 09:30:00,7,AAA,BUY,,\n"
    )
    (tmp_path / "daily_trade_prices.csv").write_text(
        "date,AAA\n2026-01-05,2.5\n2026-01-06,\n"
    )
    (tmp_path / "dim_date.csv").write_text(
        "date,date_key,year,quarter,month,month_name,day,day_of_week,day_name,"
        "is_holiday,is_weekend\n"
        "2026-01-06,20260106,2026,1,1,January,6,2,Tuesday,False,False\n"
    )
    assert rows(amount_by_weekday(spark, str(tmp_path))) == [("Tuesday", 7.5)]


def test_reads_multiline_sql_from_csv_input(spark, tmp_path):
    csv_text = 'query_number,user_query,sql_text\n1,One?,"SELECT\n1"\n'
    (tmp_path / "analyst_queries.csv").write_text(csv_text)
    assert rows(InputTables(spark, str(tmp_path)).table("analyst_queries")) == [
        (1, "One?", "SELECT\n1")
    ]


def test_missing_input_table_or_column_raises(spark, table, tmp_path):
    table("transaction_id bigint", [1]).write.parquet(str(tmp_path / "trades.parquet"))
    with pytest.raises(MissingTableError, match="dim_stock"):
        InputTables(spark, str(tmp_path)).require("dim_stock")
    with pytest.raises(MissingColumnError, match="trades lacks the columns trade_date"):
        InputTables(spark, str(tmp_path)).require("trades")


def test_replace_with_empty_dataframe_overwrites_rows_and_schema(table, warehouse):
    warehouse.replace("numbers", table("n int", [1, 2]))
    warehouse.replace("numbers", table("m string", []))
    assert warehouse.read("numbers").dtypes == [("m", "string")]
    assert warehouse.read("numbers").count() == 0
    assert warehouse.table_names() == ["numbers"]


def test_failed_write_or_row_count_check_preserves_existing_rows(table, warehouse):
    warehouse.replace("numbers", table("n int", [7]))
    with pytest.raises(VerificationError, match="2 rows instead of 3"):
        warehouse.replace("numbers", table("n int", [1, 2]), expected_rows=3)
    with pytest.raises(Exception, match="disk on fire"):
        failing_df = warehouse.read("numbers").filter(
            "raise_error('disk on fire') IS NULL"
        )
        warehouse.replace("numbers", failing_df)
    assert rows(warehouse.read("numbers")) == [(7,)]
    assert [*Path(warehouse.root, "staging").iterdir()] == []


def test_replace_backs_up_only_the_previous_jobs_version(spark, table, warehouse):
    warehouse.replace("numbers", table("n int", [1]))
    next_job_warehouse = Warehouse(spark, warehouse.root)
    for _ in range(3):
        next_job_warehouse.replace(
            "numbers", next_job_warehouse.read("numbers").selectExpr("n * 2 AS n")
        )
    assert rows(warehouse.read("numbers")) == [(8,)]
    (backup_path,) = Path(warehouse.path("numbers", "replaced")).iterdir()
    assert rows(spark.read.parquet(str(backup_path))) == [(1,)]


def test_empty_partitioned_table_preserves_columns(spark, table, warehouse):
    warehouse.replace("numbers", table("n int, part date", []), partition_by="part")
    assert Warehouse(spark, warehouse.root).read("numbers").columns == ["n", "part"]
    assert warehouse.partitions("numbers") == []


def test_append_new_completes_uncommitted_load(table, warehouse):
    warehouse.append("numbers", table("n int", [1, None]))
    Path(warehouse.path("numbers"), "_SUCCESS").unlink()
    stored_df = warehouse.append_new("numbers", table("n int", [1, 2, None]), ["n"])
    assert rows(stored_df) == [(1,), (2,), (None,)]


def test_append_new_does_not_commit_orphaned_task_output(table, warehouse):
    orphaned_task_dir = Path(
        warehouse.path("numbers"), "_temporary/0/task_20260101_0001_m_000000"
    )
    table("n int", [1]).write.parquet(str(orphaned_task_dir))
    assert rows(warehouse.append_new("numbers", table("n int", [1, 2]), ["n"])) == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("name", ["", "..", "../outside", "a/b", "*"])
def test_rejects_path_traversal_and_invalid_table_names(table, warehouse, name):
    with pytest.raises(ValueError, match="not a valid name"):
        warehouse.replace(name, table("n int", []))


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = storage.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert storage.get_checkpoint_dir(spark).removeprefix("file:") in path


def test_cluster_session_requires_checkpoint_dir():
    def make_fake_session(conf):
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=sc)

    assert (
        storage.get_checkpoint_dir(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///x"})
        )
        == "hdfs:///x"
    )
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(make_fake_session({}))


def test_local_session_creates_default_checkpoint_dir_once(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=sc)
    assert storage.get_checkpoint_dir(session) == storage.get_checkpoint_dir(session)
    assert [str(path) for path in tmp_path.iterdir()] == checkpoint_dirs[1:]


def test_jdbc_round_trip(spark, table, warehouse):
    # Derby ships with Spark and runs embedded in its JVM, so no database server is needed.
    database = Database(
        spark, "jdbc:derby:memory:round_trip;create=true", connections=3
    )
    source_df = spark.range(30).selectExpr("id AS N", "id / 2 AS HALF")
    warehouse.replace("numbers", source_df)
    for _ in range(2):
        assert rows(export_tables(warehouse, database, ["numbers"])) == [
            ("numbers", 30)
        ]
    warehouse.replace("numbers", table("N bigint, HALF double", [(None, None)]))
    assert rows(export_tables(warehouse, database, ["numbers"], "append")) == [
        ("numbers", 1)
    ]

    partitioned_df = database.read("numbers", split_by="N")
    assert partitioned_df.rdd.getNumPartitions() == 3
    assert rows(partitioned_df) == [*rows(source_df), (None, None)]
    assert rows(database.query("SELECT MAX(N) AS LARGEST FROM numbers")) == [(29,)]
    assert rows(import_table(warehouse, database, "numbers", "N")) == rows(
        partitioned_df
    )


def test_scratch_scope_cleans_up_its_files_across_threads_and_on_failure(
    spark, warehouse
):
    def write_intermediate():
        (path,) = storage.materialize(spark.range(3, numPartitions=1)).inputFiles()
        return path

    unscoped_path = write_intermediate()
    with pytest.raises(ZeroDivisionError), storage.scratch_scope(spark):
        outer_paths = run_concurrently(spark, [write_intermediate, write_intermediate])
        with storage.scratch_scope(spark):
            inner_path = write_intermediate()
            warehouse.replace("numbers", spark.read.parquet(inner_path))
        assert [storage.exists(spark, path) for path in (*outer_paths, inner_path)] == [
            True,
            True,
            False,
        ]
        raise ZeroDivisionError
    assert not any(storage.exists(spark, path) for path in outer_paths)
    assert storage.exists(spark, unscoped_path) and storage.exists(
        spark, write_intermediate()
    )
    assert warehouse.read("numbers").count() == 3
