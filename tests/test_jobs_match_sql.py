"""Parity tests comparing each job with its DuckDB reference query, where one exists."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tradeloom.cli import find_jobs
from tradeloom.errors import EmptyStreamError
from tradeloom.operators.joins import BROADCAST_LIMIT_SETTING
from tradeloom.session import create_isolated_session

JOBS = find_jobs()
SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def finished(request, spark):
    """Run the selected jobs on one input dataset, concurrently to improve CPU utilization."""
    input_dir = request.getfixturevalue(request.param)
    cases = [item for item in request.session.items if "finished" in item.fixturenames]
    job_names = dict.fromkeys(case.callspec.params["name"] for case in cases)
    with ThreadPoolExecutor(5) as pool:
        return input_dir, {
            name: pool.submit(JOBS[name], spark, input_dir) for name in job_names
        }


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql(finished, empty, name):
    input_dir, futures = finished
    if (name, input_dir) == ("materialize_wide_stream", empty):
        assert isinstance(futures[name].exception(), EmptyStreamError)
    else:
        assert_matches_sql(futures[name].result(), SQL_BY_JOB[name], input_dir)


@pytest.mark.parametrize(
    "name",
    [
        "integrate_wide",
        "encode_trades",
        "encode_stream",
        "ingest_trade_files",
        "first_seen_codebook",
    ],
)
def test_job_matches_sql_without_small_table_optimizations(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr("tradeloom.operators.sizing.SINGLE_TASK_BYTES", 0)
    no_broadcasts = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = create_isolated_session(spark, no_broadcasts)
    assert_matches_sql(JOBS[name](session, awkward), SQL_BY_JOB[name], awkward)
