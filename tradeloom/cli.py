"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tradeloom import jobs
from tradeloom.errors import WarehouseError
from tradeloom.jobs.export import export_tables, import_table
from tradeloom.session import build_session
from tradeloom.sources.files import write_csv, write_json
from tradeloom.sources.jdbc import Database
from tradeloom.sources.warehouse import Warehouse

# Read database credentials from environment variables to keep them out of process listings.
_CREDENTIAL_ENV_VARS = {
    "user": "TRADELOOM_DB_USER",
    "password": "TRADELOOM_DB_PASSWORD",
}

Jobs = Mapping[str, Callable[..., DataFrame]]


def find_module_jobs(module: ModuleType) -> Jobs:
    """Return a module's public functions whose first parameters are `spark` and `input_dir`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
        and not name.startswith("_")
    }


def find_jobs() -> Jobs:
    """Discover the jobs in all modules of `tradeloom.jobs`."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        jobs_by_name |= find_module_jobs(importlib.import_module(module_info.name))
    return jobs_by_name


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    """Build the argument parser from each job's signature and docstring."""
    parser = argparse.ArgumentParser("tradeloom", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    jdbc_jobs = {
        job.__name__: job for job in (export_to_database, import_from_database)
    }
    for name, job in (offered or {**find_jobs(), **jdbc_jobs}).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in [*inspect.signature(job).parameters.values()][1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        subparser.add_argument(
            "--output", help="new folder for the result: *.csv, *.json or Parquet"
        )
    return parser


def export_to_database(
    spark: SparkSession, warehouse: str, url: str, tables: str, mode: str = "replace"
) -> DataFrame:
    """Export a comma-separated list of warehouse tables to a JDBC database."""
    store = Warehouse(spark, warehouse)
    return export_tables(store, _open_database(spark, url), tables.split(","), mode)


def import_from_database(
    spark: SparkSession,
    warehouse: str,
    url: str,
    table: str,
    split_by: str | None = None,
) -> DataFrame:
    """Import a table from a JDBC database into the warehouse."""
    return import_table(
        Warehouse(spark, warehouse), _open_database(spark, url), table, split_by
    )


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> int:
    """Run a job from `offered` (default: all warehouse jobs) and return the exit code."""
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("show")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tradeloom").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except WarehouseError as error:
        print(f"tradeloom: {error}", file=sys.stderr)
        return 1
    if output_path is None:
        result_df.show(num_rows, truncate=60)
    elif output_path.endswith(".csv"):
        write_csv(result_df, output_path)
    elif output_path.endswith(".json"):
        write_json(result_df, output_path)
    else:
        result_df.write.parquet(output_path)
    return 0


def _open_database(spark: SparkSession, url: str) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, url, credentials)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(flag, required=True)
    elif parameter.name == "model":
        parser.add_argument(flag, type=pkgutil.resolve_name, metavar="MODULE:FUNCTION")
    elif parameter.default is False:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is None:
        parser.add_argument(flag)
    else:
        arg_type = type(parameter.default)
        default = parameter.default
        parser.add_argument(
            flag, type=arg_type, default=default, help="default: %(default)s"
        )
