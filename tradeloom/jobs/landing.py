"""Jobs that validate and ingest landed trade CSV files."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradeloom.errors import VerificationError
from tradeloom.plans import trade_files
from tradeloom.plans.trade_files import LINE_KEY_COLUMNS
from tradeloom.session import run_concurrently
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.storage import materialize
from tradeloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantined_lines"


def check_file_schemas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the missing and unexpected columns of each landed file before loading."""
    return trade_files.file_schemas(
        InputTables(spark, input_dir).table("trade_file_lines")
    )


def ingest_trade_files(
    spark: SparkSession, input_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append valid lines to `ingested_trades` and invalid lines to `quarantined_lines`.

    Lines are keyed by file name and line number, so reloading the same files is idempotent.
    """
    store = Warehouse(spark, warehouse)
    lines = InputTables(spark, input_dir).table("trade_file_lines")
    parsed = materialize(trade_files.parse_lines(lines))
    outputs = {
        "ingested_trades": trade_files.get_accepted_lines(parsed),
        QUARANTINE_TABLE: trade_files.get_rejected_lines(parsed),
    }
    accepted, rejected = run_concurrently(
        spark,
        [
            partial(store.append_new, name, df, LINE_KEY_COLUMNS)
            for name, df in outputs.items()
        ],
    )
    line_counts = (
        trade_files.reconcile_line_counts(lines, accepted, rejected).first().asDict()
    )
    log.info("landed lines: %s", line_counts)
    if line_counts["unbalanced_files"]:
        raise VerificationError(
            f"stored lines do not add up to the landed ones: {line_counts}"
        )
    return accepted
