"""Read-only jobs that serve dashboard data from a loaded warehouse.

If no warehouse is given, they first build a temporary one from the input tables.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.jobs import dashboard, streams
from tradeloom.operators.filters import ALL, filter_date_range, filter_by_values
from tradeloom.operators.ranking import top_k
from tradeloom.operators.reshape import literal_table, union_by_name
from tradeloom.plans.panels import REPORT_METRICS_SCHEMA, unpivot_report
from tradeloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def serve_dashboard(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    ticker: str = ALL,
    start: str | None = None,
    end: str | None = None,
    sector: str = "Technology",
    transaction_type: str = "BUY",
    account_type: str = ALL,
    created_at: str = "2026-11-19T00:00:00Z",
) -> DataFrame:
    """Return all eight reports, filtered and in long format, with the last refresh timestamp.

    Each filter applies only to the relevant reports, and 'All' disables it. Missing reports are
    skipped with a warning. `created_at` sets the report timestamp when a temporary warehouse is
    built, which keeps the result deterministic.
    """
    store = Warehouse(spark, warehouse)
    if warehouse is None:
        dashboard.prepare_dashboard_reports(spark, input_dir, store.root, created_at)
    filters_by_report = {
        dashboard.TICKER_VOLUME: {"stock_ticker": ticker},
        dashboard.SECTOR_TRENDS: {"sector": sector},
        dashboard.BUY_VS_SELL: {"transaction_type": transaction_type},
        dashboard.TOP_CUSTOMERS: {"account_type": account_type},
        dashboard.SECTORS: {"sector": sector},
    }
    metric_dfs = [literal_table(spark, [], REPORT_METRICS_SCHEMA)]
    for query_number, report in enumerate(dashboard.REPORTS, start=1):
        if not store.has(report.table):
            log.warning("report %s is missing from %s", report.table, store.root)
            continue
        report_df = filter_by_values(
            store.read(report.table), **filters_by_report.get(report, {})
        )
        if report is dashboard.SECTOR_TRENDS:
            report_df = filter_date_range(report_df, "trade_date", start, end)
        metric_dfs.append(unpivot_report(report_df, query_number))
    last_updated = F.lit(None).cast("timestamp")
    if store.has(dashboard.MANIFEST_TABLE):
        last_updated = (
            store.read(dashboard.MANIFEST_TABLE).agg(F.max("created_at")).scalar()
        )
    return union_by_name(*metric_dfs).withColumn("last_updated", last_updated)


def recent_trades(
    spark: SparkSession, input_dir: str, warehouse: str | None = None, count: int = 500
) -> DataFrame:
    """Return the latest `count` rows of `final_stocks` by date, then ID, including streamed rows."""
    if warehouse is None:
        trades_df = streams.consume_and_merge_stream(spark, input_dir)
    else:
        trades_df = Warehouse(spark, warehouse).read(streams.FINAL_STOCKS)
    tiebreakers = [
        name
        for name in trades_df.columns
        if name not in ("trade_date", "transaction_id")
    ]
    return top_k(trades_df, count, "-trade_date", "-transaction_id", *tiebreakers)
