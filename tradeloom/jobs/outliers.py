"""Jobs that detect and treat outliers in trades, prices and customers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import outliers
from tradeloom.operators.outliers import THRESHOLD_PERCENT, TreatmentThreshold
from tradeloom.plans.prices import get_filled_prices, detect_price_outliers
from tradeloom.schemas import TRADE_MEASURES
from tradeloom.sources.inputs import InputTables
from tradeloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Log-transform long-tailed measures. The running average trade size is winsorized instead.
TRADE_TREATMENTS = {
    "quantity": outliers.LOG,
    "average_trade_size": outliers.WINSORIZED,
    "cumulative_portfolio_value": outliers.LOG,
}


def iqr_outliers(
    spark: SparkSession, input_dir: str, threshold: float = THRESHOLD_PERCENT
) -> DataFrame:
    """Count outliers per trade measure using the exact IQR and flag measures needing treatment."""
    return outliers.iqr_outliers(
        InputTables(spark, input_dir).trades,
        TRADE_MEASURES,
        TreatmentThreshold(threshold),
    )


def approx_outlier_fences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate trade measure fences and capping bounds from sketches, in two passes total."""
    return outliers.approximate_fences(
        InputTables(spark, input_dir).trades, TRADE_MEASURES
    )


def price_outliers_by_ticker(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each ticker's price outlier percentage before and after a log transform."""
    return detect_price_outliers(
        get_filled_prices(InputTables(spark, input_dir).prices)
    )


def outlier_treatment_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare outliers in the untreated, log-transformed and winsorized trade measures."""
    return outliers.treatment_report(
        InputTables(spark, input_dir).trades, TRADE_MEASURES
    )


def treat_trade_outliers(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    threshold: float = THRESHOLD_PERCENT,
) -> DataFrame:
    """Write `treated_trades`, log-transforming or winsorizing measures over the threshold."""
    trades_df = InputTables(spark, input_dir).trades
    treated_df, outlier_percents = outliers.treat_outliers(
        trades_df, TRADE_TREATMENTS, TreatmentThreshold(threshold)
    )
    log.info("outliers in percent of all trades: %s", outlier_percents)
    added_columns = [
        name for name in treated_df.columns if name not in trades_df.columns
    ]
    stored_df = Warehouse(spark, warehouse).replace("treated_trades", treated_df)
    return stored_df.select("transaction_id", *added_columns)


def treat_price_outliers(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    threshold: float = THRESHOLD_PERCENT,
) -> DataFrame:
    """Write `treated_prices`, log-transforming all prices if any ticker exceeds the threshold."""
    prices_df = get_filled_prices(InputTables(spark, input_dir).prices)
    treated_df, outlier_stats = outliers.treat_outliers_by_group(
        prices_df, "stock_ticker", "stock_price", TreatmentThreshold(threshold)
    )
    log.info(
        "%(groups_over_threshold)s of %(groups)s tickers exceed the threshold",
        outlier_stats,
    )
    return Warehouse(spark, warehouse).replace("treated_prices", treated_df)


def treat_customer_outliers(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    threshold: float = THRESHOLD_PERCENT,
) -> DataFrame:
    """Write `treated_customers`, flagging z-score outliers in the baseline trade size.

    The baseline is winsorized if its outlier percentage exceeds the threshold.
    """
    customers_df = InputTables(spark, input_dir).table("dim_customer")
    baseline_col = "avg_trade_size_baseline"
    treated_df, outlier_percent = outliers.treat_zscore_outliers(
        customers_df, baseline_col, TreatmentThreshold(threshold)
    )
    log.info("outliers in percent of all customer entries: %s", outlier_percent)
    treated_df = treated_df.withColumnRenamed(
        f"{baseline_col}_treated", "baseline_treated"
    )
    stored_df = Warehouse(spark, warehouse).replace("treated_customers", treated_df)
    return stored_df.drop("account_type", baseline_col)
