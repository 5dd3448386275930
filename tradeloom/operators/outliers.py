"""Outlier detection and treatment by log transform or winsorization. No rows are dropped.

Outlier rates are percentages of all rows, including nulls. Convert NaN to null before calling.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.columns import column
from tradeloom.functions.numeric import (
    clamp,
    iqr_bounds,
    log_scale,
    is_iqr_outlier,
    percentage,
    sample_stddev,
    z_score,
)
from tradeloom.operators.quantiles import OrderStatistics, order_statistics

NONE = "none"
LOG = "log"
WINSORIZED = "winsorized"

# The outlier percentage that triggers treatment, the fraction of values winsorized in each tail,
# and the number of standard deviations beyond which a value is an outlier.
THRESHOLD_PERCENT = 10.0
CAP_FRACTION = 0.15
Z_SCORE_THRESHOLD = 3.0

_Q1, _Q3 = 0.25, 0.75

Caps = tuple[float | None, float | None]


class TreatmentThreshold(NamedTuple):
    """Outlier percentage above which a column is treated (at or above, if `inclusive`)."""

    threshold: float = THRESHOLD_PERCENT
    inclusive: bool = False

    def opens(self, share: Column) -> Column:
        """Return whether the outlier percentage `share` triggers treatment. Null counts as 0."""
        share = F.coalesce(share, F.lit(0.0))
        return share >= self.threshold if self.inclusive else share > self.threshold


class TreatmentResult(NamedTuple):
    """A DataFrame with treated columns added, and the metrics that determined the treatment."""

    rows: DataFrame
    findings: dict[str, float | None]


def apply_treatment(
    value: Column, treatment: str, statistics: OrderStatistics
) -> Column:
    """Return `value` as a double: log-transformed, winsorized or unchanged, per `treatment`."""
    value = value.cast("double")
    if treatment == LOG:
        return log_scale(value, F.lit(statistics.minimum))
    if treatment == WINSORIZED:
        return clamp(value, *statistics.trimmed_range(CAP_FRACTION))
    if treatment == NONE:
        return value
    raise ValueError(f"unknown treatment {treatment!r}")


def log_transform(df: DataFrame, name: str) -> Column:
    """Return ln(x) of a column, or ln(1+x) for every row if any value is not positive."""
    return log_scale(column(name), df.agg(F.min(column(name))).scalar())


def fit_caps(df: DataFrame, name: str, share: float = CAP_FRACTION) -> Caps:
    """Return a column's min and max after trimming `share` from each tail; both None if empty."""
    return order_statistics(df, [name], trims=[share])[name].trimmed_range(share)


def winsorized(df: DataFrame, name: str, share: float = CAP_FRACTION) -> Column:
    """Return a column with the fraction `share` in each tail clamped to the trimmed range."""
    return clamp(column(name).cast("double"), *fit_caps(df, name, share))


def iqr_outliers(
    df: DataFrame,
    columns: Sequence[str],
    threshold: TreatmentThreshold = TreatmentThreshold(),
) -> DataFrame:
    """Report each column's exact quartiles, IQR fences, outlier count and treatment flag."""
    return _build_threshold_report(
        df, order_statistics(df, columns, [_Q1, _Q3]), threshold
    )


def iqr_outliers_by_group(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    threshold: TreatmentThreshold = TreatmentThreshold(),
) -> DataFrame:
    """Report quartiles, IQR fences and outlier counts for each daily time series.

    Each group has one row per day, so it is small enough for an exact percentile in one task.
    """
    quartiles = F.percentile(column(name), [_Q1, _Q3]).over(Window.partitionBy(*keys))
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    stats_df = (
        df.withColumn("quartiles", quartiles)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.max(q1).alias("q1"),
            F.max(q3).alias("q3"),
            F.count_if(is_iqr_outlier(column(name), q1, q3)).alias("outlier_count"),
        )
    )
    report_df = _with_fences(stats_df, keys)
    return report_df.withColumn(
        "needs_treatment", threshold.opens(F.col("outlier_percent"))
    )


def treatment_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each column's IQR fences and remaining outliers under each of the three treatments.

    Treatments are monotonic, so quartiles are derived from the untreated order statistics. Only
    the log transform nulls values (those at or below -1), so its order statistics exclude them.
    """
    log_input_cols = {name: f"{name}_loggable" for name in columns}
    extended_df = df.withColumns(
        {log_input_cols[c]: F.when(column(c) > -1, column(c)) for c in columns}
    )
    stats_by_column = order_statistics(
        extended_df, [*columns, *log_input_cols.values()], [_Q1, _Q3], [CAP_FRACTION]
    )
    agg_exprs = []
    for name in columns:
        for treatment in (NONE, LOG, WINSORIZED):
            transform = partial(
                apply_treatment, treatment=treatment, statistics=stats_by_column[name]
            )
            stats = stats_by_column[log_input_cols[name] if treatment == LOG else name]
            q1 = stats.quantile(_Q1, transform)
            q3 = stats.quantile(_Q3, transform)
            treated_col = transform(column(name))
            agg_exprs.append(
                _aggregate_outlier_stats(
                    treated_col, q1, q3, column_name=name, treatment=treatment
                )
            )
    return _with_fences(
        _collect_series_stats(df, agg_exprs), ["column_name", "treatment"]
    ).drop("row_count")


def approximate_fences(
    df: DataFrame, columns: Sequence[str], accuracy: int = 2000
) -> DataFrame:
    """Estimate IQR fences and winsorization bounds in one pass, with rank error 1 / `accuracy`.

    Outliers are then counted exactly against the estimated fences.
    """
    probabilities = [CAP_FRACTION, _Q1, _Q3, 1 - CAP_FRACTION]
    percentiles_row = df.agg(
        *(F.percentile_approx(column(c), probabilities, accuracy) for c in columns)
    ).first()
    agg_exprs = []
    for name, percentiles in zip(columns, percentiles_row):
        p15, q1, q3, p85 = (
            F.lit(value).cast("double")
            for value in percentiles or [None] * len(probabilities)
        )
        extra_fields = {
            "column_name": name,
            "value_count": F.count(column(name)),
            "p15": p15,
            "p85": p85,
        }
        agg_exprs.append(_aggregate_outlier_stats(column(name), q1, q3, **extra_fields))
    report_df = _with_fences(
        _collect_series_stats(df, agg_exprs),
        ["column_name", "value_count", "p15", "p85"],
    )
    quantile_cols = ["p15", "q1", "q3", "p85"]
    return report_df.select(
        "column_name",
        "value_count",
        *quantile_cols,
        "lower_fence",
        "upper_fence",
        "outlier_count",
    )


def treat_outliers(
    df: DataFrame,
    rules: Mapping[str, str],
    threshold: TreatmentThreshold = TreatmentThreshold(),
) -> TreatmentResult:
    """Apply each column's treatment if its IQR outlier percentage crosses the threshold.

    Always adds `<column>_treated` and `<column>_treatment`, so the schema never depends on the
    data. `findings` maps each column to its outlier percentage.
    """
    statistics = order_statistics(df, list(rules), [_Q1, _Q3], [CAP_FRACTION])
    report = {
        row.column_name: row
        for row in _build_threshold_report(df, statistics, threshold).collect()
    }
    treatments = {
        name: rule if report[name].needs_treatment else NONE
        for name, rule in rules.items()
    }
    treated_df = df.withColumns(
        {
            f"{c}_treated": apply_treatment(column(c), treatments[c], statistics[c])
            for c in rules
        }
        | {f"{c}_treatment": F.lit(treatments[c]) for c in rules}
    )
    return TreatmentResult(
        treated_df, {name: report[name].outlier_percent for name in rules}
    )


def treat_outliers_by_group(
    df: DataFrame,
    key: str,
    name: str,
    threshold: TreatmentThreshold = TreatmentThreshold(),
) -> TreatmentResult:
    """Log-transform all groups if any one crosses the threshold, so that they stay comparable.

    Adds `<column>_treated` and `treatment`. `findings` counts all groups and those flagged.
    """
    report_df = iqr_outliers_by_group(df, [key], name, threshold)
    group_count, flagged_count = report_df.agg(
        F.count("*"), F.count_if("needs_treatment")
    ).first()
    treated_col = (
        log_transform(df, name) if flagged_count else column(name).cast("double")
    )
    treated_df = df.withColumns(
        {
            f"{name}_treated": treated_col,
            "treatment": F.lit(LOG if flagged_count else NONE),
        }
    )
    return TreatmentResult(
        treated_df, {"groups": group_count, "groups_over_threshold": flagged_count}
    )


def zscore_outliers(
    df: DataFrame, name: str, z_threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Add `z_score` and `is_outlier`. A zero-variance column has null scores and no outliers."""
    moments = df.agg(F.avg(column(name)), sample_stddev(column(name))).first()
    score = z_score(column(name), *(F.lit(moment).cast("double") for moment in moments))
    return df.withColumns(
        {"z_score": score, "is_outlier": (F.abs(score) > z_threshold).eqNullSafe(True)}
    )


def treat_zscore_outliers(
    df: DataFrame, name: str, threshold: TreatmentThreshold = TreatmentThreshold()
) -> TreatmentResult:
    """Compute z-scores, and winsorize the column if its outlier percentage crosses the threshold.

    Adds `z_score`, `is_outlier`, `<column>_treated` and `treatment`.
    """
    scored_df = zscore_outliers(df, name)
    percent_expr = percentage(F.count_if("is_outlier"), F.count("*"))
    outlier_percent, needs_treatment = scored_df.agg(
        percent_expr, threshold.opens(percent_expr)
    ).first()
    treated_col = (
        winsorized(df, name) if needs_treatment else column(name).cast("double")
    )
    treated_df = scored_df.withColumns(
        {
            f"{name}_treated": treated_col,
            "treatment": F.lit(WINSORIZED if needs_treatment else NONE),
        }
    )
    return TreatmentResult(treated_df, {name: outlier_percent})


def _build_threshold_report(
    df: DataFrame,
    stats_by_column: Mapping[str, OrderStatistics],
    threshold: TreatmentThreshold,
) -> DataFrame:
    agg_exprs = [
        _aggregate_outlier_stats(
            column(name), stats.quantile(_Q1), stats.quantile(_Q3), column_name=name
        )
        for name, stats in stats_by_column.items()
    ]
    report_df = _with_fences(_collect_series_stats(df, agg_exprs), ["column_name"])
    return report_df.withColumn(
        "needs_treatment", threshold.opens(F.col("outlier_percent"))
    )


def _aggregate_outlier_stats(
    value: Column, q1: Column, q3: Column, **labels: object
) -> Column:
    """Aggregate one series into a struct of its labels, quartiles and outlier count."""
    return F.struct(
        *(F.lit(label).alias(name) for name, label in labels.items()),
        q1.alias("q1"),
        q3.alias("q3"),
        F.count_if(is_iqr_outlier(value, q1, q3)).alias("outlier_count"),
    )


def _collect_series_stats(df: DataFrame, agg_exprs: Sequence[Column]) -> DataFrame:
    """Evaluate all struct aggregates in a single pass and return one row for each."""
    totals_df = df.agg(
        F.count("*").alias("row_count"), F.array(*agg_exprs).alias("series")
    )
    return totals_df.select("row_count", F.inline("series"))


def _with_fences(stats_df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    lower, upper = iqr_bounds(F.col("q1"), F.col("q3"))
    return stats_df.select(
        *label_cols,
        "row_count",
        "q1",
        "q3",
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
        "outlier_count",
        percentage(F.col("outlier_count"), F.col("row_count")).alias("outlier_percent"),
    )
