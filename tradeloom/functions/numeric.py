"""Scaling, bounds and statistics expressions. Nulls propagate, and nothing raises in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_scale(value: Column, minimum: Column) -> Column:
    """Return ln(x), or ln(1+x) if the series' `minimum` is not positive; null where undefined."""
    return F.when(minimum <= 0, F.log1p(value)).otherwise(F.log(value))


def clamp(
    value: Column, low: Column | float | None, high: Column | float | None
) -> Column:
    """Clamp a value to [low, high]. A null bound leaves that side unbounded."""
    lower_bound, upper_bound = F.lit(low), F.lit(high)
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return F.try_divide(100.0 * part, total)


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score, or null if the standard deviation is zero."""
    return F.try_divide(value - mean, stddev)


def iqr_bounds(
    q1: Column, q3: Column, multiplier: float = 1.5
) -> tuple[Column, Column]:
    """Return Tukey's lower and upper fences, `multiplier` times the IQR beyond the quartiles."""
    margin = multiplier * (q3 - q1)
    return q1 - margin, q3 + margin


def is_iqr_outlier(value: Column, q1: Column, q3: Column) -> Column:
    """Check whether a value lies strictly outside the IQR bounds."""
    lower, upper = iqr_bounds(q1, q3)
    return (value < lower) | (value > upper)


def bin_number(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the 1-based index of a value's equal-width bin. The last bin includes `high`."""
    if low == high:
        return F.when(value.isNotNull(), 1)
    bin_index = F.least(
        1 + F.floor(num_bins * (value - low) / (high - low)), F.lit(num_bins)
    )
    return F.when(value < high, bin_index).when(value >= high, num_bins).cast("int")


def sample_stddev(value: Column) -> Column:
    """Compute the sample standard deviation, returning exactly 0 for a constant series.

    Merging partial moments leaves a rounding error near 1e-17, which would inflate later z-scores.
    """
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(value))


def sample_skewness(value: Column) -> Column:
    """Compute bias-adjusted skewness: null for fewer than three values, 0 if all are equal."""
    n = F.count(value).cast("double")
    adjusted = F.try_divide(F.skewness(value) * F.sqrt(n * (n - 1)), n - 2)
    return F.when(n >= 3, F.when(F.min(value) == F.max(value), 0.0).otherwise(adjusted))


def skew_label(skewness: Column) -> Column:
    """Map the magnitude of a skewness value to a descriptive label."""
    magnitude = F.abs(skewness)
    return (
        F.when(skewness.isNull(), "no data")
        .when(magnitude > 1, "highly skewed")
        .when(magnitude > 0.5, "moderately skewed")
        .otherwise("approximately symmetric")
    )
