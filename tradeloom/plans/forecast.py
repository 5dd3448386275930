"""Daily sector volume forecasting with a linear trend and multiplicative weekday seasonality."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradeloom.functions.numeric import clamp, iqr_bounds
from tradeloom.plans.summaries import summarize_non_null_keys
from tradeloom.sources.storage import materialize

# Degrees of freedom used by the fit: one per weekday, plus one for the slope.
FITTED_PARAMETERS = 8

# IQR multiplier: a day this many IQRs beyond its weekday's quartiles is treated as a spike.
SPIKE_FENCE_WIDTH = 3.0


def daily_sector_volume(fact: DataFrame) -> DataFrame:
    """Return daily volume per sector, zero-filled from the overall first date to `last_date`."""
    volumes = summarize_non_null_keys(fact, "stock_sector", "trade_date")
    volumes = materialize(
        volumes.selectExpr("stock_sector AS sector", "trade_date", "volume")
    )
    date_bounds = volumes.agg(F.min("trade_date"), F.max("trade_date")).first()
    first_date, last_date = (F.lit(day).cast("date") for day in date_bounds)
    all_dates = F.explode(F.sequence(first_date, last_date)).alias("trade_date")
    date_spine = volumes.select("sector").distinct().select("sector", all_dates)
    return (
        date_spine.join(volumes, ["sector", "trade_date"], "left")
        .fillna(0, ["volume"])
        .withColumn("last_date", last_date)
    )


def backtest(daily_volume: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Hold out the last `horizon_days` of each series and return actual and predicted volumes."""
    day_offset = F.datediff("trade_date", "last_date")
    series = daily_volume.withColumns(
        {
            "weekday": F.weekday("trade_date"),
            "time": day_offset,
            "known": F.when(
                day_offset <= -horizon_days, F.col("volume").cast("double")
            ),
        }
    )
    fitted = _with_trend(_with_weekday_factors(_clip_spikes(series)))
    predicted = F.greatest(
        F.col("factor") * (F.col("level") + F.col("trend")), F.lit(0.0)
    )
    return fitted.filter(F.col("known").isNull()).select(
        "sector",
        "trade_date",
        F.col("volume").alias("actual_volume"),
        predicted.alias("predicted_volume"),
    )


def _clip_spikes(series: DataFrame) -> DataFrame:
    """Clip outliers to their weekday's IQR bounds so that a single event cannot skew the fit."""
    observed = F.col("known")
    quartiles = F.percentile(observed, [0.25, 0.75]).over(
        _full_series_window("sector", "weekday")
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    clipped = clamp(observed, *iqr_bounds(q1, q3, SPIKE_FENCE_WIDTH))
    return series.withColumn("quartiles", quartiles).withColumn("known", clipped)


def _with_weekday_factors(series: DataFrame) -> DataFrame:
    """Add `level` (the sector's mean volume) and `factor` (the weekday mean divided by `level`)."""
    level = F.avg("known").over(_full_series_window("sector"))
    weekday_ratio = F.try_divide(
        F.avg("known").over(_full_series_window("sector", "weekday")), level
    )
    factor = F.greatest(F.coalesce(weekday_ratio, F.lit(1.0)), F.lit(0.0))
    return series.withColumns({"level": level, "factor": factor})


def _with_trend(series: DataFrame) -> DataFrame:
    """Add `trend`, the offset of the fitted linear trend from `level`.

    The fit uses weighted least squares with the weekday factors as weights, so low-volume weekends
    add little noise. The slope is shrunk towards zero according to its uncertainty, which is
    higher for shorter histories.
    """

    def sector_sum(value: Column) -> Column:
        return F.sum(value).over(_full_series_window("sector"))

    observed, time, level, factor, slope = map(
        F.col, ("known", "time", "level", "factor", "slope")
    )
    weight = F.when(observed.isNotNull(), factor)
    series = series.withColumn(
        "time", time - F.try_divide(sector_sum(weight * time), sector_sum(weight))
    )
    time_sum_squares = sector_sum(weight * time * time)
    series = series.withColumn(
        "slope",
        F.try_divide(sector_sum(time * (observed - factor * level)), time_sum_squares),
    )

    residual = observed - factor * (level + slope * time)
    slope_variance = F.try_divide(
        sector_sum(F.pow(time * residual, 2)), time_sum_squares * time_sum_squares
    )
    count = sector_sum(observed.isNotNull().cast("int"))
    degrees_of_freedom = F.greatest(count - FITTED_PARAMETERS, F.lit(0))
    relative_variance = F.try_divide(
        slope_variance * count, slope * slope * degrees_of_freedom
    )
    shrinkage_factor = F.greatest(1 - relative_variance, F.lit(0.0))
    return series.withColumn(
        "trend", F.coalesce(shrinkage_factor * slope * time, F.lit(0.0))
    )


def _full_series_window(*keys: str) -> WindowSpec:
    """Return an unbounded window over each series, ordered by date to keep sums deterministic."""
    window = Window.partitionBy(*keys).orderBy("trade_date")
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
