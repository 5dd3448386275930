"""Size estimates for choosing between small-table and large-table execution plans."""

from pyspark.sql import DataFrame

SINGLE_TASK_BYTES = 4 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, derived from its source file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_tiny(df: DataFrame) -> bool:
    """Return whether `df` is so small that shuffling it would cost more than processing it."""
    return estimate_size_bytes(df) <= SINGLE_TASK_BYTES


def unshuffled_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a tiny DataFrame to one partition so that grouping and sorting need no shuffle."""
    return df.coalesce(1) if is_tiny(df) else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the partition count for a shuffle that adaptive query execution will not resize.

    Uses `spark.sql.shuffle.partitions` if set. Otherwise the count is based on the number of
    cores, since Spark's default of 200 is too high for one machine and too low for a large cluster.
    """
    spark = df.sparkSession
    if configured := spark.conf.get("spark.sql.shuffle.partitions", None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return cores if spark.sparkContext.master.startswith("local") else max(cores, 200)
