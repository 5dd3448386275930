"""Customer segmentation by trade frequency, size and direction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.clustering import k_means, standardize
from tradeloom.sources.storage import materialize


def segment_customers(
    trades: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Compute trading features per customer and cluster the customers with k-means.

    Trade counts and sizes are long-tailed, so they are log-transformed. Otherwise the few
    largest customers would form their own clusters.
    """
    abs_quantity = F.abs(F.col("quantity").cast("double"))
    customer_stats = materialize(
        trades.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("transaction_count"),
            F.coalesce(F.avg(abs_quantity), F.lit(0.0)).alias("mean_quantity"),
            (F.count_if(F.col("transaction_type") == "BUY") / F.count("*")).alias(
                "buy_share"
            ),
        )
    )
    features = {
        "frequency": F.log("transaction_count"),
        "size": F.log1p("mean_quantity"),
        "direction": F.col("buy_share"),
    }
    standardized = standardize(customer_stats.withColumns(features), [*features])
    segment = k_means(standardized, [*features], num_segments, seed)
    return standardized.select(*customer_stats.columns, segment.alias("segment"))
