"""Transformations of query run logs, which hold one document per run with an array of entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.numeric import percentage
from tradeloom.operators.ranking import top_k

SUCCESS = "success"
FAILED = "failed"

PASS_THRESHOLD_PERCENT = 80


def flatten_log_entries(logs: DataFrame) -> DataFrame:
    """Explode logs into one row per entry, with the run ID first. Duplicates are kept."""
    return (
        logs.select("dag_run_id", F.explode("queries").alias("entry"))
        .filter(F.col("entry").isNotNull())
        .select("dag_run_id", "entry.*")
    )


def get_latest_entries(logs: DataFrame, k: int = 20) -> DataFrame:
    """Return the k most recent distinct log entries, without their response text.

    Given k logs with distinct end times, no entry before the earliest of those times can be in the
    top k. Logs that end before this cutoff are pruned before flattening and deduplication.
    """
    end_time = F.array_max("queries.logged_at")
    latest_ends = top_k(logs.select(end_time.alias("end")).distinct(), k, "-end")
    (cutoff,) = latest_ends.agg(
        F.when(F.count("end") == k, F.unix_micros(F.min("end")))
    ).first()
    if cutoff is not None:
        logs = logs.filter(F.unix_micros(end_time) >= cutoff)
    entries = (
        flatten_log_entries(logs)
        .drop("agent_response")
        .filter(F.col("logged_at").isNotNull())
    )
    tie_breakers = [name for name in entries.columns if name != "logged_at"]
    return top_k(entries.distinct(), k, "-logged_at", *tie_breakers)


def evaluate_run_health(
    logs: DataFrame, pass_percent: int = PASS_THRESHOLD_PERCENT
) -> DataFrame:
    """Pass or fail each run on the percentage of its queries that succeeded at least once."""
    query_results = (
        logs.select(
            "dag_run_id", "execution_date", F.explode_outer("queries").alias("entry")
        )
        .groupBy("dag_run_id", F.col("entry.query_number").alias("query_number"))
        .agg(
            F.min("execution_date").alias("execution_date"),
            F.bool_or(F.col("entry.status") == SUCCESS).alias("succeeded"),
        )
    )
    query_count = F.count("query_number")
    success_count = F.count_if(F.col("query_number").isNotNull() & F.col("succeeded"))
    return query_results.groupBy("dag_run_id").agg(
        F.min("execution_date").alias("execution_date"),
        query_count.alias("question_count"),
        success_count.alias("success_count"),
        percentage(success_count, query_count).alias("success_percent"),
        ((query_count > 0) & (100 * success_count >= pass_percent * query_count)).alias(
            "passed"
        ),
    )
