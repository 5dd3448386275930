"""Data quality checks for keys, negative values and calendar consistency on unfiltered raw inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.quality import (
    count_with_sample_dates,
    find_duplicate_keys,
    count_negative_values,
    find_orphan_keys,
)
from tradeloom.operators.reshape import literal_table, unpivot_columns, union_by_name
from tradeloom.schemas import (
    STRING,
    TRADE_MEASURES,
    DAYS_OF_WEEK,
    WORKING_DAYS,
    build_schema,
)
from tradeloom.sources.inputs import InputTables

# Maps each foreign key in trades to the dimension table and key column it references.
_FOREIGN_KEYS = {
    "customer_id": ("dim_customer", "customer_id"),
    "stock_ticker": ("dim_stock", "stock_ticker"),
    "trade_date": ("dim_date", "calendar_date"),
}


def _find_invalid_keys(
    inputs: InputTables,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Return the duplicate keys and the orphan keys, each as a dict keyed by check name."""
    duplicates = {
        "duplicate_transaction_id": find_duplicate_keys(inputs.trades, "transaction_id")
    }
    orphans = {}
    for foreign_key, (table, key) in _FOREIGN_KEYS.items():
        dimension = inputs.table(table)
        duplicates[f"duplicate_{key}"] = find_duplicate_keys(dimension, key)
        orphan_keys = find_orphan_keys(inputs.trades, foreign_key, dimension, key)
        orphans[f"missing_{foreign_key}"] = orphan_keys
    return duplicates, orphans


def find_key_violations(inputs: InputTables) -> DataFrame:
    """Return every duplicate or orphan key as a string, with its row count."""
    duplicates, orphans = _find_invalid_keys(inputs)
    key_text = F.col("key_value").cast("string")
    return union_by_name(
        *(
            keys.select(F.lit(check).alias("check_name"), key_text, "row_count")
            for check, keys in (duplicates | orphans).items()
        )
    )


def quality_report(inputs: InputTables) -> DataFrame:
    """Count excess duplicate rows, distinct orphan keys and negative measures, with a total row."""
    duplicates, orphans = _find_invalid_keys(inputs)
    duplicate_count = F.coalesce(F.sum(F.col("row_count") - 1), F.lit(0))
    counts = {check: keys.agg(duplicate_count) for check, keys in duplicates.items()}
    counts |= {check: keys.agg(F.count("*")) for check, keys in orphans.items()}
    negative_counts = count_negative_values(inputs.trades, TRADE_MEASURES).select(
        F.concat(F.lit("negative_"), "column_name").alias("check"), "violations"
    )
    checks = union_by_name(
        *(
            count.toDF("violations").withColumn("check", F.lit(c))
            for c, count in counts.items()
        ),
        negative_counts,
    )
    return (
        checks.rollup("check")
        .agg(F.sum("violations").alias("violations"))
        .select(F.coalesce("check", F.lit("total")).alias("check_name"), "violations")
    )


def check_calendar_consistency(dim_date: DataFrame) -> DataFrame:
    """Count rows whose day name or weekend flag doesn't match their date, with sample dates."""
    date = F.col("calendar_date")
    weekday = F.weekday("calendar_date")
    expected = {
        "day_name": F.lit(list(DAYS_OF_WEEK))[weekday],
        "is_weekend": weekday >= len(WORKING_DAYS),
    }
    mismatches = dim_date.select(
        [
            F.when(~F.col(c).eqNullSafe(value), date).alias(c)
            for c, value in expected.items()
        ]
    )
    all_checks = literal_table(
        dim_date.sparkSession, [*zip(expected)], build_schema(check_name=STRING)
    )
    dates = union_by_name(
        unpivot_columns(mismatches, [*expected], "check_name", "wrong_date"), all_checks
    )
    report = count_with_sample_dates(dates, "check_name", "wrong_date")
    return report.withColumnRenamed("row_count", "mismatch_count")
