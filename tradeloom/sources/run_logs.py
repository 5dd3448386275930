"""Read query run logs, stored as one JSON document per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tradeloom.schemas import QUERY_LOG_ENTRY, QUERY_RUN_LOGS, TIMESTAMP
from tradeloom.sources.files import read_json

_LOG_ENTRY_SCHEMA = StructType([*QUERY_LOG_ENTRY, StructField("timestamp", TIMESTAMP)])
_RUN_LOG_SCHEMA = StructType(
    [*QUERY_RUN_LOGS[:-1], StructField("queries", ArrayType(_LOG_ENTRY_SCHEMA))]
)


def read_run_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read logs from a file, directory or glob. Entries may use `timestamp` for `logged_at`."""

    def normalize_entry(entry: Column) -> Column:
        logged_at = F.coalesce(entry["logged_at"], entry["timestamp"])
        return entry.withField("logged_at", logged_at).dropFields("timestamp")

    logs_df = read_json(spark, path, _RUN_LOG_SCHEMA, multiline=True)
    return logs_df.withColumn("queries", F.transform("queries", normalize_entry))
