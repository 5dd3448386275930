"""File readers and writers configured for lossless round trips."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty field is always read as null. Setting the null marker to a value that never
# occurs (a Unicode noncharacter) preserves quoted empty fields as empty strings.
_NO_NULL_MARKER = chr(0xFFFF)

# Higher compression levels are much slower on numeric data and save little extra space.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

_JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    infer_types: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV with a header, which must match `schema` if one is given.

    Without a schema, all columns are strings unless `infer_types` is set, which adds an extra scan.
    `multiline` allows line breaks in quoted fields, but prevents splitting a file across tasks.
    """
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=infer_types,
        enforceSchema=False,
        multiLine=multiline,
        nullValue=_NO_NULL_MARKER,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def write_csv(df: DataFrame, path: str, *, gzip: bool = False) -> None:
    """Write CSV with headers to a new directory, preserving whitespace, commas and quotes."""
    df.write.options(**(_GZIP_OPTIONS if gzip else {})).csv(path, **_CSV_OPTIONS)


def read_json(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = False
) -> DataFrame:
    """Read JSON Lines, or one JSON document per file if `multiline` is set."""
    return spark.read.json(path, schema=schema, multiLine=multiline, mode="FAILFAST")


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines with explicit nulls to a new directory."""
    df.write.json(path, ignoreNullFields=False, timestampFormat=_JSON_TIMESTAMP_FORMAT)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append to a Parquet directory without committing leftover files from an interrupted write.

    Hadoop commits all completed tasks that it finds under the same attempt ID, and Spark always
    uses attempt 0, so each write gets its own random attempt ID.
    """
    attempt_id = 1 + secrets.randbelow(2**30)
    df.write.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
        path, mode="append"
    )
