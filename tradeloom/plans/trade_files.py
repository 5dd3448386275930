"""Parsing of landed trade CSV files, supplied as one row per line, using each file's own header.

Data lines are never shuffled by file. Each is joined to a lookup of file layouts and parsed in its
own partition, so one huge file is processed in parallel just like many small ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.text import split_csv_line, strict_cast, unquote
from tradeloom.operators.joins import Lookup, join_lookups
from tradeloom.operators.reshape import union_by_name
from tradeloom.schemas import TRADES
from tradeloom.sources.storage import materialize

LINE_KEY_COLUMNS = ("file_name", "line_number")


def _is_header() -> Column:
    """Check whether a line is the first in its file."""
    return F.col("line_number") == 1


def _is_data_line() -> Column:
    """Check whether a line follows the header and is neither null nor empty."""
    return ((F.col("line_number") > 1) & (F.col("line_text") != "")).eqNullSafe(True)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the column names, as `names`, for each file that has a header."""
    header = F.min("line_text")
    fields = F.coalesce(
        split_csv_line(header), F.transform(F.split(header, ","), unquote)
    )
    header_lines = lines.filter(_is_header() & (F.col("line_text") != ""))
    return header_lines.groupBy("file_name").agg(fields.alias("names"))


def file_schemas(lines: DataFrame) -> DataFrame:
    """Report each file's missing columns, unexpected columns and data line count."""
    line_counts = lines.groupBy("file_name").agg(
        F.count_if(_is_data_line()).alias("data_lines")
    )
    header_cols = F.coalesce("names", F.array().cast("array<string>"))
    missing_cols = F.array_except(F.lit(TRADES.names), header_cols)
    extra_cols = F.filter(header_cols, lambda name: ~name.isin(TRADES.names))
    return line_counts.join(_parse_headers(lines), "file_name", "left").select(
        "file_name",
        F.array_join(missing_cols, ",").alias("missing_columns"),
        F.array_join(extra_cols, ",").alias("extra_columns"),
        (F.size(missing_cols) == 0).alias("is_complete"),
        "data_lines",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse every data line into the trade columns.

    `reason` is null for valid lines. For rejected lines it holds the error and `line_text` is kept.
    """
    positions = F.array(
        *(F.nullif(F.array_position("names", c), F.lit(0)) for c in TRADES.names)
    )
    layouts = _parse_headers(lines).select(
        "file_name",
        F.size("names").alias("width"),
        positions.cast("array<int>").alias("places"),
    )
    layout_lookup = Lookup(materialize(layouts), ["file_name"], grows=True)
    with_layout = join_lookups(
        lines.filter(_is_data_line()), layout_lookup, is_scan=True
    )
    with_fields = with_layout.withColumn("fields", split_csv_line(F.col("line_text")))

    text_cols = {
        _text(name): F.nullif(
            F.try_element_at("fields", F.col("places")[index]), F.lit("")
        )
        for index, name in enumerate(TRADES.names)
    }
    typed_cols = {
        field.name: strict_cast(F.col(_text(field.name)), field.dataType)
        for field in TRADES
    }
    parsed = with_fields.withColumns(text_cols).withColumns(typed_cols)
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text")).alias(
        "line_text"
    )
    return parsed.withColumn("reason", _get_rejection_reason()).select(
        *LINE_KEY_COLUMNS, *TRADES.names, "reason", rejected_text
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as trades, with their file name and line number."""
    return parsed.filter(F.isnull("reason")).select(*LINE_KEY_COLUMNS, *TRADES.names)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection reason."""
    return parsed.filter(F.isnotnull("reason")).select(
        *LINE_KEY_COLUMNS, "line_text", "reason"
    )


def reconcile_line_counts(
    lines: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count the landed files' lines by outcome, and the files whose counts don't reconcile."""
    outcomes = ("header", "ignored", "accepted", "rejected")
    flags = union_by_name(
        lines.select(
            "file_name",
            F.lit(True).alias("landed"),
            _is_header().alias("header"),
            (~_is_header() & ~_is_data_line()).alias("ignored"),
        ),
        accepted.select("file_name", F.lit(True).alias("accepted")),
        rejected.select("file_name", F.lit(True).alias("rejected")),
    )
    counts = flags.groupBy("file_name").agg(
        *(F.count_if(c).alias(c) for c in ("landed", *outcomes))
    )
    return counts.filter(F.col("landed") > 0).agg(
        *(F.sum(name).alias(name) for name in ("landed", *outcomes)),
        F.count_if(F.col("landed") != F.expr(" + ".join(outcomes))).alias(
            "unbalanced_files"
        ),
    )


def _text(name: str) -> str:
    return f"{name}_text"


def _get_rejection_reason() -> Column:
    reason = (
        F.when(F.col("width").isNull(), "file has no header")
        .when(F.col("fields").isNull(), "quote stays open")
        .when(
            F.size("fields") != F.col("width"), "field count differs from the header's"
        )
    )
    for field in TRADES:
        cast_failed = F.col(_text(field.name)).isNotNull() & F.col(field.name).isNull()
        reason = reason.when(
            cast_failed, f"{field.name} is no {field.dataType.simpleString()}"
        )
    return reason.when(F.col("transaction_id").isNull(), "transaction_id is missing")
