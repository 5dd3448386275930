"""Wire format: one flat JSON object per trade, and an end marker after each published batch."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tradeloom.functions.text import strict_cast
from tradeloom.operators.reshape import column_names, nans_to_nulls
from tradeloom.schemas import BOOLEAN, DATE, STRING

END_MARKER = '{"EOS": true}'

# Column in which the JSON parser stores any payload that it could not fully parse.
_CORRUPT_RECORD_COLUMN = "_flawed"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def to_payloads(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON `payload`, writing null and NaN as explicit nulls.

    JSON has no infinity literal, so infinity is written as a number that overflows a double.
    """
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    payloads_df = nans_to_nulls(df).select(row_json.alias("payload"))
    payload = F.col("payload")
    double_columns_regex = "|".join(map(re.escape, column_names(df, (DoubleType,))))
    infinity_replaced = F.regexp_replace(
        payload, f'("(?:{double_columns_regex})":)"(-?)Infinity"', r"$1$2\1e999"
    )
    normalized_payload = F.when(
        payload.contains('Infinity"'), infinity_replaced
    ).otherwise(payload)
    return payloads_df.select(normalized_payload.alias("payload"))


def parse_records(
    messages: DataFrame, schema: StructType, wire_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Filter messages to trade records and add the parsed fields of `schema` as columns.

    A trade record is a valid JSON object with an integer `transaction_id` whose `EOS` is not true.
    All other messages are skipped, including end markers: ordering is not guaranteed across
    partitions, so a marker does not prove that all records have been consumed. Missing and
    unparseable fields become null, as do objects and arrays in string fields. Extra fields are
    dropped. `wire_names` maps column names to JSON field names where they differ.
    """
    json_names = {name: (wire_names or {}).get(name, name) for name in schema.names}
    fields = [
        StructField(
            json_names[field.name], STRING if field.dataType == DATE else field.dataType
        )
        for field in schema
    ]
    json_schema = StructType(
        [
            *fields,
            StructField("EOS", BOOLEAN),
            StructField(_CORRUPT_RECORD_COLUMN, STRING),
        ]
    )
    parsed = F.inline(
        F.array(F.from_json("payload", json_schema, _STRICT_JSON_OPTIONS))
    )
    is_valid = F.isnull(_CORRUPT_RECORD_COLUMN) | F.isnotnull(
        F.try_parse_json("payload")
    )
    # Filters are not pushed down through a generator, so a well-formed payload is parsed only once.
    records = (
        messages.filter(_is_single_json_document(F.col("payload")))
        .select("*", parsed.alias(*schema.names, "EOS", _CORRUPT_RECORD_COLUMN))
        .filter(
            F.col("transaction_id").isNotNull()
            & ~F.col("EOS").eqNullSafe(True)
            & is_valid
        )
        .drop("EOS", _CORRUPT_RECORD_COLUMN)
    )
    date_columns = {
        f.name: strict_cast(F.col(f.name), DATE) for f in schema if f.dataType == DATE
    }
    string_columns = {
        f.name: _get_scalar_text(f.name, json_names[f.name])
        for f in schema
        if f.dataType == STRING
    }
    return nans_to_nulls(records.withColumns(date_columns | string_columns))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Classify published messages as 'record' or 'end', with their transaction ID and payload."""
    is_end_marker = F.col("payload") == END_MARKER
    transaction_id = F.regexp_extract("payload", r'"transaction_id":\s*(-?\d+)', 1)
    return messages.select(
        F.when(is_end_marker, "end").otherwise("record").alias("message_kind"),
        transaction_id.try_cast("bigint").alias("transaction_id"),
        "payload",
    )


def _get_scalar_text(column_name: str, wire_name: str) -> Column:
    """Return a string field, or null if its value is an object or array the parser stringified."""
    value = F.col(column_name)
    raw_variant = F.try_variant_get(
        F.try_parse_json("payload"), f"$.{wire_name}", "variant"
    )
    may_be_nested = value.startswith("{") | value.startswith("[")
    string_or_null = F.when(F.schema_of_variant(raw_variant) == "STRING", value)
    return F.when(may_be_nested, string_or_null).otherwise(value)


def _is_single_json_document(payload: Column) -> Column:
    """Check that the JSON value has no trailing content, which `from_json` would ignore."""
    has_one_closing_brace = payload.endswith("}") & (
        F.size(F.split(payload, r"\}")) == 2
    )
    is_one_element = (
        F.json_array_length(F.concat(F.lit("[0,"), payload, F.lit(",0]"))) == 3
    )
    # The first check is cheap and short-circuits for nearly all records, so the second rarely runs.
    return has_one_closing_brace | is_one_element
