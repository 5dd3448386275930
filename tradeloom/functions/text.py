"""Strict CSV line parsing and string casts.

Spark's built-in casts and CSV reader trim whitespace, tolerate unclosed quotes and accept '2025-1'
as a date. Loads that must quarantine such lines need these stricter versions.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'

# Accepted string format for each data type.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_csv_line(line: Column) -> Column:
    """Split a line into its fields, without their quotes; null if a quote stays open."""
    is_well_formed = line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    simple_split = F.when(~line.contains('"'), F.split(line, ","))
    return simple_split.when(is_well_formed, F.transform(fields, unquote))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape any doubled quotes inside it."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast text to bigint, double, date or string; null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    pattern = _TYPE_PATTERNS[data_type.simpleString()]
    value = text.try_cast(data_type)
    is_valid = text.rlike(rf"\A{pattern}\z")
    if isinstance(data_type, DoubleType):
        is_valid &= F.abs(value) < math.inf
    return F.when(is_valid, value)
