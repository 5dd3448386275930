"""DuckDB reference queries for the landing jobs."""

from tradeloom.schemas import TRADES

_LINES_CTE = """
lines AS (
    SELECT file_name, line_number, line_text,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS parts,
        array_to_string(parts, ',') = line_text AS is_closed,
        list_transform(CASE WHEN is_closed THEN parts ELSE string_split(line_text, ',') END,
            lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM trade_file_lines WHERE line_text <> ''),
headers AS (SELECT file_name, fields AS names FROM lines WHERE line_number = 1)"""

CHECK_FILE_SCHEMAS = f"""
WITH {_LINES_CTE},
files AS (
    SELECT file_name, coalesce(any_value(names), []) AS names,
        count(*) FILTER (line_number > 1 AND line_text <> '') AS data_lines
    FROM trade_file_lines LEFT JOIN headers USING (file_name) GROUP BY file_name)
SELECT file_name,
    coalesce(array_to_string([c FOR c IN {TRADES.names} IF c NOT IN names], ','), '')
        AS missing_columns,
    coalesce(array_to_string([c FOR c IN names IF c NOT IN {TRADES.names}], ','), '')
        AS extra_columns,
    missing_columns = '' AS is_complete, data_lines
FROM files"""

_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
    "string": "(?s).*",
}
_COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in TRADES}
_RAW_FIELD_EXPRS = ", ".join(
    f"nullif(fields[list_position(names, '{c}')], '') AS {c}" for c in _COLUMN_TYPES
)
_CAST_EXPRS = ", ".join(
    f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in _COLUMN_TYPES.items()
)
_ALL_FIELDS_VALID = " AND ".join(
    f"""(t.{name} IS NULL OR regexp_full_match(t.{name}, '{_TYPE_PATTERNS[dtype]}')
        AND try_cast(t.{name} AS {dtype}) IS NOT NULL)"""
    for name, dtype in _COLUMN_TYPES.items()
)

INGEST_TRADE_FILES = f"""
WITH {_LINES_CTE},
texts AS (
    SELECT file_name, line_number, {_RAW_FIELD_EXPRS}
    FROM lines JOIN headers USING (file_name)
    WHERE line_number > 1 AND is_closed AND len(fields) = len(names))
SELECT file_name, line_number, {_CAST_EXPRS}
FROM texts t WHERE t.transaction_id IS NOT NULL AND {_ALL_FIELDS_VALID}"""
