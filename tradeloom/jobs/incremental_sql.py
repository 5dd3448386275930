"""DuckDB reference query for `final_stocks` after all landed files are loaded."""

from tradeloom.jobs.landing_sql import INGEST_TRADE_FILES
from tradeloom.jobs.shared_sql import (
    CODES_CTE,
    attributed,
    build_cleaned_query,
    build_encoded_query,
)

INCREMENTAL_WAREHOUSE_RUN = f"""
WITH {CODES_CTE},
landed AS (SELECT * EXCLUDE (file_name, line_number) FROM ({INGEST_TRADE_FILES})),
landed_with_attributes AS ({attributed("landed")}),
additions AS ({build_cleaned_query("landed_with_attributes")})
SELECT *, 'batch' AS origin FROM ({build_encoded_query("fact")})
UNION ALL SELECT *, 'stream' FROM ({build_encoded_query("additions")})"""
