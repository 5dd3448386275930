"""DuckDB reference queries for the encoding jobs."""

from tradeloom.jobs.shared_sql import CODES_CTE, build_encoded_query, with_fact_ctes

ENCODE_TRADES = f"WITH {CODES_CTE} {build_encoded_query('fact')}"

BUILD_CODEBOOK = f"""
WITH {CODES_CTE}
SELECT column_name, label AS original_value, code AS encoded_value, NULL::VARCHAR AS encoded_column
FROM codes
UNION ALL SELECT DISTINCT 'day_name', day_name, NULL::INT, 'day_' || lower(day_name)
FROM fact WHERE day_name IS NOT NULL
UNION ALL VALUES ('is_weekend', 'False', 0, NULL), ('is_weekend', 'True', 1, NULL),
    ('is_holiday', 'False', 0, NULL), ('is_holiday', 'True', 1, NULL)"""

FIRST_SEEN_CODEBOOK = f"""
WITH {CODES_CTE}
SELECT column_name, label AS original_value, code AS encoded_value FROM first_seen_codes"""

ONE_HOT_INDUSTRY = with_fact_ctes("""
SELECT 'industry_' || industry AS column_name,
    (rank() OVER (ORDER BY industry))::INT AS column_number, count(*) AS one_count,
    (SELECT count(industry) FROM attributed) - count(*) AS zero_count,
    (SELECT count(*) - count(industry) FROM attributed) AS null_count
FROM attributed WHERE industry IS NOT NULL GROUP BY industry""")
