"""DuckDB reference queries for the profiling jobs."""

from rarefit.sources.tables import ANSWERS, FEATURES, OUTCOME
from rarefit.sources.tables_sql import FEATURE_COLUMNS, LABEL, unpivot_sql

_CLASS_COUNTS = f"""count(*) AS total_rows, count({LABEL}) AS labelled,
    count(*) FILTER (heart_disease = 'Yes') AS positives, avg({LABEL}) AS prevalence"""

COLUMN_ROLES = f"""
WITH described AS (
    SELECT column_name, (ordinal_position - 1)::INT AS column_no,
        CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(split_part(data_type, ' ', 1)) END AS data_type,
        CASE WHEN column_name = 'heart_disease' THEN 'label'
             WHEN column_name IN ('row_id', 'site_id', 'answered_at') THEN 'excluded'
             WHEN data_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS column_role
    FROM information_schema.columns WHERE table_name = 'survey_responses'
), widths AS (
    SELECT column_name, count(DISTINCT value) AS levels
    FROM {unpivot_sql("survey_responses", FEATURES.categorical)} GROUP BY column_name
)
SELECT described.*, coalesce(levels, (column_role = 'numeric')::BIGINT) AS encoded_width
FROM described LEFT JOIN widths USING (column_name)
"""

NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows,
        count(*) FILTER ({name} IS NULL OR {f"isnan({name})" if name in FEATURES.numeric else "false"}) AS missing
    FROM survey_responses""" for name in ("row_id", "site_id", "answered_at", *ANSWERS)
)

ENCODED_LABELS = (
    f"SELECT row_id, {LABEL} AS label, {FEATURE_COLUMNS} FROM survey_responses"
)

LABEL_PREVALENCE = f"""
SELECT 'site' AS scope, site_id, {_CLASS_COUNTS} FROM survey_responses GROUP BY site_id
UNION ALL SELECT 'all', NULL, {_CLASS_COUNTS} FROM survey_responses
"""

LEVEL_PREVALENCE = f"""
SELECT column_name, value AS level_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS level_no, {_CLASS_COUNTS}
FROM {unpivot_sql("survey_responses", FEATURES.categorical)} WHERE value IS NOT NULL GROUP BY column_name, value
"""

RULE_VIOLATIONS = f"""
SELECT * FROM (
    SELECT row_id, column_name,
        CASE WHEN value IS NULL THEN 'missing'
             WHEN NOT list_contains(allowed_levels, value) THEN 'unknown_level' END AS reason
    FROM {unpivot_sql("survey_responses", (OUTCOME, *FEATURES.categorical))} LEFT JOIN codebook USING (column_name)
    UNION ALL
    SELECT row_id, column_name,
        CASE WHEN value IS NULL OR isnan(value) THEN 'missing'
             WHEN isinf(value) OR (NOT isnan(low) AND value < low) OR value > high THEN 'out_of_range' END
    FROM {unpivot_sql("survey_responses", FEATURES.numeric)} LEFT JOIN codebook USING (column_name)
) WHERE reason IS NOT NULL
"""
