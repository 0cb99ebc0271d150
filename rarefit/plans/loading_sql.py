"""DuckDB reference queries for the loading jobs."""

from rarefit.functions.csv_fields import NULL_TOKENS
from rarefit.sources.csv_files import DEFAULT_NA_VALUES
from rarefit.sources.tables import ANSWERS, FEATURES
from rarefit.sources.tables_sql import ALL_FINITE, ANSWER_COLUMNS, LABEL

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?inf"

_SPLIT_LINES = f"""
split AS (
    SELECT file_id, line_no,
        CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN list_transform(
            regexp_extract_all(line_text || ',', '{_FIELD},', 1),
            lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)) END AS fields
    FROM (SELECT DISTINCT * FROM survey_lines) WHERE line_text != ''
), headers AS (
    SELECT file_id, fields AS names FROM split WHERE line_no = 1 AND fields IS NOT NULL
)"""

_TEXT_COLUMNS = ", ".join(
    f"texts[list_position(names, '{name}')] AS {name}" for name in ANSWERS
)
_HAS_INVALID_NUMBER = " OR ".join(
    f"NOT regexp_full_match({name}, '{_NUMBER}')" for name in FEATURES.numeric
)
_NUMERIC_COLUMNS = ", ".join(
    f"try_cast({name} AS DOUBLE) AS {name}" for name in FEATURES.numeric
)

PARSED_LINES = f"""
WITH {_SPLIT_LINES}, bound AS (
    SELECT file_id, line_no, coalesce(len(fields) = len(names), false) AS well_formed, {_TEXT_COLUMNS}
    FROM (SELECT *, list_transform(fields, lambda field: if(field IN {NULL_TOKENS}, NULL, field)) AS texts FROM split)
    LEFT JOIN headers USING (file_id) WHERE line_no != 1
)
SELECT * REPLACE ({_NUMERIC_COLUMNS}), CASE WHEN NOT well_formed THEN 'malformed' WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number' END AS fault
FROM bound
"""

TYPED_LINES = f"SELECT file_id, line_no, {ANSWER_COLUMNS} FROM ({PARSED_LINES}) WHERE fault IS NULL"

INFERRED_TYPES = rf"""
WITH {_SPLIT_LINES}, cells AS (
    SELECT file_id, place, column_name, fields[place] AS value, value IN {NULL_TOKENS} AS is_missing
    FROM (SELECT file_id, names, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM headers) h
    LEFT JOIN (SELECT * FROM split JOIN headers USING (file_id) WHERE line_no != 1 AND len(fields) = len(names))
    USING (file_id)
)
SELECT file_id, (place - 1)::INT AS column_no, column_name, count(value) AS data_rows,
    count(*) FILTER (is_missing) AS missing,
    CASE WHEN data_rows = 0 OR NOT bool_and(is_missing OR regexp_full_match(value, '{_NUMBER}')) THEN 'string'
         WHEN bool_and(regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
         ELSE 'double' END AS inferred_type
FROM cells GROUP BY file_id, place, column_name
"""

LOAD_REPORT = f"""
WITH fates AS (
    SELECT file_id, {LABEL} AS label,
        coalesce(fault, CASE WHEN label IS NULL THEN 'bad_label' WHEN {ALL_FINITE} THEN 'loaded' ELSE 'incomplete' END)
        AS fate
    FROM ({PARSED_LINES})
)
SELECT file_id, count(fate) AS data_lines,
    count(*) FILTER (fate = 'malformed') AS malformed, count(*) FILTER (fate = 'bad_number') AS bad_number,
    count(*) FILTER (fate = 'bad_label') AS bad_label, count(*) FILTER (fate = 'incomplete') AS incomplete,
    count(*) FILTER (fate = 'loaded') AS loaded, count(*) FILTER (fate = 'loaded' AND label = 1) AS positives
FROM (SELECT DISTINCT file_id FROM survey_lines) LEFT JOIN fates USING (file_id) GROUP BY file_id
"""

_BLANKS_AS_NULL = (
    f"nullif({name}, '{'NaN' if name in FEATURES.numeric else ''}') AS {name}"
    for name in ANSWERS
)

EXPORTED_RESPONSES = (
    f"SELECT row_id, {', '.join(_BLANKS_AS_NULL)} FROM survey_responses"
)

_NA_VALUES_AS_NULL = (
    (
        f"if(isnan({name}), NULL, {name}) AS {name}"
        if name in FEATURES.numeric
        else f"if({name} IN {DEFAULT_NA_VALUES}, NULL, {name}) AS {name}"
    )
    for name in (*ANSWERS, "remark")
)

SCANNED_EVENTS = (
    f"SELECT event_id, row_id, {', '.join(_NA_VALUES_AS_NULL)} FROM intake_events"
)

MERGED_RESPONSES = f"""
SELECT row_id, event_id,
    CASE WHEN event_id IS NULL THEN 'kept'
         WHEN bool_or(event_id IS NULL) OVER (PARTITION BY row_id) THEN 'updated' ELSE 'inserted' END AS outcome,
    site_id, answered_at, {ANSWER_COLUMNS}
FROM (FROM survey_responses UNION ALL BY NAME FROM intake_events)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY answered_at DESC NULLS LAST, event_id DESC NULLS LAST) = 1
"""
