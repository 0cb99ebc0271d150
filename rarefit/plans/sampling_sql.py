"""DuckDB reference queries for the sampling jobs that use no randomness."""

from rarefit.sources.tables_sql import ANSWER_COLUMNS, LABEL, assign_folds_sql

_LABELLED = (
    f"(SELECT row_id, {LABEL} AS label FROM survey_responses WHERE label IS NOT NULL)"
)

POSITIVE_IDS = f"SELECT row_id FROM {_LABELLED} WHERE label = 1"

STRATIFIED_FOLDS = f"SELECT * FROM {assign_folds_sql(_LABELLED, 'row_id')}"

ROWS_NUMBERED_BY_CLASS = """
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY label DESC, score_id) - 1 AS sample_no,
    score_id, row_id, label
FROM run_scores WHERE label IN (0, 1)
"""

LOOKED_UP_ROWS = f"""
SELECT score_id, run_id, row_id, {ANSWER_COLUMNS} FROM run_scores JOIN survey_responses USING (row_id)
"""
