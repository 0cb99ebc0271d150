"""DuckDB reference queries for the final contents of the intake streams' output tables."""

from rarefit.plans.encoding_sql import SCALING_STATISTICS, scaling_statistics_sql
from rarefit.plans.loading_sql import TYPED_LINES
from rarefit.plans.neighbours_sql import PANEL, event_votes_sql
from rarefit.plans.training_sql import scorecard_scores_sql
from rarefit.sources.tables import FEATURES
from rarefit.sources.tables_sql import (
    CONFUSION_COUNTS,
    DISTINCT_EVENTS,
    FEATURE_COLUMNS,
    LABEL,
    encoding_status_sql,
    usable_responses_sql,
)

LOADED_RESPONSES = f"SELECT file_id, line_no, label, {FEATURE_COLUMNS} FROM {usable_responses_sql(f'({TYPED_LINES})')}"

SCORED_EVENTS = f"""
WITH panel AS {PANEL}
SELECT event_id, row_id, {encoding_status_sql("panel")} AS status,
    probability AS probability_heart_disease, prediction AS predicted_heart_disease
FROM {DISTINCT_EVENTS} LEFT JOIN ({event_votes_sql(5, "uniform")}) USING (event_id)
"""

_HISTORIES = f"""(
    SELECT *, {LABEL} AS label, count(*) OVER (PARTITION BY row_id) AS versions,
        row_number() OVER (PARTITION BY row_id ORDER BY answered_at NULLS FIRST, event_id) AS version_no
    FROM {DISTINCT_EVENTS}
)"""

CURRENT_SCORES = f"""
SELECT row_id, model_id, event_id, prediction, probability
FROM ({scorecard_scores_sql(f"(FROM {_HISTORIES} WHERE version_no = versions)", "row_id, event_id")})
"""

_HAS_MISSING_VALUE = " OR ".join(
    [f"{name} IS NULL" for name in FEATURES.names]
    + [f"isnan({n})" for n in FEATURES.numeric]
)

DAILY_PROFILE = f"""
SELECT site_id, make_timestamp(epoch_us(coalesce(answered_at, received_at)))::DATE AS answer_day,
    count(*) AS event_count, count(*) FILTER ({_HAS_MISSING_VALUE}) AS incomplete, count({LABEL}) AS labelled,
    count(*) FILTER (heart_disease = 'Yes') AS positives, avg({LABEL}) AS prevalence
FROM {DISTINCT_EVENTS} GROUP BY ALL
"""

SCALING_SHIFTS = f"""
SELECT column_name, fresh.value_count, fresh.mean, fresh.deviation, (fresh.mean - survey.mean) / survey.spread AS shift
FROM ({scaling_statistics_sql(DISTINCT_EVENTS)}) fresh JOIN ({SCALING_STATISTICS}) survey USING (column_name)
"""

DELAYED_LABEL_CONFUSION_COUNTS = f"""
WITH histories AS {_HISTORIES}, resolved AS (
    FROM ({scorecard_scores_sql("(FROM histories WHERE version_no = 1 AND label IS NULL)", "row_id")})
    JOIN (SELECT row_id, arg_max(label, version_no) AS label FROM histories WHERE label IS NOT NULL GROUP BY row_id)
    USING (row_id)
)
SELECT model_id, {CONFUSION_COUNTS}, avg((label = prediction)::INT) AS accuracy
FROM linear_models LEFT JOIN resolved USING (model_id) GROUP BY model_id
"""
