"""DuckDB reference queries for the encoding jobs."""

from rarefit.sources.tables import FEATURES
from rarefit.sources.tables_sql import (
    DISTINCT_EVENTS,
    assign_folds_sql,
    unpivot_sql,
    encoding_status_sql,
    usable_responses_sql,
)


def scaling_statistics_sql(table: str) -> str:
    """Build a query for the scaling statistics of each numeric feature's finite values."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, count(*) AS value_count, avg({name}) AS mean,
            stddev_pop({name}) AS deviation, if(deviation = 0, 1, deviation) AS spread
        FROM {table} WHERE isfinite({name})"""
        for name in FEATURES.numeric
    )


def standardize_sql(column: str, train_table: str) -> str:
    """Build an expression that standardizes ``column`` using its finite values in ``train_table``."""
    from_clause = f"FROM {train_table} WHERE isfinite({column})"
    scale = f"(SELECT coalesce(nullif(stddev_pop({column}), 0), 1) {from_clause})"
    return f"if(isfinite({column}), ({column} - (SELECT avg({column}) {from_clause})) / {scale}, NULL)"


def _levels_sql(table: str) -> str:
    level_exprs = (
        f"coalesce(list(DISTINCT {name} ORDER BY {name}) FILTER ({name} IS NOT NULL), []) AS {name}_levels"
        for name in FEATURES.categorical
    )
    return f"(SELECT {', '.join(level_exprs)} FROM {table})"


def _categorical_list_sql(template: str) -> str:
    return f"[{', '.join(template.format(name) for name in FEATURES.categorical)}]"


_INDICATORS = f"flatten({_categorical_list_sql('[({0} IS NOT DISTINCT FROM level)::INT FOR level IN {0}_levels]')})"
_ACTIVE = _categorical_list_sql("'{0}_' || {0}")
_UNSEEN = _categorical_list_sql("if(NOT list_contains({0}_levels, {0}), '{0}', NULL)")

WIDE_INDICATORS = f"""
SELECT row_id, {", ".join(FEATURES.numeric)}, {_INDICATORS} AS indicators,
    [name FOR name IN {_ACTIVE} IF name IS NOT NULL] AS active
FROM survey_responses, {_levels_sql("survey_responses")}
"""

FITTED_INDICATORS = f"""
SELECT event_id, [name FOR name IN {_UNSEEN} IF name IS NOT NULL] AS unseen_columns,
    if(len(unseen_columns) = 0, {_INDICATORS}, NULL) AS indicators
FROM {DISTINCT_EVENTS}, {_levels_sql("training_panel")}
"""

SCALING_STATISTICS = scaling_statistics_sql("survey_responses")

STANDARDIZED_EVENTS = f"""
SELECT event_id, {", ".join(f"{standardize_sql(name, 'survey_responses')} AS {name}" for name in FEATURES.numeric)}
FROM {DISTINCT_EVENTS}
"""

DESIGN_MATRIX = f"""
WITH training AS {usable_responses_sql("training_panel")}
SELECT row_id, status,
    if(status = 'ok', [{", ".join(standardize_sql(name, "training") for name in FEATURES.numeric)}] || {_INDICATORS}, NULL)
    AS features
FROM (SELECT *, {encoding_status_sql("training")} AS status FROM survey_responses), {_levels_sql("training")}
"""

FOLD_PREPROCESSING = f"""
WITH forms AS {assign_folds_sql(usable_responses_sql("survey_responses"), "row_id")},
paired AS (
    SELECT forms.* EXCLUDE (fold), folds.fold, forms.fold = folds.fold AS own
    FROM forms, (SELECT DISTINCT fold FROM forms) folds
), sizes AS (
    SELECT fold, count(*) FILTER (NOT own) AS fit_rows, count(*) FILTER (own) AS own_rows FROM paired GROUP BY fold
)
SELECT fold, column_name AS feature, fit_rows, avg(value) FILTER (NOT own) AS center,
    coalesce(nullif(stddev_pop(value) FILTER (NOT own), 0), 1) AS spread,
    (avg(value) FILTER (own) - center) / spread AS holdout_mean
FROM {unpivot_sql("paired", FEATURES.numeric)} JOIN sizes USING (fold)
WHERE fit_rows > 0 GROUP BY fold, column_name, fit_rows
UNION ALL
SELECT fold, column_name || '_' || value, fit_rows, 0, 1, count(*) FILTER (own) / own_rows
FROM {unpivot_sql("paired", FEATURES.categorical)} JOIN sizes USING (fold)
WHERE value IS NOT NULL GROUP BY fold, column_name, value, fit_rows, own_rows HAVING bool_or(NOT own)
"""
