"""DuckDB SQL fragments for the survey tables, shared by the jobs' reference queries."""

from rarefit.sources.tables import ANSWERS, FEATURES

ANSWER_COLUMNS = ", ".join(ANSWERS)
FEATURE_COLUMNS = ", ".join(FEATURES.names)

LABEL = "CASE heart_disease WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"
ALL_FINITE = (
    f"coalesce({' AND '.join(f'isfinite({name})' for name in FEATURES.numeric)}, false)"
)
DISTINCT_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM intake_events)"
FOLD_RUNS = (
    "(SELECT * FROM model_runs WHERE candidate_no IS NOT NULL AND fold IS NOT NULL)"
)

CONFUSION_COUNTS = """count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp"""


def usable_responses_sql(table: str) -> str:
    """Build SQL that selects labelled responses with finite numeric features and adds ``label``."""
    return f"(SELECT *, {LABEL} AS label FROM {table} WHERE {LABEL} IS NOT NULL AND {ALL_FINITE})"


def assign_folds_sql(table: str, key: str) -> str:
    """Build SQL that adds ``class_position`` and a stratified ``fold`` to labelled rows."""
    return f"""(SELECT *, row_number() OVER (PARTITION BY label ORDER BY {key}) - 1 AS class_position,
        (5 * class_position // count(*) OVER (PARTITION BY label))::INT AS fold FROM {table})"""


def unpivot_sql(table: str, columns: tuple[str, ...]) -> str:
    """Build SQL that unpivots ``columns`` into rows, adding ``column_no``, ``column_name`` and ``value``."""
    selects = (
        f"SELECT *, {index} AS column_no, '{name}' AS column_name, {name} AS value FROM {table}"
        for index, name in enumerate(columns)
    )
    return f"({' UNION ALL '.join(selects)})"


def encoding_status_sql(train_table: str) -> str:
    """Build a SQL expression for a response's encoding status, given the categorical levels in ``train_table``."""
    has_unseen_level = " OR ".join(
        f"({name} IS NOT NULL AND {name} NOT IN (SELECT {name} FROM {train_table} WHERE {name} IS NOT NULL))"
        for name in FEATURES.categorical
    )
    return f"CASE WHEN NOT {ALL_FINITE} THEN 'bad_number' WHEN {has_unseen_level} THEN 'unseen_level' ELSE 'ok' END"
