"""DuckDB reference queries for scoring with stored scorecards."""

from rarefit.sources.tables import FEATURES
from rarefit.sources.tables_sql import ALL_FINITE

_TERM_VALUE = " ".join(
    [
        f"WHEN '{name}' THEN ({name} - center) / if(spread = 0, 1, spread)"
        for name in FEATURES.numeric
    ]
    + [
        f"WHEN '{name}' THEN coalesce({name} = level_name, false)::INT"
        for name in FEATURES.categorical
    ]
)


def scorecard_scores_sql(responses: str, key: str) -> str:
    """Build SQL for each response's margin, predicted class and probability under every stored scorecard."""
    return f"""
    SELECT {key}, model_id, if(finite AND isfinite(total), total, NULL) AS margin, (margin > 0)::INT AS prediction,
        1 / (1 + exp(sigmoid_a * margin + sigmoid_b)) AS probability
    FROM (
        SELECT {key}, model_id, sigmoid_a, sigmoid_b, bool_and({ALL_FINITE}) AS finite,
            intercept + coalesce(sum(weight * CASE column_name {_TERM_VALUE} ELSE 0 END), 0) AS total
        FROM {responses}, (FROM linear_models LEFT JOIN model_terms USING (model_id))
        GROUP BY {key}, model_id, sigmoid_a, sigmoid_b, intercept
    )
    """


LINEAR_SCORES = scorecard_scores_sql("survey_responses", "row_id")
