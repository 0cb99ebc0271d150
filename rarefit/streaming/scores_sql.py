"""DuckDB reference queries for the final contents of the score streams' output tables."""

from rarefit.operators.auc_estimates import HISTOGRAM_BINS
from rarefit.plans.evaluation_sql import CLASSIFIED, rank_sum_auc
from rarefit.sources.tables_sql import CONFUSION_COUNTS

DAILY_CONFUSION_COUNTS = f"""
SELECT run_id, make_timestamp(epoch_us(scored_at))::DATE AS score_day, {CONFUSION_COUNTS},
    avg((label = prediction)::INT) AS accuracy
FROM {CLASSIFIED} GROUP BY ALL
"""

_BINNED_SCORES = f"""(
    SELECT run_id, label, floor(run_scores.probability * {HISTOGRAM_BINS}) AS probability
    FROM run_scores WHERE label IN (0, 1) AND run_scores.probability BETWEEN 0 AND 1
)"""

BINNED_AUC = rank_sum_auc(_BINNED_SCORES, "run_id")
