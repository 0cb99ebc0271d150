"""DuckDB reference queries for the exact evaluation jobs."""

from rarefit.sources.tables_sql import CONFUSION_COUNTS, FOLD_RUNS

CLASSIFIED = "(FROM run_scores WHERE label IN (0, 1) AND prediction IN (0, 1))"
_VALID_SCORES = "(FROM run_scores WHERE label IN (0, 1) AND isfinite(probability))"
_SCORED = f"(FROM {CLASSIFIED} WHERE isfinite(probability))"


def rank_sum_auc(scores_table: str, group_by: str) -> str:
    """Build a query for each group's class counts and AUC, using the Mann-Whitney rank sum."""
    return f"""
    SELECT {group_by}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        (sum(label * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY probability)
            + (count(*) OVER (PARTITION BY {group_by}, probability) - 1) / 2 AS mid_rank
        FROM {scores_table}
    ) GROUP BY {group_by}
    """


_STEPS = f"""(
    SELECT run_id, probability AS threshold, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg,
        (sum(pos) OVER falling)::BIGINT AS tp, (sum(neg) OVER falling)::BIGINT AS fp,
        (sum(pos) OVER run)::BIGINT AS positives, (sum(neg) OVER run)::BIGINT AS negatives
    FROM {_VALID_SCORES} GROUP BY run_id, probability
    WINDOW run AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY probability DESC)
    QUALIFY positives > 0 AND negatives > 0
)"""

ACCURACIES = f"""
SELECT run_id, count(*) AS scored_rows, avg((label = prediction)::INT) AS accuracy FROM {CLASSIFIED} GROUP BY run_id
"""

LEADERBOARD = f"""
SELECT *, row_number() OVER (ORDER BY round(balanced_accuracy, 12) DESC NULLS LAST, run_id)::INT AS rank_no
FROM (
    SELECT run_id, model_kind, count(label) AS scored_rows, avg(label) AS prevalence,
        avg((label = prediction)::INT) AS accuracy,
        (avg(prediction) FILTER (label = 1) + avg(1 - prediction) FILTER (label = 0)) / 2 AS balanced_accuracy
    FROM model_runs LEFT JOIN {CLASSIFIED} USING (run_id) WHERE fold IS NULL GROUP BY run_id, model_kind
)
"""

CONFUSION_MATRIX = f"""
SELECT run_id, actual, count(*) FILTER (label = actual AND prediction = 0) AS pred_0,
    count(*) FILTER (label = actual AND prediction = 1) AS pred_1
FROM (SELECT *, unnest([0, 1]) AS actual FROM {CLASSIFIED}) GROUP BY run_id, actual
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, class::VARCHAR AS name,
        coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS "precision",
        coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1_score,
        (count(*) FILTER (label = class))::DOUBLE AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM {CLASSIFIED}) GROUP BY run_id, class
)
SELECT * FROM classes
UNION ALL
SELECT run_id, 'accuracy', avg((label = prediction)::INT) AS share, share, share, share
FROM {CLASSIFIED} GROUP BY run_id
UNION ALL
SELECT run_id, 'macro avg', avg("precision"), avg(recall), avg(f1_score), sum(support) FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1_score, support), sum(support)
FROM classes GROUP BY run_id
"""

ROC_CURVE = f"""
WITH corners AS (
    SELECT * FROM {_STEPS} WINDOW falling AS (PARTITION BY run_id ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1 OR (pos, neg) IS DISTINCT FROM lead((pos, neg)) OVER falling
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC) AS point_no, threshold,
    fp / negatives AS fpr, tp / positives AS tpr
FROM corners
UNION ALL SELECT DISTINCT run_id, 0, NULL, 0, 0 FROM corners
"""

ROC_AUC = rank_sum_auc(_VALID_SCORES, "run_id")

CURVE_AREAS = f"""
SELECT run_id, count(*) AS points, auc AS area FROM ({ROC_CURVE}) JOIN ({ROC_AUC}) USING (run_id) GROUP BY ALL
"""

INTERPOLATED_CURVES = f"""
SELECT run_id, grid_index::INT AS grid_index, grid_index / 99 AS fpr,
    if(grid_index = 0, 0, max(
        if(neg = 0, tp, tp - pos * (99 * fp - grid_index * negatives) / (99 * neg)) / positives)) AS tpr
FROM {_STEPS} JOIN range(100) grid(grid_index) ON grid_index * negatives BETWEEN 99 * (fp - neg) AND 99 * fp
GROUP BY run_id, grid.grid_index
"""

MEAN_CURVES = f"""
SELECT search_id, candidate_no, grid_index, fpr, count(*)::INT AS curves, avg(tpr) AS mean_tpr,
    stddev_pop(tpr) AS std_tpr
FROM ({INTERPOLATED_CURVES}) JOIN {FOLD_RUNS} USING (run_id) GROUP BY ALL
"""

AUC_SPREAD = f"""
WITH strips AS (
    SELECT search_id, candidate_no, (fpr - lag(fpr) OVER curve) * (mean_tpr + lag(mean_tpr) OVER curve) / 2 AS area
    FROM ({MEAN_CURVES}) WINDOW curve AS (PARTITION BY search_id, candidate_no ORDER BY grid_index)
)
SELECT * FROM (
    SELECT search_id, candidate_no, count(*)::INT AS curves, avg(auc) AS mean_auc, stddev_pop(auc) AS std_auc
    FROM ({ROC_AUC}) JOIN {FOLD_RUNS} USING (run_id) WHERE auc IS NOT NULL GROUP BY ALL
) JOIN (SELECT search_id, candidate_no, sum(area) AS mean_curve_auc FROM strips GROUP BY ALL)
USING (search_id, candidate_no)
"""

BEST_THRESHOLDS = f"""
SELECT run_id, threshold, negatives - fp AS tn, fp, positives - tp AS fn, tp,
    tp / positives AS tpr, fp / negatives AS fpr
FROM {_STEPS}
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY tp * negatives - fp * positives DESC, threshold DESC) = 1
"""

SUBGROUP_METRICS = f"""
WITH members AS (
    SELECT run_id, label, prediction, probability,
        unnest(['sex', 'age_category', 'race', 'site_id']) AS column_name,
        unnest([sex, age_category, race, site_id::VARCHAR]) AS group_value
    FROM {_SCORED} JOIN model_runs USING (run_id) JOIN survey_responses USING (row_id) WHERE fold IS NULL
), cells AS (
    SELECT run_id, column_name, group_value, {CONFUSION_COUNTS}, avg((label = prediction)::INT) AS accuracy
    FROM members GROUP BY ALL
)
SELECT cells.*, auc FROM cells JOIN ({rank_sum_auc("members", "run_id, column_name, group_value")}) areas
ON cells.run_id = areas.run_id AND cells.column_name = areas.column_name
    AND cells.group_value IS NOT DISTINCT FROM areas.group_value
"""

RUN_SUMMARIES = f"""
SELECT run_id, count(label) AS scored_rows, any_value(total_rows) - scored_rows AS rejected_rows, {CONFUSION_COUNTS},
    avg((label = prediction)::INT) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_1,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_1,
    coalesce(2 * precision_1 * recall_1 / nullif(precision_1 + recall_1, 0), 0) AS f1_1, any_value(auc) AS auc
FROM (SELECT run_id, count(*) AS total_rows FROM run_scores GROUP BY run_id)
LEFT JOIN {_SCORED} USING (run_id) LEFT JOIN ({rank_sum_auc(_SCORED, "run_id")}) USING (run_id)
GROUP BY run_id
"""
