"""DuckDB reference queries for the tuning jobs that have exact results."""

from rarefit.plans.neighbours_sql import PANEL, VOTES, nearest
from rarefit.sources.tables_sql import (
    ANSWER_COLUMNS,
    DISTINCT_EVENTS,
    FOLD_RUNS,
    assign_folds_sql,
)

CANDIDATE_PARAMETERS = """
WITH RECURSIVE axes AS (
    SELECT *, dense_rank() OVER (PARTITION BY search_id ORDER BY param_name) AS axis FROM search_grids
), combinations AS (
    SELECT search_id, [value_no] AS choice FROM axes WHERE axis = 1
    UNION ALL
    SELECT search_id, list_append(choice, value_no) FROM combinations JOIN axes USING (search_id)
    WHERE axis = len(choice) + 1
), numbered AS (
    SELECT search_id, choice, (row_number() OVER (PARTITION BY search_id ORDER BY choice) - 1)::INT AS candidate_no
    FROM (FROM combinations QUALIFY len(choice) = max(len(choice)) OVER (PARTITION BY search_id))
)
SELECT search_id, candidate_no, param_name, param_value
FROM numbered JOIN axes USING (search_id) WHERE choice[axis] = value_no
"""

CANDIDATE_SCORES = f"""
WITH accuracies AS (
    SELECT run_id, avg((label = prediction)::INT) AS accuracy
    FROM run_scores WHERE label IN (0, 1) AND prediction IN (0, 1) GROUP BY run_id
), scores AS (
    SELECT search_id, candidate_no, count(*)::INT AS runs, count(accuracy)::INT AS scored_runs,
        if(runs = scored_runs, avg(accuracy), NULL) AS mean_accuracy,
        if(runs = scored_runs, stddev_pop(accuracy), NULL) AS std_accuracy
    FROM {FOLD_RUNS} LEFT JOIN accuracies USING (run_id) GROUP BY search_id, candidate_no
)
SELECT *, row_number() OVER (
    PARTITION BY search_id ORDER BY round(mean_accuracy, 12) DESC NULLS LAST, candidate_no)::INT AS rank_no
FROM scores
"""

WINNING_PARAMETERS = f"""
SELECT search_id, param_name, param_value, candidate_no, mean_accuracy AS best_score
FROM ({CANDIDATE_SCORES}) JOIN ({CANDIDATE_PARAMETERS}) USING (search_id, candidate_no)
WHERE rank_no = 1 AND mean_accuracy IS NOT NULL
"""

_VOTE = f"if(weights = 'uniform', {VOTES['uniform']}, {VOTES['distance']})"


def _held_out_neighbours_sql(fold: int) -> str:
    training = f"(FROM panel WHERE fold != {fold})"
    held_out = f"(FROM panel WHERE fold = {fold})"
    return f"({nearest(training, 'sample_id', held_out, 'query_id', 20)})"


NEIGHBOUR_SEARCH = f"""
WITH panel AS (SELECT *, sample_id AS query_id FROM {assign_folds_sql(PANEL, "sample_id")}),
candidates(candidate_no, k, weights) AS (
    VALUES (0, 5, 'uniform'), (1, 5, 'distance'), (2, 10, 'uniform'),
           (3, 10, 'distance'), (4, 20, 'uniform'), (5, 20, 'distance')
), votes AS (
    SELECT candidate_no, query_id, (round({_VOTE}, 9) > 0.5)::INT AS prediction
    FROM ({" UNION ALL ".join(map(_held_out_neighbours_sql, range(5)))}) JOIN candidates ON neighbour_no <= k
    GROUP BY candidate_no, weights, query_id
), accuracies AS (
    SELECT candidate_no, k, weights, fold, avg((prediction IS NOT DISTINCT FROM label)::INT) AS accuracy
    FROM (FROM panel, candidates) LEFT JOIN votes USING (candidate_no, query_id) GROUP BY ALL
)
SELECT candidate_no, k, weights, list(accuracy ORDER BY fold) AS fold_accuracies, avg(accuracy) AS mean_accuracy,
    row_number() OVER (ORDER BY round(avg(accuracy), 12) DESC, candidate_no) = 1 AS is_best
FROM accuracies GROUP BY candidate_no, k, weights
"""

BEST_MODEL_SCORES = f"""
WITH best AS (SELECT k, weights FROM ({NEIGHBOUR_SEARCH}) WHERE is_best), shares AS (
    SELECT event_id, {_VOTE} AS probability
    FROM ({nearest(PANEL, "sample_id", DISTINCT_EVENTS, "event_id", 20)}) JOIN best ON neighbour_no <= k
    GROUP BY event_id, weights
)
SELECT event_id, row_id, {ANSWER_COLUMNS}, k, weights,
    (round(probability, 9) > 0.5)::INT AS predicted_heart_disease, probability AS probability_heart_disease
FROM (FROM {DISTINCT_EVENTS}, best) LEFT JOIN shares USING (event_id)
"""
