"""Brute-force DuckDB reference queries for the exact nearest-neighbour jobs. Only suitable for small tables."""

from rarefit.plans.encoding_sql import standardize_sql
from rarefit.sources.tables import FEATURES
from rarefit.sources.tables_sql import (
    DISTINCT_EVENTS,
    encoding_status_sql,
    usable_responses_sql,
)

PANEL = usable_responses_sql("training_panel")

_SQUARED_DISTANCE = " + ".join(
    [f"pow(q.{name} - t.{name}, 2)" for name in FEATURES.numeric]
    + [
        f"if(q.{name} = t.{name}, 0, (q.{name} IS NOT NULL)::INT + (t.{name} IS NOT NULL)::INT)"
        for name in FEATURES.categorical
    ]
)

VOTES = {
    "uniform": "avg(label)",
    "distance": "coalesce(avg(label) FILTER (distance = 0), sum(label / distance) / sum(1 / distance))",
}


def nearest(
    training: str, training_key: str, queries: str, query_key: str, k: int
) -> str:
    """Build SQL that finds the ``k`` nearest training rows for each query row that can be scored."""
    scaled_columns = ", ".join(
        f"{standardize_sql(name, 'training')} AS {name}" for name in FEATURES.numeric
    )
    return f"""
    WITH training AS {training}, pairs AS (
        SELECT q.{query_key}, t.{training_key}, t.label, {_SQUARED_DISTANCE} AS squared
        FROM (SELECT * REPLACE ({scaled_columns}) FROM {queries} WHERE {encoding_status_sql("training")} = 'ok') q,
             (SELECT * REPLACE ({scaled_columns}) FROM training) t
    ), lists AS (
        SELECT {query_key}, min((round(squared, 9), {training_key}, label, sqrt(squared)), {k}) AS found
        FROM pairs GROUP BY {query_key}
    )
    SELECT {query_key}, place::INT AS neighbour_no, entry[2] AS {training_key}, entry[3] AS label, entry[4] AS distance
    FROM (SELECT {query_key}, unnest(found) AS entry, generate_subscripts(found, 1) AS place FROM lists)
    """


def event_votes_sql(k: int, weights: str) -> str:
    """Build SQL for each event's ``probability`` and ``prediction`` from a k-NN vote over the training panel."""
    return f"""
    SELECT event_id, {VOTES[weights]} AS probability, (round(probability, 9) > 0.5)::INT AS prediction
    FROM ({nearest(PANEL, "sample_id", DISTINCT_EVENTS, "event_id", k)}) GROUP BY event_id
    """


NEAREST_PANEL_ROWS = nearest(PANEL, "sample_id", DISTINCT_EVENTS, "event_id", 5)
NEAREST_SURVEY_ROWS = nearest(
    usable_responses_sql("survey_responses"),
    "row_id",
    "training_panel",
    "sample_id",
    20,
)
UNIFORM_VOTES = event_votes_sql(10, "uniform")
WEIGHTED_VOTES = event_votes_sql(20, "distance")
