"""Streaming jobs that ingest, score and monitor incoming survey responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.functions.values import constant, nan_as_null_sql, utc_date
from rarefit.models.knn import KnnClassifier
from rarefit.models.scorecards import Scorecards
from rarefit.operators import metrics
from rarefit.operators.encoding import ENCODED
from rarefit.operators.ingestion import LineLoader, version_order
from rarefit.operators.profiling import scaling_statistics, with_prevalence
from rarefit.plans.encoding import scaler_fit
from rarefit.plans.neighbours import panel_index
from rarefit.sources.commits import CommittedTable
from rarefit.sources.csv_lines import LINE_KEY
from rarefit.sources.outputs import Outputs
from rarefit.sources.tables import (
    APPENDED_NAMES,
    FEATURES,
    OUTCOME,
    read_table,
    stream_table,
    with_label,
)
from rarefit.streaming.runner import (
    run_available_now,
    deduplicate_stream,
    overwrite_from_stream,
    upsert_stream,
)


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest CSV lines and return all usable responses. The ``lines`` table buffers lines until their header arrives."""
    outputs = Outputs.of(spark, out_dir, "line-stream")
    loader = LineLoader(outputs, OUTCOME, FEATURES)
    lines = deduplicate_stream(stream_table(spark, data_dir, "survey_lines"), LINE_KEY)
    run_available_now(lines, "append", outputs, loader.load_batch)
    return loader.forms()


def stream_score_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each distinct event by its five nearest neighbours in the panel and append it to ``scored_events``.

    The table is partitioned by ``status``, so events that cannot be scored are quarantined in separate partitions.
    """
    outputs = Outputs.of(spark, out_dir, "intake-scores")
    model = KnnClassifier(panel_index(spark, data_dir, k=5))
    score_schema = "{probability} double, {prediction} int".format(**APPENDED_NAMES)
    schema = f"event_id bigint, row_id bigint, status string, {score_schema}"
    table = CommittedTable(outputs, "scored_events", schema, partition_by=["status"])

    def append_batch(events: DataFrame, batch_id: int) -> None:
        table.append(
            model.score(events, "event_id", "row_id").withColumnsRenamed(
                APPENDED_NAMES
            ),
            batch_id,
        )

    events = stream_table(spark, data_dir, "intake_events").select(
        "event_id", "row_id", *FEATURES.names
    )
    run_available_now(
        deduplicate_stream(events, ["event_id"]), "append", outputs, append_batch
    )
    return table.read()


def stream_upsert_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the latest version of each response with every stored scorecard and upsert into ``current_scores``."""
    models = Scorecards.load(spark, data_dir, FEATURES)
    events = models.encoder.encode(
        stream_table(spark, data_dir, "intake_events"),
        "row_id",
        "event_id",
        "answered_at",
    )
    latest = events.groupBy("row_id").agg(
        F.max_by(F.struct("event_id", *ENCODED), version_order()).alias("latest")
    )
    key = ["row_id", "model_id"]
    scores = models.predict(latest.select("row_id", "latest.*")).select(
        *key, "event_id", "prediction", "probability"
    )
    return upsert_stream(
        scores, key, Outputs.of(spark, out_dir, "current-scores"), "current_scores"
    )


def stream_daily_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ``daily_profile``: total and incomplete event counts and prevalence per site and UTC response date."""
    null_checks = (
        f"{nan_as_null_sql(name, data_type)} IS NULL"
        for name, data_type in FEATURES.types.items()
    )
    events = with_label(stream_table(spark, data_dir, "intake_events")).select(
        "event_id",
        "site_id",
        "label",
        utc_date(F.coalesce("answered_at", "received_at")).alias("answer_day"),
        F.expr(" OR ".join(null_checks)).alias("has_gap"),
    )
    key = ["site_id", "answer_day"]
    counts = (
        deduplicate_stream(events, ["event_id"])
        .groupBy(*key)
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("count_if(has_gap) AS incomplete"),
            F.expr("count(label) AS labelled"),
            F.expr("count_if(label = 1) AS positives"),
        )
    )
    return upsert_stream(
        with_prevalence(counts),
        key,
        Outputs.of(spark, out_dir, "daily-profile"),
        "daily_profile",
    )


def stream_scaler_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ``scaling``: numeric statistics of new responses and their mean ``shift`` in survey standard deviations."""
    survey_stats = {
        row["column_name"]: [row["mean"], row["spread"]]
        for row in scaler_fit(spark, data_dir).collect()
    }
    baseline = constant(survey_stats, "map<string, array<double>>")[
        F.col("column_name")
    ]
    shift = ((F.col("mean") - baseline[0]) / baseline[1]).alias("shift")
    events = stream_table(spark, data_dir, "intake_events").select(
        "event_id", *FEATURES.numeric
    )
    statistics = scaling_statistics(
        deduplicate_stream(events, ["event_id"]), FEATURES.numeric
    )
    outputs = Outputs.of(spark, out_dir, "intake-scaling")
    return overwrite_from_stream(
        statistics, lambda df: df.drop("spread").select("*", shift), outputs, "scaling"
    )


def stream_delayed_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each stored scorecard's confusion counts for responses scored before their label was known.

    For each response and model, the ``outcomes`` table stores the prediction from the first event and the
    label from the latest labelled event. The prediction is null if the first event already had a label.
    """
    scorecards = Scorecards.load(spark, data_dir, FEATURES)
    events = with_label(stream_table(spark, data_dir, "intake_events"))
    histories = (
        scorecards.encoder.encode(events, "row_id", "event_id", "answered_at", "label")
        .groupBy("row_id")
        .agg(
            F.min_by(
                F.struct(F.isnull("label").alias("blind"), *ENCODED), version_order()
            ).alias("first"),
            F.max_by("label", F.when(F.isnotnull("label"), version_order())).alias(
                "label"
            ),
        )
    )
    scored = scorecards.predict(
        histories.select("row_id", "label", "first.*")
    ).selectExpr(
        "row_id", "model_id", "if(blind, prediction, NULL) AS prediction", "label"
    )
    outcomes = upsert_stream(
        scored,
        ["row_id", "model_id"],
        Outputs.of(spark, out_dir, "delayed-labels"),
        "outcomes",
    )
    model_ids = read_table(spark, data_dir, "linear_models").select("model_id")
    counts = model_ids.join(
        metrics.confusion_counts(outcomes, ["model_id"]), "model_id", "left"
    ).fillna(0)
    return counts.select("*", *metrics.metric_columns("accuracy"))
