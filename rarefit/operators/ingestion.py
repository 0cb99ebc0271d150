"""Incremental CSV ingestion into a typed table, and upserts of corrected survey responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefit.features import Features
from rarefit.functions.values import encode_label, quoted
from rarefit.operators.joins import SaltedLookup, broadcast_if_small, hint_sort_merge
from rarefit.operators.validation import unusable_reason
from rarefit.sources import csv_lines
from rarefit.sources.commits import CommittedTable, KeyedTable
from rarefit.sources.csv_lines import LINE_KEY
from rarefit.sources.folders import checkpoint
from rarefit.sources.outputs import Outputs

# Maps each load report column to the quarantine reasons it counts.
REJECTION_REASONS = {
    "malformed": ("no_header", "broken_quoting", "field_count"),
    "bad_number": ("bad_number",),
    "bad_label": ("bad_label",),
    "incomplete": ("incomplete",),
}


class LineLoader:
    """Loads CSV lines into a table partitioned by ``status``.

    'loaded' lines are typed records, keyed by file and line number. 'quarantined' lines keep their raw text and a
    rejection reason. 'waiting' lines are parsed once their header arrives. The rest are 'header' or 'blank'.
    Each load is one atomic commit, so a failure cannot mark a line as seen without storing its record. Each commit
    carries forward all waiting lines, so the next load only rereads those lines and the headers of its own files.
    """

    def __init__(self, outputs: Outputs, outcome: str, features: Features):
        self._outcome, self._features = outcome, features
        feature_ddl = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in features.types.items()
        )
        schema = f"file_id bigint, line_no bigint, label int, {feature_ddl}, line_text string, reason string, status string"
        self._table = CommittedTable(outputs, "lines", schema, partition_by=["status"])

    def load(self, lines_df: DataFrame) -> None:
        """Deduplicate the lines and load those not already in the table."""
        commit_no = self._table.next_number()
        new_df = csv_lines.deduplicate_lines(lines_df)
        if commit_no:
            new_df = new_df.join(
                hint_sort_merge(self._table.read()), list(LINE_KEY), "anti"
            )
        self._file(new_df, commit_no, lines_df)

    def load_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        """Load a micro-batch from a stream that delivers each line exactly once."""
        lines_df = checkpoint(lines_df)
        self._file(lines_df, batch_id, lines_df)

    def forms(self) -> DataFrame:
        """Return the valid records: ``file_id``, ``line_no``, a 0/1 ``label`` and the feature columns."""
        return self._with_status("loaded").select(
            *LINE_KEY, "label", *map(quoted, self._features.names)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined and waiting lines with their raw text and rejection reason."""
        return (
            self._current()
            .filter("reason IS NOT NULL")
            .select(*LINE_KEY, "line_text", "reason")
        )

    def report(self) -> DataFrame:
        """Return per-file counts of data lines, rejections by category, loaded records and loaded positives."""
        rejected = (
            F.count_if(F.col("reason").isin(*reasons)).alias(name)
            for name, reasons in REJECTION_REASONS.items()
        )
        return (
            self._current()
            .groupBy("file_id")
            .agg(
                F.expr("count_if(status NOT IN ('header', 'blank')) AS data_lines"),
                *rejected,
                F.expr("count_if(status = 'loaded') AS loaded"),
                F.expr("count_if(status = 'loaded' AND label = 1) AS positives"),
            )
        )

    def _file(self, new_df: DataFrame, commit_no: int, batch_df: DataFrame) -> None:
        """Classify and commit ``new_df``, the unseen lines of ``batch_df``, and reprocess any waiting lines."""
        is_data = csv_lines.is_data()
        line_cols = (*LINE_KEY, "line_text")
        data_df = new_df.filter(is_data).select(*line_cols)
        input_df = batch_df.select(*line_cols)
        headers_df = csv_lines.parse_valid_headers(new_df)
        if commit_no:
            waiting_df = self._waiting().select(*line_cols)
            data_df = data_df.union(waiting_df)
            input_df = input_df.union(waiting_df)
            headers_df = headers_df.union(
                self._stored_headers(input_df.select("file_id").distinct())
            )
        classified_df = self._classify(
            data_df, headers_df, csv_lines.build_header_lookup(input_df)
        )
        non_data_df = new_df.filter(~is_data).withColumn(
            "status", F.when(csv_lines.is_header(), "header").otherwise("blank")
        )
        self._table.append(
            classified_df.unionByName(non_data_df, allowMissingColumns=True),
            commit_no,
            F.col("status") != "waiting",
        )

    def _classify(
        self, data_df: DataFrame, headers_df: DataFrame, lookup: SaltedLookup
    ) -> DataFrame:
        parsed_df = csv_lines.parse_lines(
            data_df,
            headers_df,
            {self._outcome: "string", **self._features.types},
            lookup,
        )
        labelled_df = parsed_df.withColumn("label", encode_label(self._outcome))
        validated_df = labelled_df.withColumn(
            "reason", F.coalesce("reason", unusable_reason(self._features))
        )
        status_sql = """CASE WHEN reason IS NULL THEN 'loaded'
                         WHEN reason = 'no_header' THEN 'waiting'
                         ELSE 'quarantined' END"""
        return csv_lines.with_rejected_text_only(validated_df).withColumn(
            "status", F.expr(status_sql)
        )

    def _with_status(self, status: str) -> DataFrame:
        return self._table.read().filter(F.col("status") == status)

    def _waiting(self) -> DataFrame:
        return self._table.read_latest().filter("status = 'waiting'")

    def _stored_headers(self, files_df: DataFrame) -> DataFrame:
        """Read the committed headers of the given files. The ``file_id`` range filter lets the scan skip older files."""
        num_files, min_id, max_id = files_df.agg(
            F.count("*"), F.min("file_id"), F.max("file_id")
        ).first()
        stored_df = self._with_status("header").filter(
            F.col("file_id").between(min_id, max_id)
        )
        return csv_lines.parse_valid_headers(
            stored_df.join(
                broadcast_if_small(files_df, rows=num_files), "file_id", "semi"
            )
        )

    def _current(self) -> DataFrame:
        """Return each line once. Every load rewrites the waiting lines, so those come from the latest commit only."""
        return (
            self._table.read()
            .filter("status != 'waiting'")
            .unionByName(self._waiting())
        )


def version_order() -> Column:
    """Return the sort key for a response's versions: ``answered_at``, then ``event_id``, both with nulls first."""
    return F.struct("answered_at", "event_id")


class ResponseMerger:
    """Maintains the latest version of each ``row_id`` in a table initialized from a survey and updated by events.

    The ``outcome`` column records whether a response was 'kept' from the survey, 'updated' or 'inserted'.
    """

    def __init__(self, outputs: Outputs, survey_df: DataFrame):
        self._fields = [quoted(name) for name in survey_df.columns if name != "row_id"]
        initial_df = survey_df.selectExpr(
            "row_id", "bigint(NULL) AS event_id", "'kept' AS outcome", *self._fields
        )
        self._table = KeyedTable(
            outputs, "responses", initial_df.schema.toNullable(), ["row_id"]
        )
        if not self._table.next_number():
            self._table.replace(initial_df, 0)

    def merge(self, events_df: DataFrame) -> None:
        """Upsert the events that are newer than the stored version. The merge is idempotent.

        Events are first deduplicated per ``row_id`` with map-side aggregation, so a hot key causes no skew.
        """
        event = F.struct("event_id", *self._fields)
        latest_df = events_df.groupBy("row_id").agg(
            F.max_by(event, version_order()).alias("event")
        )
        stored_df = self.read().select(
            "row_id", version_order().alias("stored"), F.col("outcome").alias("was")
        )
        joined_df = latest_df.select("row_id", "event.*").join(
            hint_sort_merge(stored_df), "row_id", "left"
        )
        upserts_df = joined_df.filter(
            F.col("was").isNull() | (version_order() > F.col("stored"))
        )
        outcome = F.expr("if(was IN ('kept', 'updated'), 'updated', 'inserted')")
        self._table.upsert(
            upserts_df.withColumn("outcome", outcome).drop("stored", "was"),
            self._table.next_number(),
        )

    def read(self) -> DataFrame:
        return self._table.read()
