"""CSV ingestion, CSV export and upsert jobs for survey responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.functions.values import constant, nan_as_null_sql
from rarefit.operators import profiling
from rarefit.operators.ingestion import ResponseMerger, LineLoader
from rarefit.runtime import ensure_parallelism
from rarefit.sources import csv_lines
from rarefit.sources.csv_files import DEFAULT_NA_VALUES, read_csv, read_exported_csv
from rarefit.sources.outputs import Outputs
from rarefit.sources.tables import (
    ANSWER_SCHEMA,
    ANSWER_TYPES,
    ANSWERS,
    FEATURES,
    OUTCOME,
    read_table,
)


def csv_scan_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each raw CSV file, with counts of parseable lines and missing values."""
    return csv_lines.infer_line_types(
        csv_lines.deduplicate_lines(read_table(spark, data_dir, "survey_lines"))
    )


def csv_scan_typed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV lines using each file's own header and return the well-formed records.

    Writes all data lines to the ``parsed_lines`` table, and malformed lines to ``rejected_lines`` with their
    raw text and rejection reason.
    """
    outputs = Outputs.of(spark, out_dir, "typed-scan")
    raw_lines = read_table(spark, data_dir, "survey_lines")
    lines = csv_lines.deduplicate_lines(raw_lines)
    header_lookup = csv_lines.build_header_lookup(raw_lines)
    data_lines = lines.filter(csv_lines.is_data())
    headers = csv_lines.parse_valid_headers(lines)
    parsed = csv_lines.parse_lines(data_lines, headers, ANSWER_TYPES, header_lookup)
    parsed = outputs.write_table(
        "parsed_lines", csv_lines.with_rejected_text_only(parsed)
    )
    rejected = parsed.filter("reason IS NOT NULL").select(
        *csv_lines.LINE_KEY, "line_text", "reason"
    )
    outputs.write_table("rejected_lines", rejected)
    return parsed.filter("reason IS NULL").select(*csv_lines.LINE_KEY, *ANSWERS)


def export_survey(spark: SparkSession, data_dir: str, outputs: Outputs) -> str:
    """Write each response's ID and answers to the ``survey_csv`` directory and return its path."""
    survey = read_table(spark, data_dir, "survey_responses").select("row_id", *ANSWERS)
    return outputs.write_csv("survey_csv", ensure_parallelism(survey))


def csv_export_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the survey as CSV with headers and read it back so the round trip can be verified."""
    path = export_survey(spark, data_dir, Outputs.of(spark, out_dir, "export"))
    return read_exported_csv(spark, path, f"row_id bigint, {ANSWER_SCHEMA}")


def export_events(spark: SparkSession, data_dir: str, outputs: Outputs) -> str:
    """Write all events to the ``events_csv`` directory, cycling through the default NA markers for missing values."""
    events = read_table(spark, data_dir, "intake_events").select(
        "event_id", "row_id", *ANSWERS, "remark"
    )
    na_marker = constant(DEFAULT_NA_VALUES, "array<string>")[
        F.pmod("event_id", F.lit(len(DEFAULT_NA_VALUES)))
    ]
    string_cols = {
        name: F.expr(nan_as_null_sql(name, data_type)).cast("string")
        for name, data_type in events.dtypes
    }
    fields = (
        F.coalesce(column, na_marker).alias(name)
        for name, column in string_cols.items()
    )
    return outputs.write_csv("events_csv", ensure_parallelism(events).select(*fields))


def csv_scan_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the events as CSV and read them back with explicit feature types, inferring the rest of the schema.

    Writes the records to the ``events`` table, and each column's type and missing value count to ``columns``.
    """
    outputs = Outputs.of(spark, out_dir, "file-scan")
    scanned = read_csv(
        spark, export_events(spark, data_dir, outputs), FEATURES.types, multi_line=True
    )
    events = outputs.write_table("events", scanned)
    outputs.write_table(
        "columns",
        profiling.column_types(events).join(
            profiling.null_counts(events), "column_name"
        ),
    )
    expected_types = {
        "event_id": "bigint",
        "row_id": "bigint",
        OUTCOME: "string",
        "remark": "string",
    }
    return events.withColumns(
        {
            name: F.col(name).cast(data_type)
            for name, data_type in expected_types.items()
        }
    )


def ingest_survey_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load new raw CSV lines into the ``lines`` table and return a per-file ingestion report."""
    loader = LineLoader(Outputs.of(spark, out_dir, "ingestion"), OUTCOME, FEATURES)
    loader.load(read_table(spark, data_dir, "survey_lines"))
    return loader.report()


def merge_intake_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected responses into the survey data and return the resulting ``responses`` table."""
    merger = ResponseMerger(
        Outputs.of(spark, out_dir, "merge"),
        read_table(spark, data_dir, "survey_responses"),
    )
    merger.merge(read_table(spark, data_dir, "intake_events"))
    return merger.read()
