"""Parse CSV files stored as a table of ``(file_id, line_no, line_text)``, where each file has its own header.

Lines are parsed independently, so a file of any size can be distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefit.functions.csv_fields import (
    is_integer,
    is_null_token,
    is_number,
    split_fields,
)
from rarefit.functions.values import constant, quoted
from rarefit.operators.joins import SaltedLookup, broadcast_if_small
from rarefit.sources.folders import checkpoint

LINE_KEY = ("file_id", "line_no")
MAX_BROADCAST_HEADERS = 100_000


def is_header() -> Column:
    return F.expr("line_no = 1")


def is_data() -> Column:
    """Return a predicate for non-header lines that are neither null nor empty. It never evaluates to null."""
    return F.expr("line_no != 1 AND line_text IS NOT NULL AND line_text != ''")


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate lines. Duplicates are exact copies, so comparing whole rows is enough and avoids a sort."""
    return lines.select(*LINE_KEY, "line_text").distinct()


def parse_valid_headers(lines: DataFrame) -> DataFrame:
    """Return ``(file_id, names)`` for each file whose first line is well-formed CSV."""
    headers = lines.filter(is_header() & (F.col("line_text") != ""))
    return headers.select(
        "file_id", split_fields(F.col("line_text")).alias("names")
    ).filter("names IS NOT NULL")


def build_header_lookup(lines: DataFrame) -> SaltedLookup:
    """Build a salted lookup that joins lines to their file's header without skew from large files."""
    return SaltedLookup(lines, "file_id", spread_by="line_no")


def parse_lines(
    lines: DataFrame, headers: DataFrame, types: Mapping[str, str], lookup: SaltedLookup
) -> DataFrame:
    """Parse deduplicated data lines into columns by header name; ``types`` maps each column to 'string' or 'double'.

    Every line is returned. ``reason`` is null for accepted lines, otherwise 'no_header', 'broken_quoting',
    'field_count' or 'bad_number'. Columns missing from a file are null, and undeclared columns are ignored.
    """
    column_names = constant(list(types), "array<string>")
    layouts = headers.select(
        "file_id",
        F.size("names").alias("width"),
        F.transform(
            column_names, lambda name: F.array_position("names", name).cast("int") - 1
        ).alias("places"),
    )
    with_layouts = lookup.join(
        lines, broadcast_if_small(checkpoint(layouts), MAX_BROADCAST_HEADERS), "left"
    )
    with_fields = with_layouts.withColumn("fields", split_fields(F.col("line_text")))
    selected = F.transform("places", lambda index: F.get("fields", index))
    aligned = with_fields.withColumn(
        "texts", F.transform(selected, lambda text: F.when(~is_null_token(text), text))
    )

    reason = (
        F.when(F.col("width").isNull(), "no_header")
        .when(F.col("fields").isNull(), "broken_quoting")
        .when(F.size("fields") != F.col("width"), "field_count")
    )
    for index, data_type in enumerate(types.values()):
        if data_type == "double":
            reason = reason.when(~is_number(F.col("texts")[index]), "bad_number")
    value_exprs = (
        f"if(reason IS NULL, cast(texts[{index}] AS {data_type}), NULL) AS {quoted(name)}"
        for index, (name, data_type) in enumerate(types.items())
    )
    return aligned.withColumn("reason", reason).selectExpr(
        *LINE_KEY, "line_text", "reason", *value_exprs
    )


def with_rejected_text_only(parsed: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for accepted lines, since keeping it would double the storage size."""
    return parsed.withColumn("line_text", F.expr("if(reason IS NULL, NULL, line_text)"))


def infer_line_types(lines: DataFrame) -> DataFrame:
    """Return the valid row count, missing value count and inferred type for each file and header field.

    Headers and values are aggregated in one pass, grouped by file, field count and position. Each header field
    shares its grouping key with the values from lines of the same field count, so no join is needed.
    """
    value = F.col("value")
    group_key = ("file_id", "width", "column_no")
    kind = (
        F.when(is_null_token(value), "missing")
        .when(~is_number(value), "text")
        .when(is_integer(value), "integer")
    )
    with_fields = lines.filter("line_text != ''").withColumn(
        "fields", split_fields(F.col("line_text"))
    )
    exploded_fields = F.posexplode_outer("fields").alias("column_no", "value")
    values = with_fields.select(
        *LINE_KEY, F.size("fields").alias("width"), exploded_fields
    )
    counts = values.groupBy(
        *group_key, F.when(is_header(), value).alias("name"), kind.alias("kind")
    ).count()
    column_stats = counts.groupBy(*group_key).agg(
        F.expr("max(name) AS column_name"),
        F.expr("sum(if(name IS NULL, count, 0)) AS data_rows"),
        F.expr("sum(if(name IS NULL AND kind = 'missing', count, 0)) AS missing"),
        F.expr("sum(if(name IS NULL AND kind = 'text', count, 0)) AS texts"),
        F.expr("sum(if(name IS NULL AND kind = 'integer', count, 0)) AS integers"),
    )
    return column_stats.filter("column_name IS NOT NULL").selectExpr(
        *("file_id", "column_no", "column_name", "data_rows", "missing"),
        """CASE WHEN data_rows = 0 OR texts > 0 THEN 'string'
                WHEN integers = data_rows THEN 'bigint'
                ELSE 'double' END AS inferred_type""",
    )
