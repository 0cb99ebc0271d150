"""DataFrame helpers shared by the corpus operators. None of them concentrates a hot key in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefit.operators.joins import hint_sort_merge
from rarefit.operators.ordering import BUCKET, with_running_totals
from rarefit.runtime import task_count
from rarefit.sources.folders import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``BATCH_BYTES`` unless already configured, and return ``df`` unchanged.

    Spark's default is 64 MB, and each task holds several copies of a batch off-heap.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls as empty strings, replacing invalid UTF-8 bytes that Arrow would reject."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. A lambda would otherwise re-evaluate it for every element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Keep one row per non-null ID, choosing the row with the smallest hash of ``content_col``."""
    min_hash_row = F.min_by(F.struct("*"), F.xxhash64(content_col)).alias("row")
    return (
        df.filter(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(min_hash_row)
        .select("row.*")
    )


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per ``key``, for joining back to a DataFrame that may be skewed on that key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle.
    Re-deriving the join key forces a separate shuffle of the aggregated side.
    """
    return hint_sort_merge(
        df.groupBy(F.col(key).alias("_key"))
        .agg(F.max(key).alias(key), *aggregates)
        .drop("_key")
    )


def with_offsets(
    df: DataFrame,
    order: Sequence[str],
    amount: Column,
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the sum of ``amount`` over preceding rows, per ``by`` group or over the whole table.

    The table is range-partitioned. Each partition is summed separately, then offset by the totals of earlier ones.
    Rows that tie on ``order`` are also spread across partitions, and their relative order is unspecified.
    """
    input_df = checkpoint(
        df.withColumns({"_amount": amount, "_tie": F.monotonically_increasing_id()})
    )
    partitioned_df = input_df.repartitionByRange(
        task_count(df.sparkSession), *by, *order, "_tie"
    )
    bucketed_df = checkpoint(
        partitioned_df.withColumns({BUCKET: F.spark_partition_id(), "_table": F.lit(0)})
    )
    totals_df = with_running_totals(
        bucketed_df, ["_table", *by], [*order, "_tie"], ["_amount"]
    )
    return totals_df.select(
        *df.columns, (F.col("_amount_so_far") - F.col("_amount")).alias(name)
    )


def tiles_in_row(row: Column, num_columns: Column) -> Column:
    """Return the tile indices in one row of a row-major grid."""
    return F.sequence(row * num_columns, (row + 1) * num_columns - 1)


def tiles_in_column(column: Column, num_rows: Column, num_columns: Column) -> Column:
    """Return the tile indices in one column of a row-major grid."""
    return F.sequence(column, (num_rows - 1) * num_columns + column, num_columns)
