"""Join helpers that handle key skew and avoid broadcasting tables of unknown size.

Spark estimates table size from compressed files, so it may broadcast millions of rows. Joins between two growing
tables therefore set their strategy explicitly with ``hint_sort_merge`` or ``broadcast_if_small``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from rarefit.runtime import create_small_dataframe, task_count

HOT_KEY_FRACTION = 0.01
MAX_BROADCAST_KEYS = 500_000
BLOOM_MAX_ITEMS_SETTING = "spark.sql.optimizer.runtime.bloomFilter.maxNumItems"

# Gives the Bloom filter a false positive rate of about 1%.
BLOOM_BITS_PER_KEY = 10

# At this multiple of Spark's maximum Bloom filter item count, the false positive rate reaches about 50%.
MAX_BLOOM_LOAD_FACTOR = 4


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk and lets adaptive query execution split skewed partitions."""
    return df.hint("merge")


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS, rows: int | None = None
) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else hint sort-merge. Pass ``rows`` to skip the count."""
    return (
        F.broadcast(df)
        if (df.count() if rows is None else rows) <= max_rows
        else hint_sort_merge(df)
    )


def prefilter_with_bloom(lookup_df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Prefilter ``lookup_df`` to the rows whose integer join ``key`` occurs in ``rows``, plus some false positives.

    Uses a Bloom filter, which Spark caps at 8 MB by default. Filtering is skipped if the keys would saturate it.
    """
    spark = rows.sparkSession
    num_keys = rows.select(F.approx_count_distinct(key)).first()[0]
    if num_keys > MAX_BLOOM_LOAD_FACTOR * int(spark.conf.get(BLOOM_MAX_ITEMS_SETTING)):
        return lookup_df
    key_hash = F.xxhash64(F.col(key).cast("bigint"))
    num_items = F.lit(max(num_keys, 1)).cast("bigint")
    num_bits = num_items * BLOOM_BITS_PER_KEY
    bloom_agg = InternalFunction._invoke_internal_function_over_columns(
        "bloom_filter_agg", key_hash, num_items, num_bits
    )
    # Each task sends a full-size filter, so coalesce to at most one task per core.
    bloom_rows = (
        rows.coalesce(spark.sparkContext.defaultParallelism).select(bloom_agg).collect()
    )
    return lookup_df.filter(
        _might_contain(
            create_small_dataframe(spark, bloom_rows, "bloom_filter binary"), key_hash
        )
    )


def _might_contain(bloom_df: DataFrame, key_hash: Column) -> Column:
    """Build the Bloom filter predicate used by Spark's runtime filters, which is not exposed in SQL or Python."""
    jvm_session = bloom_df.sparkSession._jsparkSession
    jvm_sql = bloom_df.sparkSession._jvm.org.apache.spark.sql
    args = (
        jvm_session.expression(column._jc) for column in (bloom_df.scalar(), key_hash)
    )
    return Column(
        jvm_sql.classic.ExpressionUtils.column(
            jvm_sql.catalyst.expressions.BloomFilterMightContain(*args)
        )
    )


class SaltedLookup:
    """Salted join on an integer ``key`` that distributes hot keys across all tasks by hashing ``spread_by``.

    A single-pass frequent-items sketch of ``rows`` finds at most 100 keys, including every key with over 1% of
    the rows. Milder skew is left to adaptive query execution.
    """

    def __init__(self, rows: DataFrame, key: str, spread_by: str):
        hot_keys = (
            rows.select(key)
            .filter(f"{key} IS NOT NULL")
            .freqItems([key], HOT_KEY_FRACTION)
            .first()[0]
        )
        is_hot = f"{key} IN ({', '.join(map(str, sorted(hot_keys))) or 'NULL'})"
        num_salts = task_count(rows.sparkSession)
        self._key = key
        self._salt = F.expr(
            f"if({key} IS NULL OR {is_hot}, pmod(hash({spread_by}), {num_salts}), 0)"
        )
        self._every_salt = F.expr(
            f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0)))"
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the sketched rows, or a subset of them, to ``lookup_df``. Supports 'inner', 'left', 'semi' and 'anti'."""
        salted_df = rows.withColumn("_salt", self._salt)
        replicated_df = lookup_df.withColumn("_salt", self._every_salt)
        return salted_df.join(replicated_df, [self._key, "_salt"], how).drop("_salt")
