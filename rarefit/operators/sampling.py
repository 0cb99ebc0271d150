"""Exact, deterministic train/test splits, fold assignment, sampling and permutations.

Input rows need a unique key of one or more columns, and stratified operators also need a binary (0/1)
``label``. Results depend on the seed and the set of keys, never on row order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefit.functions.chance import DEFAULT_SEED, seeded_hash, uniform
from rarefit.functions.values import array_sql, quoted
from rarefit.operators.joins import broadcast_if_small, hint_sort_merge
from rarefit.operators.ordering import (
    BUCKET,
    StratifiedOrder,
    with_row_number,
    compute_range_boundaries,
    with_range_bucket,
)
from rarefit.runtime import task_count

# Default split and sample sizes for a study.
TEST_FRACTION = 0.2
DRAWS_PER_CLASS = 1000
FOLDS = 5
SPOT_CHECK_ROWS = 10

MAX_BROADCAST_ROWS = 50_000
MAX_HEAD_ROWS = 100
COPIES_PER_TASK = 1 << 16


def with_content_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add a unique surrogate key, independent of row order, from each row's content hash and duplicate index."""
    columns = [quoted(column) for column in df.columns]
    batches = (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_digest", F.md5(F.to_json(F.struct(*columns))))
        .withColumn(
            "_first", F.expr(f"explode(sequence(0, _copies - 1, {COPIES_PER_TASK}))")
        )
        .repartition("_digest", "_first")
    )
    exploded = batches.withColumn(
        "_copy",
        F.expr(
            f"explode(sequence(_first, least(_first + {COPIES_PER_TASK}, _copies) - 1))"
        ),
    )
    return exploded.select(
        F.concat_ws("-", "_digest", "_copy").alias(key_col), *columns
    )


def shuffle_within_classes(
    df: DataFrame, key_cols: Sequence[str], seed: int, salt: str
) -> StratifiedOrder:
    """Return a random ordering of the rows within each of the two classes."""
    return StratifiedOrder.at_random(df, key_cols, F.col("label"), 2, seed, salt)


def compute_train_sizes(
    class_sizes: Sequence[int], test_fraction: float = TEST_FRACTION
) -> list[int]:
    """Allocate training rows per class by the largest remainder method, rounding the total test size up."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    if min(class_sizes) < 2:
        raise ValueError(
            f"a stratified split needs two rows of each class, but the sizes are {list(class_sizes)}"
        )
    total = sum(class_sizes)
    train_total = total - math.ceil(total * Fraction(str(test_fraction)))
    train_sizes = [train_total * size // total for size in class_sizes]
    by_remainder = sorted(
        range(len(class_sizes)),
        key=lambda label: -(train_total * class_sizes[label] % total),
    )
    for label in by_remainder[: train_total - sum(train_sizes)]:
        train_sizes[label] += 1
    return train_sizes


def stratified_split(
    df: DataFrame,
    key_cols: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``side`` ('train' or 'test') with exact split sizes, preserving class proportions in both splits."""
    order = shuffle_within_classes(df, key_cols, seed, "split")
    train_sizes = compute_train_sizes(order.sizes, test_fraction)
    is_test = (
        order.part_no({label: [size] for label, size in enumerate(train_sizes)}) == 1
    )
    return df.withColumn("side", F.when(is_test, "test").otherwise("train"))


def stable_split(
    df: DataFrame,
    key_cols: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``side`` by hashing the key. Sizes are approximate, but assignments are stable as the table changes."""
    is_test = uniform(seed, "stable split", *key_cols) < test_fraction
    return df.withColumn("side", F.when(is_test, "test").otherwise("train"))


def with_folds(df: DataFrame, order_by: str, folds: int = FOLDS) -> DataFrame:
    """Add ``fold`` by splitting each class into contiguous, near-equal ranges of the unique ``order_by`` column."""
    order = StratifiedOrder.by_value(df, order_by, F.col("label"), 2)
    starts = {
        label: [-(-fold * size // folds) for fold in range(1, folds)]
        for label, size in enumerate(order.sizes)
    }
    return df.withColumn("fold", order.part_no(starts))


def with_fold_positions(df: DataFrame, order_by: str, folds: int = FOLDS) -> DataFrame:
    """Add ``fold`` as in ``with_folds``, plus each row's ``class_position``. Requires a full sort."""
    order = StratifiedOrder.by_value(df, order_by, F.col("label"), 2)
    num_negatives, num_positives = order.sizes
    fold = F.expr(
        f"int({folds} * position div if(label = 1, {num_positives}, {num_negatives}))"
    )
    return (
        order.numbered()
        .withColumn("fold", fold)
        .withColumnRenamed("position", "class_position")
        .drop("stratum")
    )


@dataclass(frozen=True)
class SamplingPlan:
    """Uniform sampling with replacement from one class's ``pool`` of positions, one draw per ``sample_nos`` entry."""

    stratum: int
    pool: range
    sample_nos: range

    @property
    def reachable(self) -> range:
        """The prefix of the pool that ``positions`` can return, capped at the number of draws."""
        return self.pool[: len(self.sample_nos)]

    def positions(self, spark: SparkSession, seed: int, salt: str) -> DataFrame:
        if self.sample_nos and not self.pool:
            raise ValueError(f"cannot draw from class {self.stratum}: it has no rows")
        draws = spark.range(self.sample_nos.start, self.sample_nos.stop).toDF(
            "sample_no"
        )
        offset = F.pmod(
            seeded_hash(seed, salt, "sample_no"), F.lit(max(1, len(self.pool)))
        )
        if len(self.sample_nos) < len(self.pool):
            # The pool is randomly ordered, so it only matters which draws select the same row. Remapping each
            # offset to the index of its first draw preserves that and avoids reading the rest of the pool.
            offset = (
                F.min("sample_no").over(Window.partitionBy(offset))
                - self.sample_nos.start
            )
        return draws.withColumns(
            {"stratum": F.lit(self.stratum), "position": offset + self.pool.start}
        )


def draw_samples(
    order: StratifiedOrder, plans: Sequence[SamplingPlan], seed: int, salt: str
) -> DataFrame:
    """Sample with replacement from a random ordering according to ``plans``, one row per ``sample_no``."""
    candidates = order.numbered((plan.stratum, plan.reachable) for plan in plans)
    positions = reduce(
        DataFrame.union,
        (plan.positions(candidates.sparkSession, seed, salt) for plan in plans),
    )
    pool = broadcast_if_small(
        candidates, MAX_BROADCAST_ROWS, rows=sum(len(plan.reachable) for plan in plans)
    )
    return positions.join(pool, ["stratum", "position"]).drop("stratum", "position")


def bootstrap(
    df: DataFrame,
    key_cols: Sequence[str],
    n: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``n`` rows uniformly with replacement and add ``sample_no``. ``n`` defaults to the input row count."""
    order = StratifiedOrder.at_random(
        df, key_cols, F.lit(0), 1, seed, "bootstrap order"
    )
    size = order.sizes[0]
    return draw_samples(
        order,
        [SamplingPlan(0, range(size), range(size if n is None else n))],
        seed,
        "bootstrap",
    )


def sample_exactly(
    df: DataFrame, key_cols: Sequence[str], n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement and add ``sample_no``.

    Takes the first ``n`` rows of a random ordering. Small samples use a single scan with a per-partition top-N.
    """
    if n <= MAX_HEAD_ROWS:
        sort_keys = (seeded_hash(seed, "sample", F.lit(0), *key_cols), *key_cols)
        head = df.orderBy(*sort_keys).limit(n).toArrow()
        if len(head) < n:
            raise ValueError(f"cannot take {n} distinct rows from {len(head)}")
        numbered = head.append_column("sample_no", pa.array(range(n), pa.int64()))
        return df.sparkSession.createDataFrame(
            numbered, df.schema.toNullable().add("sample_no", "long")
        )
    order = StratifiedOrder.at_random(df, key_cols, F.lit(0), 1, seed, "sample")
    if order.sizes[0] < n:
        raise ValueError(f"cannot take {n} distinct rows from {order.sizes[0]}")
    return (
        order.numbered([(0, range(n))])
        .withColumnRenamed("position", "sample_no")
        .drop("stratum")
    )


def sample_per_class(
    order: StratifiedOrder, pools: Sequence[range], n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows with replacement from each class's pool, numbering positives first in ``sample_no``."""
    plans = [
        SamplingPlan(1, pools[1], range(n)),
        SamplingPlan(0, pools[0], range(n, 2 * n)),
    ]
    return draw_samples(order, plans, seed, "draws per class")


def balance_fixed(
    df: DataFrame,
    key_cols: Sequence[str],
    n_per_class: int = DRAWS_PER_CLASS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Balance the classes by sampling ``n_per_class`` rows with replacement from each, and add ``sample_no``."""
    order = shuffle_within_classes(df, key_cols, seed, "balance")
    return sample_per_class(
        order, [range(size) for size in order.sizes], n_per_class, seed
    )


def balance_match(df: DataFrame, key_col: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return all positives, numbered by ascending key, then equally many negatives sampled with replacement."""
    positives = StratifiedOrder.by_value(df.filter("label = 1"), key_col, F.lit(0), 1)
    negatives = StratifiedOrder.at_random(
        df.filter("label = 0"), [key_col], F.lit(0), 1, seed, "balance"
    )
    n = positives.sizes[0]
    sampled = draw_samples(
        negatives,
        [SamplingPlan(0, range(negatives.sizes[0]), range(n, 2 * n))],
        seed,
        "matches",
    )
    return (
        positives.numbered()
        .withColumnRenamed("position", "sample_no")
        .drop("stratum")
        .unionByName(sampled)
    )


def undersample(df: DataFrame, key_col: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Randomly undersample the majority class to the size of the minority class.

    ``sample_no`` numbers the positives first, with each class in ascending key order.
    """
    order = shuffle_within_classes(df, [key_col], seed, "undersample")
    size = min(order.sizes)
    balanced = df.filter(order.part_no({0: [size], 1: [size]}) == 0)
    numbered = StratifiedOrder.by_value(balanced, key_col, F.col("label"), 2).numbered()
    return numbered.withColumn(
        "sample_no", F.expr(f"position + (1 - label) * {size}L")
    ).drop("stratum", "position")


def number_rows_by_class(
    df: DataFrame, group_cols: Sequence[str], key_col: str
) -> DataFrame:
    """Add a zero-based ``sample_no`` within each group, ordered by class (positives first), then ascending key."""
    boundaries = compute_range_boundaries(df, key_col)
    class_bucket = F.col(BUCKET) + (1 - F.col("label")) * (len(boundaries) + 1)
    return with_row_number(
        with_range_bucket(df, key_col, boundaries).withColumn(BUCKET, class_bucket),
        group_cols,
        [key_col],
        "sample_no",
    )


def pair_with_donor_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    recipient_cols: Sequence[str],
    donor_cols: Sequence[str],
    repeats: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Per ``repeat_no``, pair each row's ``recipient_cols`` with a ``donor`` struct of a random row's ``donor_cols``.

    Builds ``repeats + 1`` independent random orderings and joins them on position. Each repeat is therefore
    a uniform permutation of the whole table, and every position has exactly ``repeats + 1`` rows.

    If donor columns outnumber recipient columns, they are shuffled only once, for the first ordering. The
    remaining donor orderings then carry only the keys, which are used to look up each donor in the first.
    """
    aliases = {
        name: f"_{i}"
        for i, name in enumerate(
            dict.fromkeys([*key_cols, *recipient_cols, *donor_cols])
        )
    }
    key_aliases = [aliases[name] for name in key_cols]
    lookup_repeats = (
        range(1, repeats) if len(donor_cols) > len(recipient_cols) else range(0)
    )
    direct_repeats = range(repeats - len(lookup_repeats))

    def explode_ids(ordering_ids: Sequence[int]) -> Column:
        return F.explode(F.expr(array_sql(map(str, ordering_ids), "int")))

    def to_struct(columns: Sequence[str]) -> Column:
        return F.struct(*(F.col(aliases[name]).alias(name) for name in columns))

    renamed = df.select(
        *(name if name in key_cols else quoted(name) for name in aliases)
    ).toDF(*aliases.values())
    replicated = renamed.withColumn("_line", explode_ids(range(repeats + 1)))
    order = StratifiedOrder.at_random(
        replicated, key_aliases, F.col("_line"), repeats + 1, seed, "donors"
    )
    recipients = (
        order.only([repeats])
        .numbered()
        .select("position", to_struct(recipient_cols).alias("_own"))
    )

    def replicate_recipients(ordering_ids: Sequence[int]) -> DataFrame:
        return recipients.withColumn("stratum", explode_ids(ordering_ids)).withColumn(
            "party", F.col("stratum")
        )

    key_lookups = None
    if lookup_repeats:
        donor_keys = order.only(lookup_repeats).matched(
            replicate_recipients(lookup_repeats), F.struct(*key_aliases)
        )
        key_lookups = donor_keys.select(
            "party", "_own", "host.*", F.lit(0).alias("_line")
        )
    pairs = order.only(direct_repeats).matched(
        replicate_recipients(direct_repeats), to_struct(donor_cols), key_lookups
    )
    return pairs.select(
        F.col("party").alias("repeat_no"), "_own.*", F.col("host").alias("donor")
    )
