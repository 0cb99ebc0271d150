"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the cumulative size
of its queue up to and including it, divided by the source's target. Sorting by finish time keeps the sources in
their target proportions in every prefix, and the schedule is truncated when the budget is reached.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefit.functions.chance import DEFAULT_SEED, seeded_hash
from rarefit.llm.frames import text_or_empty, with_offsets, split_words
from rarefit.operators.joins import broadcast_if_small, hint_sort_merge
from rarefit.operators.ordering import BUCKET, bucket_bits, with_running_totals
from rarefit.runtime import collect_bounded, create_small_dataframe
from rarefit.sources.folders import checkpoint

MAX_SOURCES = 200_000
MAX_BROADCAST_ENTRIES = 100_000

Source = str | None
Weights = Mapping[Source, float]


def capped_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: float, epochs: int
) -> dict[Source, float]:
    """Allocate the budget by weight, capping each source at ``epochs`` times its size and redistributing the excess."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    targets = dict.fromkeys(sizes, 0.0)
    sorted_sources = sorted(
        (s for s in sizes if weights.get(s)), key=lambda s: sizes[s] / weights[s]
    )
    remaining_weight = math.fsum(weights[source] for source in sorted_sources)
    for source in sorted_sources:
        share = weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(budget * share, epochs * sizes[source]))
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


@dataclass(frozen=True)
class Mix:
    """A weighted mix of ``corpus``. ``schedule`` has one row per selected document and epoch, in no particular order.

    Its columns are ``doc_id``, ``source``, ``key`` (a hash of id and text), ``size``, ``epoch``, ``finish`` (the
    virtual finish time, about 1 at the end) and ``start`` (the cumulative size of all preceding entries).
    """

    corpus: DataFrame
    measured: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (size times copies), source and copies per input row."""
        with_copies = _with_copies(self.measured, hint_sort_merge(self._copies()))
        sampled_size = (F.col("size") * F.col("copies")).alias("taken")
        return with_copies.select(
            "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all their columns, once for each occurrence in the mix."""
        rows = self.corpus.select(F.struct("*").alias("row"), *_identity_columns())
        with_copies = _with_copies(
            rows, broadcast_if_small(checkpoint(self._copies()), MAX_BROADCAST_ENTRIES)
        )
        return with_copies.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        ).select("row.*")

    def _copies(self) -> DataFrame:
        return self.schedule.groupBy(_join_key()).agg(F.count("*").alias("copies"))


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    budget_share: float = 1.0,
    epochs: int = 1,
    size: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> Mix:
    """Sample whole documents up to ``budget_share`` of their total size, each at most ``epochs`` times.

    ``weights`` maps each ``source`` to a weight, or is a callable that builds the mapping from the sources sorted
    by code point, nulls last. Sources without a weight are excluded. ``size`` defaults to the word count of ``text``.
    Each source ends within about one long document of its target. The result depends on the seed and the rows, not
    on row order or partitioning.

    Null is a valid source and id. Documents of size 0, including null texts, are never selected. Rows with the same
    ``doc_id``, ``source`` and ``text`` are selected together or not at all. Finish time ties are broken by source.
    Empty input yields an empty mix. Weights are held in memory, so more than 200,000 sources raise an error.
    """
    size = (
        F.size(split_words(text_or_empty()))
        if size is None
        else F.greatest(size, F.lit(0))
    )
    rows = checkpoint(
        documents.select(*_identity_columns(), size.cast("bigint").alias("size"))
    )
    totals = collect_bounded(
        rows.groupBy("source").agg(F.sum("size").alias("size")), MAX_SOURCES, "sources"
    )
    totals.sort(key=lambda row: (row["source"] is None, row["source"]))
    sizes = {row["source"]: row["size"] for row in totals}

    resolved_weights = weights(list(sizes)) if callable(weights) else weights
    targets = capped_targets(
        sizes, resolved_weights, budget_share * sum(sizes.values()), epochs
    )
    quotas = create_small_dataframe(
        documents.sparkSession,
        [
            (source, queue_id, sizes[source], targets[source])
            for queue_id, source in enumerate(sizes)
        ],
        "name string, queue int, source_size bigint, target double",
    )
    with_quotas = rows.join(
        F.broadcast(quotas), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")

    queued = _with_finish_times(
        with_quotas.filter("size > 0 AND target > 0"), epochs, seed
    )
    ordered = with_offsets(queued, ["finish", "queue"], F.col("size"), "start")
    within_budget = F.col("start") + F.col("size") <= round(
        math.fsum(targets.values()), 3
    )
    return Mix(documents, with_quotas, ordered.filter(within_budget).drop("queue"))


def _identity_columns() -> list[Column]:
    return [
        F.col("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64("doc_id", "text").alias("key"),
    ]


def _join_key() -> Column:
    """Combine the identity columns into a single null-safe join key."""
    return F.struct("doc_id", "source", "key").alias("entry")


def _with_finish_times(rows: DataFrame, epochs: int, seed: int) -> DataFrame:
    """Compute each document's virtual finish time in each epoch.

    Running totals are computed in buckets of each queue's shuffled order to handle skewed sources.
    """
    entries = rows.groupBy("queue", "source", "target", "doc_id", "key").agg(
        F.sum("size").alias("size")
    )
    bits = bucket_bits(rows.sparkSession)
    epoch_entries = entries.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    )
    sort_key = seeded_hash(seed, "mix", "epoch", "key")
    epoch_offset = F.shiftleft(F.col("epoch").cast("bigint"), bits)
    bucketed = epoch_entries.withColumn(
        BUCKET, epoch_offset + F.shiftright(sort_key, 64 - bits)
    )
    running_totals = with_running_totals(
        bucketed, ["queue"], [sort_key, "doc_id"], ["size"]
    )
    finish_time = (F.col("size_so_far") / F.col("target")).alias("finish")
    return running_totals.select(
        "doc_id", "source", "key", "size", "epoch", "queue", finish_time
    )


def _with_copies(rows: DataFrame, copy_counts: DataFrame) -> DataFrame:
    joined = rows.select("*", _join_key()).join(copy_counts, "entry", "left")
    return joined.withColumn("copies", F.coalesce("copies", F.lit(0)).cast("int"))
