"""Write streams to committed tables with exactly-once semantics across restarts."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rarefit.runtime import SHUFFLE_SETTING, task_count
from rarefit.sources.commits import CommittedTable, KeyedTable
from rarefit.sources.outputs import Outputs

# Without a watermark, state grows with the number of keys, so store it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how late duplicates arrive. Only the keys are kept in state.

    Streaming deduplication has no map-side aggregation, so many copies of one record would all go to a single
    task. To limit this skew, duplicates within each Arrow batch are dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key)).append_column(
                "_place", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(key, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(np.asarray(first_indices["_place_min"]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def run_available_now(
    stream: DataFrame,
    mode: str,
    outputs: Outputs,
    write: Callable[[DataFrame, int], None],
) -> None:
    """Process all available input with ``write(batch_df, batch_id)``, resuming from ``<outputs>/checkpoint``."""
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", outputs.path("checkpoint")
    )
    with _temporary_state_settings(outputs.spark):
        query = writer.foreachBatch(write).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply state store and shuffle defaults while a query starts, without overriding the session's own settings."""
    settings = {**STATE_SETTINGS, SHUFFLE_SETTING: task_count(spark)}
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def upsert_stream(
    stream: DataFrame, key: Sequence[str], outputs: Outputs, table_name: str
) -> DataFrame:
    """Upsert a streaming aggregation into ``table_name``, writing only the rows changed by each micro-batch."""
    table = KeyedTable(outputs, table_name, stream.schema.toNullable(), key)
    run_available_now(stream, "update", outputs, table.upsert)
    return table.read()


def overwrite_from_stream(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    outputs: Outputs,
    table_name: str,
) -> DataFrame:
    """After each micro-batch, apply ``transform`` to a small aggregation's full result and overwrite ``table_name``."""
    table = CommittedTable(outputs, table_name, transform(stream).schema.toNullable())
    run_available_now(
        stream,
        "complete",
        outputs,
        lambda df, batch_id: table.replace(transform(df), batch_id),
    )
    return table.read()
