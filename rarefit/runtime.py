"""Helpers for sizing partitions, collecting small results to the driver and running Spark jobs concurrently."""

from __future__ import annotations

import math
import re
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8
ROW_GROUP_BYTES = 128 << 20
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BLOCK_BYTES_PER_BATCH = 4 << 20
PACKED_ROWS_PER_TASK = 1 << 22
METHOD_BYTES_SETTING = "spark.sql.codegen.hugeMethodLimit"

# The JVM does not JIT-compile methods with more bytecode than this, so they are interpreted for every row.
MAX_COMPILED_BYTES = 8000


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a large table: the greater of default parallelism and shuffle partitions.

    Spark's default of 200 shuffle partitions is ignored in local mode, where it does not reflect available resources.
    """
    partitions = (
        spark.conf.get(SHUFFLE_SETTING, None)
        if is_local(spark)
        else spark.conf.get(SHUFFLE_SETTING)
    )
    return max(spark.sparkContext.defaultParallelism, int(partitions or 1))


def collect_if_small(rows: DataFrame, limit: int) -> pa.Table | None:
    """Collect ``rows``, or return None if they exceed ``limit``. Only the first files of a large table are read."""
    collected = rows.take(limit + 1)
    return _to_arrow(collected, rows.schema) if len(collected) <= limit else None


def collect_bounded(rows: DataFrame, limit: int, what: str) -> list[dict]:
    """Collect ``rows`` as dicts, raising ValueError rather than truncating if there are more than ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit:,} {what}")
    return [row.asDict() for row in collected]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few tuples via Arrow, so that Spark can read it without starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow(rows, struct), struct)


def _to_arrow(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition across all cores for CPU-heavy work, unless the input files already provide enough splits."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(files) >= cores:
        return rows
    paths = [
        spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(file))
        for file in files
    ]
    hadoop_conf = spark._jsc.hadoopConfiguration()
    total_bytes = sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
    return rows if total_bytes >= cores * ROW_GROUP_BYTES else rows.repartition(cores)


def repartition_round_robin(blocks: DataFrame, num_rows: int) -> DataFrame:
    """Distribute packed blocks totalling ``num_rows`` rows round-robin over an equal number of partitions per core.

    Files rarely divide evenly among cores, so every pass would otherwise wait for a straggler.
    """
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    num_tasks = cores * max(1, math.ceil(num_rows / (cores * PACKED_ROWS_PER_TASK)))
    # The id's lower 33 bits are the row index within its partition. This avoids the sort a plain repartition does.
    index = F.spark_partition_id() + F.monotonically_increasing_id() % (1 << 33)
    return (
        blocks.withColumn("_task", (index % num_tasks).cast("int"))
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Disable whole-stage codegen for stages whose generated methods would be too large to JIT-compile."""
    previous_limit = spark.conf.get(METHOD_BYTES_SETTING)
    spark.conf.set(METHOD_BYTES_SETTING, min(int(previous_limit), MAX_COMPILED_BYTES))
    try:
        yield
    finally:
        # When jobs overlap, only the one that lowered the limit restores it.
        if int(previous_limit) > MAX_COMPILED_BYTES:
            spark.conf.set(METHOD_BYTES_SETTING, previous_limit)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Cap Arrow batches at a few megabytes. A larger configured limit is restored when the last such context exits."""
    # Store this state on the session, because this module's globals are serialized with tasks.
    lock, saved_limits = vars(spark).setdefault(
        "_rarefit_batch_limits", (threading.Lock(), [])
    )
    with lock:
        saved_limits.append(
            spark.conf.get(BATCH_BYTES_SETTING, None) or str(BLOCK_BYTES_PER_BATCH)
        )
        spark.conf.set(
            BATCH_BYTES_SETTING,
            min(_parse_byte_size(saved_limits[-1]), BLOCK_BYTES_PER_BATCH),
        )
    try:
        yield
    finally:
        with lock:
            spark.conf.set(BATCH_BYTES_SETTING, saved_limits.pop())


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as '64MB', into bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit)


@contextmanager
def cached_blocks(blocks: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame with one packed block per row for multiple passes in Python.

    Arrow batch size is capped because a default-sized batch of these rows would load much of a partition at once.
    """
    try:
        with small_batches(blocks.sparkSession):
            yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def rebatch_as_tables(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Regroup a task's record batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        while buffered_rows >= batch_size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, batch_size)
            buffer = table.slice(batch_size).to_batches()
            buffered_rows = buffered_rows - batch_size
    if buffered_rows:
        yield pa.Table.from_batches(buffer)
