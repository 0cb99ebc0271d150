"""Helpers for checkpoint and job output directories on the cluster's shared file system."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from rarefit.runtime import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class _PicklableLock(threading.Semaphore):
    """A lock that unpickles as a new lock, since classes that checkpoint may be serialized to tasks with this module."""

    def __reduce__(self):
        return _PicklableLock, ()


_root_lock = _PicklableLock()
_owned_suffixes: set[str] = set()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. A local session without one gets a temporary folder."""
    sc = spark.sparkContext
    with _root_lock:
        root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not root:
            if not is_local(spark):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            root = tempfile.mkdtemp(prefix="rarefit-")
            atexit.register(shutil.rmtree, root, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def unique_name(prefix: str) -> str:
    """Append a random suffix to ``prefix``, and record it to identify the paths created by this run."""
    suffix = uuid.uuid4().hex[:12]
    _owned_suffixes.add(suffix)
    return f"{prefix}-{suffix}"


def new_folder(spark: SparkSession, job_name: str) -> str:
    """Return a directory path on the shared file system that is unique to this run."""
    return f"{get_checkpoint_root(spark)}/rarefit/{unique_name(job_name)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory, so it survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _open(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file. This is atomic on any file system, so the file can serve as a commit marker."""
    fs, path = _open(spark, file)
    fs.create(path, False).close()


def remove_owned_path(spark: SparkSession, location: str) -> None:
    """Delete a file or directory that this run named with ``unique_name``. Raise ``ValueError`` for any other path."""
    if location.rpartition("-")[2] not in _owned_suffixes:
        raise ValueError(f"{location} was not made by this run")
    fs, path = _open(spark, location)
    fs.delete(path, True)


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a small text file to a temporary path and rename it, so readers never see a partial write."""
    fs, temp_path = _open(spark, unique_name(f"{file}.draft"))
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, _open(spark, file)[1]):
        raise OSError(f"could not create {file}")


def read_text(spark: SparkSession, file: str) -> str:
    fs, path = _open(spark, file)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def _open(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
