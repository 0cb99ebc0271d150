"""Incrementally updated Parquet tables with atomic, idempotent commits. Each supports one writer at a time.

Each write goes to a new directory and is committed once its marker file exists. Interrupted writes are therefore
invisible, replayed writes are skipped, and no file is ever overwritten. A writer deletes its own commits once two
later commits have replaced or compacted them. Commits from earlier runs are left to the storage retention policy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarefit.operators.joins import broadcast_if_small
from rarefit.sources.folders import list_names, remove_owned_path, touch, unique_name
from rarefit.sources.outputs import Outputs

MAX_PENDING_UPSERTS = 32
MERGED_APPENDS = 8


class CommittedTable:
    """A table made of numbered commits, each of which appends rows or replaces the table's contents."""

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = outputs.spark
        self._folder = outputs.path(name)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)
        self._own_commits: list[str] = []

    def next_number(self) -> int:
        markers = self._marks()
        return _parse_commit_number(markers[-1]) + 1 if markers else 0

    def append(
        self, rows: DataFrame, commit_no: int, retain_if: Column | None = None
    ) -> None:
        """Append rows. Every 8th commit compacts the previous 7, every 64th the previous 63, and so on.

        The number of commits to read therefore grows logarithmically. Rows that do not match ``retain_if`` are
        needed only in the latest commit, and are dropped when a later commit compacts theirs.
        """
        span = 1
        while (commit_no + 1) % (span * MERGED_APPENDS) == 0:
            span *= MERGED_APPENDS
        to_compact = [
            name
            for name in self._live_commits()[1]
            if commit_no - span < _parse_commit_number(name) < commit_no
        ]
        if not to_compact:
            self._commit(rows, commit_no, "part")
            return
        retained_df = (
            self._scan(to_compact)
            .filter(F.lit(True) if retain_if is None else retain_if)
            .drop("commit")
        )
        compacted_df = rows.select(*self._schema.names).unionByName(retained_df)
        self._supersede(
            compacted_df, commit_no, f"since{_parse_commit_number(to_compact[0])}"
        )

    def replace(self, rows: DataFrame, commit_no: int) -> None:
        self._supersede(rows, commit_no, "whole")

    def read(self) -> DataFrame:
        """Read the current state of the table. Later commits are not visible in the returned DataFrame."""
        snapshot, deltas = self._live_commits()
        return self._scan(snapshot + deltas).select(*self._schema.names)

    def read_latest(self) -> DataFrame:
        """Read only the rows in the latest commit."""
        return self._scan(self._marks()[-1:]).select(*self._schema.names)

    def _supersede(self, rows: DataFrame, commit_no: int, kind: str) -> None:
        """Commit, then delete this writer's obsolete commits. Those just superseded are kept for active readers."""
        snapshot, deltas = self._live_commits()
        obsolete = [name for name in self._own_commits if name not in snapshot + deltas]
        self._commit(rows, commit_no, kind)
        for name in obsolete:
            self._own_commits.remove(name)
            remove_owned_path(self._spark, f"{self._folder}/_marks/{name}")
            remove_owned_path(self._spark, f"{self._folder}/commit={name}")

    def _commit(self, rows: DataFrame, commit_no: int, kind: str) -> None:
        if commit_no < self.next_number():
            # A streaming query saves state only when its micro-batch is consumed, so consume replayed batches too.
            rows.write.format("noop").mode("append").save()
            return
        name = unique_name(f"{commit_no:010d}-{kind}")
        rows.select(*self._schema.names).write.partitionBy(*self._partition_by).parquet(
            f"{self._folder}/commit={name}"
        )
        touch(self._spark, f"{self._folder}/_marks/{name}")
        self._own_commits.append(name)

    def _marks(self) -> list[str]:
        return list_names(self._spark, f"{self._folder}/_marks")

    def _live_commits(self) -> tuple[list[str], list[str]]:
        """Return the latest full snapshot commit, if any, and the later delta commits not superseded by compaction."""
        snapshot, deltas = [], []
        for name in self._marks():
            kind = name.split("-")[1]
            if kind == "whole":
                snapshot, deltas = [name], []
            elif kind.startswith("since"):
                deltas = [
                    *(
                        delta
                        for delta in deltas
                        if _parse_commit_number(delta) < int(kind.removeprefix("since"))
                    ),
                    name,
                ]
            else:
                deltas.append(name)
        return snapshot, deltas

    def _scan(self, commits: Sequence[str]) -> DataFrame:
        schema = StructType(list(self._schema)).add("commit", "string")
        reader = self._spark.read.schema(schema).options(
            **({"basePath": self._folder} if commits else {})
        )
        return reader.parquet(*(f"{self._folder}/commit={name}" for name in commits))


def _parse_commit_number(commit: str) -> int:
    return int(commit.split("-")[0])


class KeyedTable(CommittedTable):
    """A table with one row per ``key``. An upsert writes only the rows that change."""

    def __init__(
        self, outputs: Outputs, name: str, schema: StructType | str, key: Sequence[str]
    ):
        super().__init__(outputs, name, schema)
        self._key = list(key)

    def upsert(self, rows: DataFrame, commit_no: int) -> None:
        """Insert or replace rows by key. Once enough upserts accumulate, the table is compacted to keep reads cheap."""
        if len(self._live_commits()[1]) < MAX_PENDING_UPSERTS:
            self._commit(rows, commit_no, "part")
            return
        updates_df = rows.persist()
        try:
            self.replace(self._overlay(self.read(), updates_df), commit_no)
        finally:
            updates_df.unpersist()

    def read(self) -> DataFrame:
        snapshot, deltas = self._live_commits()
        if len(snapshot + deltas) < 2:
            return super().read()
        updates_df = self._scan(deltas)
        if len(deltas) > 1:
            latest = F.max_by(F.struct(*self._schema.names), "commit").alias("latest")
            updates_df = updates_df.groupBy(*self._key).agg(latest).select("latest.*")
        updates_df = updates_df.select(*self._schema.names)
        return (
            self._overlay(self._scan(snapshot).drop("commit"), updates_df)
            if snapshot
            else updates_df
        )

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        join_condition = [
            F.col(f"older.{name}").eqNullSafe(F.col(f"newer.{name}"))
            for name in self._key
        ]
        updated_keys_df = broadcast_if_small(updates_df.select(*self._key))
        return (
            base_df.alias("older")
            .join(updated_keys_df.alias("newer"), join_condition, "anti")
            .unionByName(updates_df)
        )
