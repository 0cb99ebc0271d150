"""Streams and incremental loads give the same results regardless of arrival order, batching and restarts."""

import contextlib
import random
import shutil
from pathlib import Path

import pytest

from rarefit.features import Features
from rarefit.operators.ingestion import LineLoader
from rarefit.plans import loading, loading_sql
from rarefit.runtime import create_small_dataframe
from rarefit.sources import commits
from rarefit.sources.commits import CommittedTable, KeyedTable
from rarefit.sources.folders import remove_owned_path
from rarefit.sources.tables import FEATURES, OUTCOME
from rarefit.streaming import intake, intake_sql, runner, scores, scores_sql
from tests.support import assert_same_rows, run_sql, read_table_rows, write_table

RESTART_CASES = {
    intake.stream_ingest_lines: ("survey_lines", intake_sql.LOADED_RESPONSES),
    intake.stream_score_intake: ("intake_events", intake_sql.SCORED_EVENTS),
    intake.stream_upsert_scores: ("intake_events", intake_sql.CURRENT_SCORES),
    intake.stream_daily_profile: ("intake_events", intake_sql.DAILY_PROFILE),
    intake.stream_scaler_stats: ("intake_events", intake_sql.SCALING_SHIFTS),
    intake.stream_delayed_labels: (
        "intake_events",
        intake_sql.DELAYED_LABEL_CONFUSION_COUNTS,
    ),
    scores.stream_confusion_matrix: ("run_scores", scores_sql.DAILY_CONFUSION_COUNTS),
    scores.stream_roc_auc: ("run_scores", scores_sql.BINNED_AUC),
    loading.ingest_survey_files: ("survey_lines", loading_sql.LOAD_REPORT),
    loading.merge_intake_responses: ("intake_events", loading_sql.MERGED_RESPONSES),
}


@contextlib.contextmanager
def stopping(after_mark: bool):
    """Inject a failure just before or after the commit marker is written, and expect the job to raise it."""
    original_touch = commits.touch

    def failing_touch(spark, file):
        if after_mark:
            original_touch(spark, file)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(commits, "touch", failing_touch)
        yield


@pytest.mark.parametrize("job", RESTART_CASES)
def test_out_of_order_batches_with_restarts_give_same_result(
    spark, rough_dir, tmp_path, outputs, job
):
    table, sql = RESTART_CASES[job]
    input_dir = str(
        shutil.copytree(
            rough_dir, tmp_path / "feed", ignore=shutil.ignore_patterns(f"{table}.*")
        )
    )
    rows = read_table_rows(rough_dir, table)
    random.Random(3).shuffle(rows)
    rows.sort(key=lambda row: row.get("line_no") == 1 and row["file_id"] % 2)
    batch_size = len(rows) // 3

    write_table(input_dir, table, rows[:batch_size], part="a")
    job(spark, input_dir, outputs.folder)
    write_table(input_dir, table, rows[batch_size : 2 * batch_size], part="b")
    for after_mark in (False, True):
        with stopping(after_mark):
            job(spark, input_dir, outputs.folder)
    write_table(
        input_dir,
        table,
        rows[2 * batch_size :] + (rows[:9] if table != "run_scores" else []),
        part="c",
    )
    for _ in range(2):
        assert_same_rows(job(spark, input_dir, outputs.folder), run_sql(rough_dir, sql))


def test_stream_restores_session_settings(spark, rough_dir):
    scores.stream_confusion_matrix(spark, rough_dir)
    assert not any(spark.conf.get(name, None) for name in runner.STATE_SETTINGS)


def test_every_data_line_is_loaded_or_quarantined_with_raw_text(
    spark, rough_dir, outputs
):
    loading.ingest_survey_files(spark, rough_dir, outputs.folder)
    loader = LineLoader(outputs, OUTCOME, FEATURES)
    assert_same_rows(loader.forms(), run_sql(rough_dir, intake_sql.LOADED_RESPONSES))
    rejected_sql = f"""SELECT DISTINCT * FROM survey_lines ANTI JOIN ({intake_sql.LOADED_RESPONSES}) USING (file_id, line_no)
        WHERE line_no != 1 AND line_text != ''"""
    assert_same_rows(
        loader.quarantine().drop("reason"), run_sql(rough_dir, rejected_sql)
    )
    reasons = {
        "no_header",
        "broken_quoting",
        "field_count",
        "bad_number",
        "bad_label",
        "incomplete",
    }
    assert {row.reason for row in loader.quarantine().collect()} == reasons


def test_load_scans_few_commits_and_only_pending_lines(spark, outputs, monkeypatch):
    monkeypatch.setattr(commits, "MERGED_APPENDS", 2)
    loader = LineLoader(outputs, "outcome", Features(("x",), ("x",)))
    scan = CommittedTable._scan
    scan_sizes = []
    monkeypatch.setattr(
        CommittedTable,
        "_scan",
        lambda self, names: scan_sizes.append(len(names)) or scan(self, names),
    )
    for batch_id in range(12):
        # Each file's header arrives one batch after its first data line and one batch before its second.
        lines = [
            (batch_id, 2, "Yes,1"),
            (batch_id - 1, 1, "outcome,x"),
            (batch_id - 2, 3, "No,2"),
        ][: batch_id + 1]
        batch_df = create_small_dataframe(
            spark, lines, "file_id bigint, line_no bigint, line_text string"
        )
        loader.load_batch(batch_df.coalesce(1), batch_id)
        assert [row.file_id for row in loader._waiting().collect()] == [batch_id]
    assert max(scan_sizes) == 3 and len(loader.forms().inputFiles()) < 20
    assert sorted(row[:2] for row in loader.forms().collect()) == [
        (n // 2, 2 + n % 2) for n in range(21)
    ]
    assert [row.reason for row in loader.quarantine().collect()] == ["no_header"]


def test_appends_survive_compaction_with_failures_and_writer_restarts(
    spark, outputs, monkeypatch
):
    monkeypatch.setattr(commits, "MERGED_APPENDS", 2)
    for batch_id in range(8):
        with stopping(after_mark=batch_id % 3 == 0):
            CommittedTable(outputs, "table", "id bigint").append(
                spark.range(batch_id, batch_id + 1), batch_id
            )
        table = CommittedTable(outputs, "table", "id bigint")
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
        assert sorted(row.id for row in table.read().collect()) == list(
            range(batch_id + 1)
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_upserts_survive_compaction_and_null_keys(spark, outputs, monkeypatch):
    monkeypatch.setattr(commits, "MAX_PENDING_UPSERTS", 2)
    schema, expected = "id int, value int", {}
    table = KeyedTable(outputs, "table", schema, ["id"])
    for batch_id in range(10):
        changes = dict.fromkeys([batch_id % 4 or None, 100 + batch_id], batch_id)
        expected |= changes
        table.upsert(spark.createDataFrame(changes.items(), schema), batch_id)
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )


def test_writer_removes_only_its_own_stale_commits(spark, outputs):
    CommittedTable(outputs, "table", "id bigint").replace(spark.range(1), 0)
    table = CommittedTable(outputs, "table", "id bigint")
    for batch_id in range(1, 5):
        table.replace(spark.range(batch_id), batch_id)
    retained_ids = sorted(
        int(p.name.removeprefix("commit=")[:10])
        for p in Path(outputs.path("table")).glob("commit=*")
    )
    assert retained_ids == [0, 3, 4] and table.read().count() == 4


def test_files_not_owned_by_library_are_not_removed(spark, outputs):
    unowned_file = Path(outputs.path("notes-0123456789ab"))
    unowned_file.parent.mkdir()
    unowned_file.write_text("keep me")
    outputs.write_table("table", spark.range(1))
    with pytest.raises(ValueError, match="not made by this run"):
        remove_owned_path(spark, str(unowned_file))
    assert unowned_file.read_text() == "keep me"
