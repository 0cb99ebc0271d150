"""Scalability tests: scan pruning, no partition skew, no implicit cross joins, and recovery from lost tasks."""

import contextlib
import io
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rarefit.models import linear
from rarefit.operators import ordering, roc
from rarefit.operators.joins import SaltedLookup, hint_sort_merge
from rarefit.operators.sampling import sample_exactly, pair_with_donor_rows
from rarefit.plans import encoding, sampling
from rarefit.runtime import BATCH_BYTES_SETTING, collect_bounded, small_batches
from rarefit.sources import folders
from rarefit.sources.csv_files import read_csv
from rarefit.sources.outputs import Outputs
from rarefit.sources.tables import FEATURES
from tests.support import (
    assert_same_rows,
    session_settings,
    sum_shuffle_metric,
    write_table,
)


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def max_codegen_method_size(df) -> int:
    """Return the bytecode size, in bytes, of the largest method generated by whole-stage codegen."""
    debug = df.sparkSession._jvm.org.apache.spark.sql.execution.debug.package
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def max_partition_fraction(df) -> float:
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.fixture
def sixteen_tasks(spark):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        yield


@pytest.mark.parametrize("job", [sampling.stratified_split, encoding.design_matrix])
def test_splitting_and_encoding_do_not_shuffle(spark, rough_dir, job):
    assert "Exchange" not in get_query_plan(job(spark, rough_dir))


@pytest.mark.parametrize("job", [sampling.lookup_rows, sampling.shuffle_donors])
def test_unbounded_tables_are_not_broadcast_even_when_small(spark, rough_dir, job):
    assert "Broadcast" not in get_query_plan(job(spark, rough_dir))


@pytest.mark.parametrize("levels, is_fused", [(4, True), (7, False)])
def test_wide_table_write_respects_jit_method_size_limit(
    spark, tmp_path, monkeypatch, levels, is_fused
):
    setting = "spark.sql.codegen.hugeMethodLimit"
    original_write = Outputs.write_table
    writes = {}

    def spy_write_table(self, name, df):
        writes[name] = df, int(spark.conf.get(setting))
        return original_write(self, name, df)

    responses = [
        {"row_id": level, **dict.fromkeys(FEATURES.categorical, str(level))}
        for level in range(levels)
    ]
    write_table(tmp_path, "survey_responses", responses)
    monkeypatch.setattr(Outputs, "write_table", spy_write_table)
    original_limit = spark.conf.get(setting)
    encoding.one_hot_wide(spark, str(tmp_path))
    wide_df, limit = writes["wide"]
    assert limit <= 8000 and (max_codegen_method_size(wide_df) <= limit) == is_fused
    assert [field.name for field in wide_df.schema if field.nullable] == [
        "row_id",
        *FEATURES.numeric,
    ]
    assert spark.conf.get(setting) == original_limit


def test_one_hot_encoding_handles_blank_and_duplicate_responses(
    spark, tmp_path, outputs
):
    responses = [{"row_id": 1, "sex": "", "race": "a"}] * 2 + [
        {"row_id": 1, "sex": "b"},
        {"row_id": 2},
        {"race": "a"},
    ]
    write_table(tmp_path, "survey_responses", responses)
    result_df = encoding.one_hot_wide(spark, str(tmp_path), outputs.folder)
    expected = [
        (None, [0, 0, 1]),
        (1, [0, 1, 0]),
        (1, [1, 0, 1]),
        (1, [1, 0, 1]),
        (2, [0, 0, 0]),
    ]
    wide_df = outputs.read_table("wide").withColumn(
        "indicators", F.array("sex_", "sex_b", "race_a")
    )
    for df in (result_df, wide_df):
        assert (
            df.select("row_id", "indicators").orderBy("row_id", "indicators").collect()
            == expected
        )


def test_small_sample_scans_once_and_is_prefix_of_larger_sample(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    small_sample = sample_exactly(
        spark.range(5000).mapInArrow(count_rows, "id bigint"), ["id"], 10
    ).toArrow()
    assert rows_scanned.value == 5000
    assert_same_rows(
        small_sample,
        sample_exactly(spark.range(5000), ["id"], 1000).filter("sample_no < 10"),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, rough_dir):
    plan = get_query_plan(sampling.class_filter(spark, rough_dir))
    assert (
        "EqualTo(heart_disease,Yes)" in plan
        and "ReadSchema: struct<row_id:bigint,heart_disease:string>" in plan
    )


def test_single_large_run_or_class_does_not_skew_partitions(spark, sixteen_tasks):
    df = spark.range(60_000).selectExpr(
        "id", "1 AS run_id", "int(id % 9 = 0) AS label", "sqrt(id) AS probability"
    )
    steps_df = roc.roc_steps(roc.count_by_threshold(df, ["run_id"]), ["run_id"])
    assert max_partition_fraction(folders.checkpoint(steps_df)) < 0.15
    numbered_df = ordering.StratifiedOrder.by_value(
        df, "id", F.col("label"), 2
    ).numbered()
    assert max_partition_fraction(folders.checkpoint(numbered_df)) < 0.15


@pytest.mark.parametrize("hot_key", ["-9223372036854775808L", "NULL"])
def test_salted_lookup_spreads_hot_key_across_partitions(spark, sixteen_tasks, hot_key):
    df = spark.range(60_000).selectExpr("id", f"if(id % 3 = 0, {hot_key}, id) AS key")
    lookup_df = hint_sort_merge(df.select("key").distinct())
    joined_df = folders.checkpoint(
        SaltedLookup(df, "key", "id").join(df, lookup_df, "left")
    )
    assert joined_df.count() == 60_000 and max_partition_fraction(joined_df) < 0.15


def test_plans_stay_small_at_cluster_parallelism(spark, rough_dir, monkeypatch):
    expected = sampling.balance_without_replacement(spark, rough_dir).toArrow()
    monkeypatch.setattr(ordering, "BUCKETS_PER_TASK", 2048)
    assert_same_rows(sampling.balance_without_replacement(spark, rough_dir), expected)


def test_checkpoint_writes_to_shared_directory(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(root.glob("*/rdd-*"))
    checkpointed_df = folders.checkpoint(spark.range(3))
    assert (
        set(root.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert folders.new_folder(spark, "job").startswith(str(root))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_root(session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 5 ids"):
        collect_bounded(spark.range(6), 5, "ids")


def test_packed_rows_read_large_partition_in_small_batches(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes]})

    spark.conf.unset(BATCH_BYTES_SETTING)
    exprs = (
        "0 AS `group`",
        "int(id % 2) AS label",
        "array_repeat(double(id), 20) AS numbers",
        "array(0) AS codes",
    )
    with linear.PackedRows(
        spark.range(0, 100_000, 1, 1).selectExpr(*exprs), {0: 21}
    ) as packed:
        batch_sizes = [
            size
            for (size,) in packed._blocks.mapInArrow(
                get_batch_sizes, "bytes bigint"
            ).collect()
        ]
    assert sum(batch_sizes) > 15 << 20 and max(batch_sizes) < 5 << 20


def test_csv_null_markers_add_no_extra_case_branches(spark, tmp_path):
    (tmp_path / "forms.csv").write_text("a.b,c\nyes,n/a\nNULL,no\n")
    df = read_csv(spark, str(tmp_path))
    assert [tuple(row) for row in df.collect()] == [("yes", None), (None, "no")]
    assert get_query_plan(df).count("WHEN") <= 2


def test_donor_values_are_shuffled_only_once(spark, rough_dir):
    keys = re.findall(
        r"Exchange hashpartitioning\((\w+)",
        get_query_plan(sampling.shuffle_donors(spark, rough_dir)),
    )
    assert keys == ["_cell", "_cell"]


@pytest.mark.parametrize("repeats", [2, 4])
def test_extra_repeats_do_not_reshuffle_donor_columns(spark, sixteen_tasks, repeats):
    df = spark.range(200).selectExpr("id", "rpad(id, 10000, '.') AS text")
    paired_df = pair_with_donor_rows(df, ["id"], ["id"], ["id", "text"], repeats)
    assert 1 < sum_shuffle_metric(paired_df, "dataSize") / (200 * 10_000) < 1.2


@pytest.mark.parametrize(
    "own, held", [("1g", 4 << 20), ("64k", 64 << 10), ("1000b", 1000)]
)
def test_batch_size_stays_capped_until_last_overlapping_job_ends(spark, own, held):
    with session_settings(
        spark, {BATCH_BYTES_SETTING: own}
    ), contextlib.ExitStack() as first_job:
        first_job.enter_context(small_batches(spark))
        with small_batches(spark):
            first_job.close()
            assert spark.conf.get(BATCH_BYTES_SETTING) == str(held)
        assert spark.conf.get(BATCH_BYTES_SETTING) == own
