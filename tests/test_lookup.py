"""Tests that lookup joins filter out unmatched responses before the shuffle without dropping any matches."""

import pytest

from rarefit.operators.joins import (
    BLOOM_MAX_ITEMS_SETTING,
    HOT_KEY_FRACTION,
    prefilter_with_bloom,
)
from rarefit.plans.sampling import lookup_rows
from rarefit.plans.sampling_sql import LOOKED_UP_ROWS
from rarefit.runtime import task_count
from tests.support import (
    assert_same_rows,
    run_sql,
    session_settings,
    sum_shuffle_metric,
    write_table,
)


def write_lookup_tables(data_dir, responses: list[dict], lookup_ids) -> str:
    write_table(data_dir, "survey_responses", responses)
    write_table(
        data_dir,
        "run_scores",
        [(score_id, 1, row_id) for score_id, row_id in enumerate(lookup_ids)],
    )
    return str(data_dir)


def test_lookup_shuffles_few_unmatched_responses(spark, tmp_path):
    data_dir = write_lookup_tables(
        tmp_path, [{"row_id": row_id} for row_id in range(5000)], range(0, 5000, 25)
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        shuffled_records = sum_shuffle_metric(
            lookup_rows(spark, data_dir), "shuffleRecordsWritten"
        )
    matched_records = 2 * 200
    salted_copies = (task_count(spark) - 1) / HOT_KEY_FRACTION
    assert 0 <= shuffled_records - matched_records < salted_copies + 0.02 * 4800


@pytest.mark.parametrize(
    "wanted, missed",
    [([1, 1, None, 2, 9, 9, -(2**63)], [2, 4, 5]), ([None, None], [0, 1]), ([], [])],
)
def test_lookup_handles_null_duplicate_and_unmatched_keys(
    spark, tmp_path, outputs, wanted, missed
):
    responses = [
        (1, "a"),
        (1, "a"),
        (1, ""),
        (2, None),
        (3, "b"),
        (None, "c"),
        (-(2**63), "d"),
    ]
    data_dir = write_lookup_tables(
        tmp_path,
        [{"row_id": row_id, "race": race} for row_id, race in responses],
        wanted,
    )
    assert_same_rows(
        lookup_rows(spark, data_dir, outputs.folder), run_sql(data_dir, LOOKED_UP_ROWS)
    )
    unmatched_df = outputs.read_table("not_found").select(
        "score_id", "run_id", "row_id"
    )
    assert sorted(unmatched_df.collect()) == [
        (score_id, 1, wanted[score_id]) for score_id in missed
    ]


@pytest.mark.parametrize(
    "capacity, is_thinned", [(2000, True), (400, True), (100, False)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_capacity(
    spark, capacity, is_thinned
):
    lookup_df = spark.range(5000)
    keys_df = spark.range(0, 5000, 5).selectExpr("int(id) AS id")
    with session_settings(spark, {BLOOM_MAX_ITEMS_SETTING: str(capacity)}):
        candidate_ids = {
            row.id for row in prefilter_with_bloom(lookup_df, keys_df, "id").collect()
        }
    assert (
        candidate_ids >= set(range(0, 5000, 5))
        and (len(candidate_ids) < 5000) == is_thinned
    )
