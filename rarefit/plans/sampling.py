"""Survey sampling jobs: splits, folds, class-balanced sets and other samples. All are deterministic across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.operators import sampling
from rarefit.operators.joins import SaltedLookup, prefilter_with_bloom, hint_sort_merge
from rarefit.sources.outputs import Outputs
from rarefit.sources.tables import (
    ANSWERS,
    FEATURES,
    OUTCOME,
    read_labelled_responses,
    read_table,
)

_SAMPLE_COLUMNS = ("row_id", "label", *FEATURES.names)


def class_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of positive responses. The filter is pushed down to the scan, which reads only two columns."""
    return (
        read_table(spark, data_dir, "survey_responses")
        .filter(F.col(OUTCOME) == "Yes")
        .select("row_id")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled responses 80/20, stratified by label and with exact split sizes."""
    return sampling.stratified_split(
        read_labelled_responses(spark, data_dir).select("row_id", "label"), ["row_id"]
    )


def stratified_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split responses approximately 80/20, with assignments that stay stable as rows are added or updated."""
    return sampling.stable_split(
        read_labelled_responses(spark, data_dir).select("row_id", "label"), ["row_id"]
    )


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five cross-validation folds as contiguous id ranges within each class."""
    return sampling.with_fold_positions(
        read_labelled_responses(spark, data_dir).select("row_id", "label"), "row_id"
    )


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a bootstrap sample of ids with exactly as many rows as the survey."""
    ids_df = read_table(spark, data_dir, "survey_responses").select("row_id")
    return sampling.bootstrap(ids_df, ["row_id"]).selectExpr(
        "sample_no AS draw_no", "row_id"
    )


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten responses without replacement for a spot check."""
    survey_df = read_table(spark, data_dir, "survey_responses")
    sample_df = sampling.sample_exactly(survey_df, ["row_id"], sampling.SPOT_CHECK_ROWS)
    return sample_df.selectExpr("int(sample_no) AS draw_no", "row_id", *ANSWERS)


def balance_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a balanced training set by sampling 1,000 rows per class with replacement, positives first."""
    return sampling.balance_fixed(
        read_labelled_responses(spark, data_dir), ["row_id"]
    ).select("sample_no", *_SAMPLE_COLUMNS)


def balance_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a balanced evaluation set: every positive once, then as many negatives sampled with replacement."""
    return sampling.balance_match(
        read_labelled_responses(spark, data_dir), "row_id"
    ).select("sample_no", *_SAMPLE_COLUMNS)


def balance_without_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample to the largest balanced set without duplicates, so that no response can leak across folds."""
    return sampling.undersample(
        read_labelled_responses(spark, data_dir), "row_id"
    ).select("sample_no", "row_id", "label")


def shuffle_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate two random permutations, pairing each response with the donor row that supplies its permuted values."""
    survey_df = read_table(spark, data_dir, "survey_responses").withColumn(
        "donor_row_id", F.col("row_id")
    )
    paired_df = sampling.pair_with_donor_rows(
        survey_df, ["row_id"], ["row_id"], ["donor_row_id", *FEATURES.names], repeats=2
    )
    return paired_df.select("repeat_no", "row_id", "donor.*")


def union_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sample numbers to each run's logged rows, positives first and in logging order within each class."""
    scores_df = read_table(spark, data_dir, "run_scores").filter("label IN (0, 1)")
    numbered_df = sampling.number_rows_by_class(scores_df, ["run_id"], "score_id")
    return numbered_df.select("run_id", "sample_no", "score_id", "row_id", "label")


def lookup_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each logged score to its survey answers. Unmatched scores are written to the ``not_found`` table."""
    scores_df = read_table(spark, data_dir, "run_scores").select(
        "score_id", "run_id", "row_id"
    )
    survey_df = hint_sort_merge(
        read_table(spark, data_dir, "survey_responses").select("row_id", *ANSWERS)
    )
    prefiltered_df = prefilter_with_bloom(survey_df, scores_df, "row_id")
    lookup = SaltedLookup(scores_df, "row_id", spread_by="score_id")
    Outputs.of(spark, out_dir, "lookup").write_table(
        "not_found", lookup.join(scores_df, prefiltered_df, "anti")
    )
    return lookup.join(scores_df, prefiltered_df).select(*scores_df.columns, *ANSWERS)
