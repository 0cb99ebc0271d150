"""Tests for the CSV reader, the MLlib stage and the CLI on tables other than the survey dataset."""

import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Row

from rarefit import cli
from rarefit.features import Features
from rarefit.models.stages import FeatureEncoder
from rarefit.operators import encoding
from rarefit.operators.encoding import Encoder
from rarefit.operators.sampling import with_folds
from rarefit.plans.encoding import design_matrix, one_hot_wide
from rarefit.plans.profiling import validate_responses
from rarefit.sources.csv_files import read_csv
from rarefit.sources.tables import FEATURES, read_table, read_usable_responses
from rarefit.studies.inputs import StudyInput
from tests.support import assert_same_rows, read_report


@pytest.fixture
def machines(tmp_path):
    """Write a synthetic CSV file with no key and special characters in column names, where heat predicts failure."""
    rng = np.random.default_rng(0)
    heat = rng.normal(size=600).round(2)
    shift = rng.choice(["day", "night, late", "NA"], 600)
    failed = (2 * heat + (shift == "day") + rng.normal(size=600) > 2).astype(int)
    pdf = pd.DataFrame({"Failed?": failed, "Heat (°C)": heat, "shift.name": shift})
    pdf["status"] = rng.integers(0, 9, 600)
    pdf.to_csv(tmp_path / "machines.csv", index=False)
    return str(tmp_path / "machines.csv")


def test_read_csv_infers_undeclared_types_from_all_rows(spark, tmp_path):
    path = tmp_path / "table.csv"
    lines = [
        "whole,late_point,late_word,gaps,declared",
        *["1,1,1,NA,007"] * 500,
        '2,2.5,"x, ""y""",1e3,8',
    ]
    path.write_text("\r\n".join(lines))
    df = read_csv(spark, str(path), types={"declared": "string"})
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
        "string",
    ]
    assert set(df.collect()) == {
        (1, 1.0, "1", None, "007"),
        (2, 2.5, 'x, "y"', 1000.0, "8"),
    }
    with pytest.raises(ValueError, match="no column absent"):
        read_csv(spark, str(path), types={"absent": "double"})


def test_read_csv_keeps_codes_as_strings_and_parses_na_values_as_null(spark, tmp_path):
    (tmp_path / "table.csv").write_text(
        "code,padded,gaps,huge\n1d, 1,n/a,Infinity\n1f,2,#N/A,-Infinity\n2d,3,7,inf\n"
    )
    rows = [tuple(row) for row in read_csv(spark, str(tmp_path)).collect()]
    assert rows == [
        ("1d", " 1", None, np.inf),
        ("1f", "2", None, -np.inf),
        ("2d", "3", 7.0, np.inf),
    ]
    assert isinstance(rows[2][2], float)


def test_study_input_accepts_booleans_and_rejects_unsupported_types(spark):
    df = spark.sql(
        "SELECT id, if(id < 2, 'Yes', 'No') AS outcome, id = 0 AS smokes, now() AS seen FROM range(4)"
    )
    with pytest.raises(ValueError, match=r"convert or ignore the columns \['seen'\]"):
        StudyInput.of(df, "outcome", key="id")
    study_input = StudyInput.of(df, "outcome", key="id", ignored=["seen"])
    assert study_input.features == Features(("smokes",), ("smokes",))
    assert Encoder.fit(study_input.rows, study_input.features).centers == (0.25,)


def test_saved_encoder_reproduces_design_matrix(spark, rough_dir, outputs):
    vectors = (
        design_matrix(spark, rough_dir, outputs.folder)
        .where("features IS NOT NULL")
        .select("row_id", "features")
    )
    encoder = Encoder.from_terms(
        FEATURES, map(Row.asDict, outputs.read_table("encoder").collect())
    )
    responses = read_table(spark, rough_dir, "survey_responses").join(
        vectors, "row_id", "semi"
    )
    assert vectors.count() > 100
    assert_same_rows(
        encoder.encode(responses, "row_id").select(
            "row_id", encoder.dense().alias("features")
        ),
        vectors,
    )


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_scaling_uses_population_stddev_and_only_centers_constant_columns(spark):
    train_df = spark.createDataFrame(
        [(1, 5, "b"), (2, 5, "a"), (3, 5, None)], "x int, same int, kind string"
    )
    model = FeatureEncoder(train_df.columns).fit(train_df)
    encoded_df = model.transform(
        spark.createDataFrame([(1, 7, "b"), (3, 5, None)], train_df.schema)
    )
    vectors = [row.features.toArray() for row in encoded_df.collect()]
    np.testing.assert_allclose(
        vectors, [[-1.224745, 2, 0, 1], [1.224745, 0, 0, 0]], atol=1e-6
    )
    with pytest.raises(Exception, match="unseen level in kind"):
        model.transform(spark.createDataFrame([(1, 5, "z")], train_df.schema)).collect()


def test_encoder_stage_supports_cross_validation_and_persistence(
    spark, rough_dir, tmp_path
):
    df = with_folds(read_usable_responses(spark, rough_dir), "row_id", folds=2)
    tree = DecisionTreeClassifier()
    cv_model = CrossValidator(
        estimator=Pipeline(
            stages=[FeatureEncoder(FEATURES.names, handleInvalid="keep"), tree]
        ),
        estimatorParamMaps=[{tree.maxDepth: 2}],
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=2,
        foldCol="fold",
    ).fit(df)
    cv_model.bestModel.save(str(tmp_path / "model"))
    models = (cv_model.bestModel, PipelineModel.load(str(tmp_path / "model")))
    before, after = (
        dict(model.transform(df).select("row_id", "probability").collect())
        for model in models
    )
    assert cv_model.avgMetrics[0] > 0.6 and before == after


def test_high_cardinality_column_gets_one_indicator_per_level(spark):
    num_levels = 3 * encoding.MAX_UNROLLED_INDICATORS
    df = spark.range(num_levels).selectExpr(
        "id", "lpad(id, 4, '0') AS code", "'only' AS other"
    )
    encoder = Encoder.fit(df, Features.of(df.schema, exclude=["id"]))
    vectors = encoder.encode(df, "id").orderBy("id").select(encoder.dense()).collect()
    assert [row[0] for row in vectors] == np.column_stack(
        [np.eye(num_levels), np.ones(num_levels)]
    ).tolist()


def test_one_hot_wide_preserves_levels_differing_only_in_case(
    spark, rough_dir, outputs
):
    result = (
        one_hot_wide(spark, rough_dir, outputs.folder).toPandas().sort_values("row_id")
    )
    column_mapping = pd.read_parquet(outputs.path("indicators")).sort_values(
        "feature_no"
    )
    wide_pdf = pd.read_parquet(outputs.path("wide")).sort_values("row_id")
    assert (
        dict(zip(column_mapping.feature, column_mapping.table_column))["smoking_yes"]
        == "smoking_yes#2"
    )
    assert (
        wide_pdf[list(column_mapping.table_column)].to_numpy()
        == np.stack(result.indicators)
    ).all()


def test_validation_splits_responses_into_clean_and_quarantine(
    spark, rough_dir, outputs
):
    invalid_ids = set(
        validate_responses(spark, rough_dir, outputs.folder).toPandas().row_id
    )
    all_ids = set(pd.read_parquet(f"{rough_dir}/survey_responses.parquet").row_id)
    assert sorted(pd.read_parquet(outputs.path("quarantine")).row_id) == sorted(
        invalid_ids
    )
    assert sorted(pd.read_parquet(outputs.path("clean")).row_id) == sorted(
        all_ids - invalid_ids
    )


def test_study_input_rejects_duplicate_keys_and_reserved_column_names(spark):
    df = spark.createDataFrame(
        [(1, "Yes", 0.5), (1, "No", 0.7)], "id int, outcome string, Fold double"
    )
    with pytest.raises(ValueError, match="rename or ignore"):
        StudyInput.of(df, "outcome")
    with pytest.raises(ValueError, match="cannot be the key"):
        StudyInput.of(df.withColumnRenamed("Fold", "x"), "outcome", key="id")


@pytest.mark.parametrize(
    ("ignored", "kind"),
    [(["status"], "svm"), (["shift.name"], "forest"), (["status", "Heat (°C)"], "knn")],
    ids=["mixed", "numbers", "text"],
)
def test_cli_study_and_score_on_csv_without_key(
    spark, machines, outputs, ignored, kind
):
    study_args = [
        "--draws-per-class",
        "60",
        "--folds",
        "2",
        "--repeats",
        "1",
        "--ignore",
        *ignored,
    ]
    outcome_args = ["--outcome", "Failed?", "--positive", "1", "--negative", "0"]
    cli.main(["study", machines, "--out", outputs.folder, *outcome_args, *study_args])
    cli.main(
        [
            "score",
            machines,
            "--out",
            outputs.folder,
            "--model",
            outputs.path(f"{kind}/model"),
        ]
    )
    comparison = pd.read_parquet(outputs.path("comparison"))
    scored = pd.read_parquet(outputs.path("scored"))
    assert (
        len(comparison) == 4
        and set(comparison.usable_rows) == {600}
        and scored.probability_label.count() == 600
    )
    if "Heat (°C)" not in ignored:
        assert (
            comparison.auc.min() > 0.8
            and (scored["Failed?"] == scored.predicted_label).mean() > 0.75
        )
        assert (
            read_report(outputs.path("logreg/permutation_importance"))[1][0]
            == "Heat (°C)"
        )


def test_cli_lists_and_runs_builtin_jobs(spark, rough_dir, outputs, capsys):
    cli.main(["jobs"])
    cli.main(["run", "rank_coefficients", "--data", rough_dir, "--out", outputs.folder])
    assert "stream_roc_auc" in capsys.readouterr().out
    assert outputs.read_table("result").count() > 0 and read_report(
        outputs.path("feature_coefficients/model_id=1")
    )
