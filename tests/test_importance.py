"""Tests for permutation importance against a brute-force reference that uses the same permutations."""

import numpy as np
import pandas as pd
import pytest

from rarefit.models.forest import Forest, ForestParams
from rarefit.models.points import Points
from rarefit.operators.encoding import Encoder
from rarefit.operators.importance import permutation_importance
from rarefit.operators.sampling import pair_with_donor_rows
from rarefit.plans import explanation
from rarefit.sources.tables import FEATURES, read_usable_responses
from tests.support import (
    class_weights,
    build_design_matrix,
    read_report,
    read_table_rows,
    load_usable_forms,
)

pytestmark = pytest.mark.filterwarnings("ignore::RuntimeWarning")


def get_permutation_indices(spark, ids: pd.Series) -> list[np.ndarray]:
    """Return the index of each row's donor, one array per repeat. ``ids`` must be sorted in ascending order."""
    pairs_df = pair_with_donor_rows(
        spark.createDataFrame(ids.to_frame("id")), ["id"], ["id"], ["id"], repeats=2
    )
    donors = (
        pairs_df.selectExpr("repeat_no", "id", "donor.id AS donor")
        .toPandas()
        .sort_values("id")
    )
    return [
        np.searchsorted(ids, repeat.donor) for _, repeat in donors.groupby("repeat_no")
    ]


def reference_importances(
    data: pd.DataFrame, labels, predict, permutations, weights
) -> dict[str, tuple[float, float]]:
    def compute_accuracy(pdf):
        return np.average(predict(pdf) == np.asarray(labels), weights=weights)

    def compute_mean_accuracy_drop(name):
        permuted_pdfs = (
            data.assign(**{name: data[name].to_numpy()[indices]})
            for indices in permutations
        )
        return np.mean([baseline - compute_accuracy(pdf) for pdf in permuted_pdfs])

    baseline = compute_accuracy(data)
    return {name: (baseline, compute_mean_accuracy_drop(name)) for name in data.columns}


def assert_importances(result: pd.DataFrame, expected: dict) -> None:
    actual = {
        row.feature: (row.baseline, row.importance) for row in result.itertuples()
    }
    assert actual == {
        name: pytest.approx(values, abs=1e-12) for name, values in expected.items()
    }


def evaluate_terms(responses: pd.DataFrame, terms: list[dict]) -> pd.DataFrame:
    def evaluate_term(term):
        if term["column_name"] in FEATURES.numeric:
            return (responses[term["column_name"]] - term["center"]) / (
                term["spread"] or 1
            )
        if term["column_name"] in FEATURES.categorical:
            return (responses[term["column_name"]] == term["level_name"]).astype(float)
        return 0.0

    return pd.DataFrame(
        {term["feature"]: evaluate_term(term) for term in terms}, index=responses.index
    )


@pytest.mark.parametrize("tables", ["rough_dir", "small_dir"])
@pytest.mark.parametrize(
    "job",
    [
        explanation.permutation_importance_raw,
        explanation.permutation_importance_encoded,
    ],
)
def test_scorecard_importances_match_reference(spark, request, outputs, tables, job):
    data_dir = request.getfixturevalue(tables)
    is_raw = job is explanation.permutation_importance_raw
    responses = load_usable_forms(data_dir)
    result = job(spark, data_dir, outputs.folder).toPandas().sort_values("rank_no")
    permutations = get_permutation_indices(spark, responses.row_id)
    for model in read_table_rows(data_dir, "linear_models"):
        terms = [
            term
            for term in read_table_rows(data_dir, "model_terms")
            if term["model_id"] == model["model_id"]
        ]

        def predict(pdf, terms=terms, intercept=model["intercept"]):
            values = evaluate_terms(pdf, terms) if is_raw else pdf
            margins = intercept + (
                values.to_numpy() * [term["weight"] for term in terms]
            ).sum(axis=1)
            return np.where(np.isfinite(margins), margins > 0, -1)

        data = (
            responses[list(FEATURES.names)]
            if is_raw
            else evaluate_terms(responses, terms)
        )
        ranking = result[result.model_id == model["model_id"]]
        assert_importances(
            ranking,
            reference_importances(
                data,
                responses.label,
                predict,
                permutations,
                class_weights(responses.label),
            ),
        )
        assert list(ranking.feature) == list(
            ranking.sort_values(
                ["importance", "feature"], ascending=[False, True]
            ).feature
        )
        assert (
            ranking[
                ranking.feature.isin(
                    [term["feature"] for term in terms if term["weight"] == 0]
                )
            ].importance
            == 0
        ).all()
        if len(ranking):
            header, *lines = read_report(
                outputs.path(f"permutation_importance/model_id={model['model_id']}")
            )
            assert header == ["", "Permutation Importance"]
            assert [(name, float(value)) for name, value in lines] == list(
                zip(ranking.feature, ranking.importance)
            )


def test_knn_importances_match_reference(spark, rough_dir):
    train_pdf = load_usable_forms(rough_dir, "training_panel")
    events = load_usable_forms(rough_dir, "intake_events")
    for name in FEATURES.categorical:
        events = events[events[name].isna() | events[name].isin(train_pdf[name])]
    train_matrix = build_design_matrix(train_pdf).to_numpy()

    def predict(pdf):
        sq_distances = (
            (build_design_matrix(pdf, train_pdf).to_numpy()[:, None] - train_matrix)
            ** 2
        ).sum(axis=2)
        return (
            train_pdf.label.to_numpy()[
                np.argsort(sq_distances.round(9), kind="stable")[:, :10]
            ].mean(axis=1)
            > 0.5
        )

    permutations = get_permutation_indices(spark, events.event_id)
    weights = class_weights(events.label)
    expected = reference_importances(
        events[list(FEATURES.names)], events.label, predict, permutations, weights
    )
    assert_importances(
        explanation.permutation_importance_knn(spark, rough_dir).toPandas(), expected
    )


def test_forest_importances_per_indicator_with_unweighted_accuracy(spark, rough_dir):
    df = read_usable_responses(spark, rough_dir)
    responses = load_usable_forms(rough_dir)
    params = ForestParams(max_depth=8, n_estimators=9)
    encoder = Encoder.fit(df, FEATURES).unscaled()
    model = Forest.fit(df, ["row_id"], encoder, params)
    matrix = build_design_matrix(responses).assign(**responses[list(FEATURES.numeric)])
    permutations = get_permutation_indices(spark, responses.row_id)

    def predict(pdf):
        return (
            model.trees.vote(
                Points(pdf.to_numpy(), np.zeros((len(pdf), 0), int)), pdf.shape[1], 9
            )
            > 0.5
        )

    expected = reference_importances(
        matrix, responses.label, predict, permutations, None
    )
    actual_df = permutation_importance(
        df, ["row_id"], model, per_indicator=True, balanced=False
    )
    assert_importances(actual_df.toPandas(), expected)
    with pytest.raises(ValueError, match="both classes"):
        permutation_importance(df.where("label = 1"), ["row_id"], model)


def test_coefficient_reports_preserve_order_and_special_characters(
    spark, rough_dir, outputs
):
    ranked_df = (
        explanation.rank_coefficients(spark, rough_dir, outputs.folder)
        .where("model_id = 1")
        .orderBy("rank_no")
    )
    header, *lines = read_report(outputs.path("feature_coefficients/model_id=1"))
    assert header == ["", "Coefficient"]
    assert [(name, float(value)) for name, value in lines] == ranked_df.select(
        "feature", "coefficient"
    ).collect()
