"""Tests for linear models against independent dense solvers, on low- and high-dimensional data."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarefit.features import Features
from rarefit.models import linear, newton, per_group, sparse
from rarefit.models.newton import Objective
from rarefit.models.samples import Sample
from rarefit.operators.encoding import Encoder
from rarefit.operators.sampling import with_folds
from rarefit.plans import tuning
from rarefit.sources.tables import FEATURES, read_usable_responses
from tests.support import (
    class_weights,
    build_design_matrix,
    exact_svm,
    lasso_logistic,
    reference_stratified_folds,
    ridge_logistic,
    sigmoid,
    read_table_rows,
    load_usable_forms,
    write_table,
)


@pytest.fixture(params=["rough_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def align_coefficients(result: pd.DataFrame, matrix: pd.DataFrame) -> np.ndarray:
    assert sorted(result.feature) == sorted([*matrix.columns, linear.INTERCEPT])
    return (
        result.set_index("feature")
        .coefficient[[*matrix.columns, linear.INTERCEPT]]
        .to_numpy()
    )


def compute_margins(matrix, coefs) -> np.ndarray:
    return np.asarray(matrix) @ coefs[:-1] + coefs[-1]


def assert_is_ridge_solution(result: pd.DataFrame, responses: pd.DataFrame) -> None:
    matrix = build_design_matrix(responses)
    coefs, min_objective = ridge_logistic(
        matrix, responses.label, class_weights(responses.label)
    )
    assert align_coefficients(result, matrix) == pytest.approx(coefs, abs=1e-4)
    assert result.objective.to_numpy() == pytest.approx(min_objective, rel=1e-10)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    size=st.integers(2, 60),
    c=st.sampled_from([0.01, 1.0, 100.0]),
    kind=st.sampled_from([("logistic", "l1"), ("logistic", "l2"), ("hinge", "l2")]),
    separable=st.booleans(),
)
def test_fit_is_locally_optimal_on_tiny_or_separable_data(
    seed, size, c, kind, separable
):
    rng = np.random.default_rng(seed)
    labels = np.append([0, 1], rng.random(size - 2) < 0.3).astype(np.int8)
    numeric_values = rng.normal(size=(size, 2)) + 8 * separable * labels[:, None]
    codes = np.column_stack([rng.integers(0, 2, size), rng.choice([-1, 2, 3, 4], size)])
    sample = Sample(numeric_values, codes, labels, 0 * labels)
    objective = Objective(kind[0], c, kind[1])
    fit = linear.fit_in_task(sample, 7, objective)
    for perturbed_coefs in (
        fit.coefficients + rng.normal(size=(60, 8)) * np.geomspace(1e-4, 1, 60)[:, None]
    ):
        signed_margins = (2 * labels - 1) * (sample.points.dense(7) @ perturbed_coefs)
        losses = (
            np.maximum(0, 1 - signed_margins)
            if kind[0] == "hinge"
            else np.logaddexp(0, -signed_margins)
        )
        assert c * losses.sum() + objective.penalty_at(
            perturbed_coefs
        ) >= fit.objective * (1 - 3e-4)


@pytest.fixture
def fit_rough(spark, rough_dir):
    df = with_folds(read_usable_responses(spark, rough_dir), "row_id")
    encoder = Encoder.fit(df, FEATURES)

    def fit(objectives, in_task=False):
        weighted_objectives = [
            replace(objective, class_weights=(0.7, 2.0), holdout=1)
            for objective in objectives
        ]
        encoded_df = encoder.encode(df, "label", "fold")
        if in_task:
            sample = Sample.of(encoded_df.toArrow())
            return [
                linear.fit_in_task(sample, encoder.width, objective)
                for objective in weighted_objectives
            ]
        return linear.fit_linear(
            encoded_df, encoder.width, weighted_objectives, df.count()
        )

    return fit


def assert_same_fits(actual, expected):
    for actual_fit, expected_fit in zip(actual, expected, strict=True):
        assert actual_fit.objective == pytest.approx(expected_fit.objective, rel=2e-4)
        assert actual_fit.held_out_hits == pytest.approx(
            expected_fit.held_out_hits, abs=2
        )


def test_fits_with_distributed_aggregation_match_single_task_fits(
    fit_rough, monkeypatch
):
    objectives = [
        Objective(),
        Objective(c=0.1, penalty="l1"),
        Objective("hinge", c=0.1),
    ]
    single_task_fits = fit_rough(objectives, in_task=True)
    limits = {"MAX_COLLECTED_BYTES": 0, "FAN_IN": 2, "MAX_BYTES_PER_PASS": 40_000}
    for name, value in limits.items():
        monkeypatch.setattr(linear, name, value)
    assert_same_fits(fit_rough(objectives), single_task_fits)


@pytest.mark.parametrize(
    "objective",
    [Objective(), Objective(c=5.0, penalty="l1"), Objective("hinge")],
    ids=str,
)
def test_sparse_fit_matches_dense_fit_with_cooccurring_rare_levels(
    objective, monkeypatch
):
    rng = np.random.default_rng(0)
    towns = rng.integers(0, 150, 3000)
    codes = np.column_stack(
        [
            towns,
            150 + towns // 3,
            np.where(towns % 7, 200 + rng.integers(0, 40, 3000), -1),
        ]
    )
    numeric_values = rng.normal(size=(3000, 2))
    labels = (numeric_values[:, 0] + np.sin(towns) + rng.normal(size=3000) > 0).astype(
        np.int8
    )
    sample = Sample(numeric_values, codes, labels, 0 * labels)
    sparse_fit = linear.fit_in_task(sample, 242, objective)
    monkeypatch.setattr(sparse, "DENSE_LEVELS", 999)
    monkeypatch.setattr(sparse, "CORE_FEATURES", 999)
    tolerance = 2e-4 if objective.loss == "hinge" else 1e-8
    assert sparse_fit.objective == pytest.approx(
        linear.fit_in_task(sample, 242, objective).objective, rel=tolerance
    )


def test_fit_raises_on_non_convergence(fit_rough, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="does not converge"):
        fit_rough([Objective()])


@pytest.fixture(scope="module")
def wide_dir(medium_dir, tmp_path_factory):
    """Write the sample survey plus one new site whose responses have 6,500 distinct free-text race values."""
    output_dir = tmp_path_factory.mktemp("wide")
    responses = read_table_rows(medium_dir, "survey_responses")
    new_responses = [
        response | {"row_id": -1 - i, "site_id": -1, "race": f"write-in {i % 6500}"}
        for i, response in enumerate(responses[:9000])
    ]
    write_table(output_dir, "survey_responses", responses + new_responses)
    lines = (
        pd.DataFrame(new_responses)
        .dropna(subset="heart_disease")
        .to_csv(index=False)
        .splitlines()
    )
    write_table(
        output_dir,
        "survey_lines",
        [(1, line_no, text) for line_no, text in enumerate(lines, 1)],
    )
    return str(output_dir)


def compute_sparse_gradient_terms(
    responses: pd.DataFrame, result: pd.DataFrame, residual_fn
) -> tuple[pd.Series, pd.Series]:
    """Return the coefficients and the per-feature gradient (``X.T @ residuals``) without building a dense matrix."""
    coefs = result.set_index("feature").coefficient
    standardized = responses[list(FEATURES.numeric)].apply(
        lambda column: (column - column.mean()) / column.std(ddof=0)
    )
    indicator_names = pd.DataFrame(
        {name: f"{name}_" + responses[name] for name in FEATURES.categorical}
    ).assign(one=linear.INTERCEPT)
    effects = indicator_names.apply(lambda column: column.map(coefs)).sum(axis=1)
    residuals = residual_fn(standardized @ coefs[standardized.columns] + effects)
    gradient = pd.concat(
        [
            residuals @ standardized,
            *(
                residuals.groupby(indicator_names[name]).sum()
                for name in indicator_names
            ),
        ]
    )
    assert len(coefs) == len(gradient) > 6000
    return coefs, gradient[coefs.index]


@pytest.mark.parametrize("cells_per_wave", [1 << 22, 4000])
def test_distributed_group_fits_match_single_task_fits(
    spark, rough_dir, monkeypatch, cells_per_wave
):
    def fit_per_site(max_rows_in_task):
        df = read_usable_responses(spark, rough_dir)
        result = per_group.fit_per_group(
            df, "site_id", "row_id", FEATURES, lambda *_: Objective(), max_rows_in_task
        )
        return {row.site_id: row.coefficients for row in result.collect()}

    single_task_fits = {
        site: pytest.approx(coefs, abs=1e-6)
        for site, coefs in fit_per_site(10**6).items()
    }
    monkeypatch.setattr(per_group, "HESSIAN_CELLS_PER_WAVE", cells_per_wave)
    monkeypatch.setattr(per_group, "MAX_BROADCAST_TERMS", 0)
    assert fit_per_site(90) == single_task_fits
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("rarefit/large-group-rows-*")
    )


@pytest.mark.parametrize("job", [tuning.grid_search_logreg, tuning.grid_search_svm])
def test_grid_search_scores_match_exact_solvers(spark, data_dir, job):
    responses = load_usable_forms(data_dir)
    result = job(spark, data_dir).orderBy("candidate_no").collect()
    matrix = build_design_matrix(responses).to_numpy()
    labels = responses.label.to_numpy()
    folds = reference_stratified_folds(responses.label)
    for candidate in (
        result[1:] if job is tuning.grid_search_svm else (*result[:3], result[-1])
    ):
        for fold in (0, 4):
            train, test = folds != fold, folds == fold
            solve = {None: exact_svm, "l1": lasso_logistic, "l2": ridge_logistic}[
                candidate.asDict().get("penalty")
            ]
            coefs, _ = solve(
                matrix[train], labels[train], candidate.c * class_weights(labels[train])
            )
            score = np.average(
                (compute_margins(matrix[test], coefs) > 0) == labels[test],
                weights=class_weights(labels[test]),
            )
            assert candidate.fold_scores[fold] == pytest.approx(score, abs=0.005)
    mean_scores = [np.mean(candidate.fold_scores) for candidate in result]
    assert [candidate.mean_score for candidate in result] == pytest.approx(mean_scores)
    assert [candidate.candidate_no for candidate in result if candidate.is_best] == [
        np.round(mean_scores, 12).argmax()
    ]


def test_grid_search_raises_on_fold_without_positives(spark, rough_dir, tmp_path):
    responses = read_table_rows(rough_dir, "survey_responses")
    positives = [
        response for response in responses if response["heart_disease"] == "Yes"
    ]
    write_table(
        tmp_path,
        "survey_responses",
        [response for response in responses if response not in positives[4:]],
    )
    with pytest.raises(ValueError, match="both classes"):
        tuning.grid_search_svm(spark, str(tmp_path))


def test_large_group_partition_count_scales_with_group_size(spark, monkeypatch):
    df = spark.range(1200).selectExpr(
        "id", "greatest(id div 100, 9) AS site", "int(id % 2) AS label", "id % 7 AS x"
    )
    partition_counts = {}

    def packed_rows_spy(encoded, widths):
        group_partitions_df = encoded.selectExpr(
            "`group`", "spark_partition_id() AS part"
        ).distinct()
        partition_counts.update(group_partitions_df.groupBy("group").count().collect())
        return linear.PackedRows(encoded, widths)

    monkeypatch.setattr(per_group, "MAX_ROWS_IN_TASK", 100)
    monkeypatch.setattr(per_group, "PackedRows", packed_rows_spy)
    per_group.fit_per_group(
        df, "site", "id", Features(("x",), ("x",)), lambda *_: Objective(), 50
    )
    assert partition_counts == {9: 4, 10: 1, 11: 1}


def test_unsorted_groups_are_packed_in_full_blocks(spark, monkeypatch):
    monkeypatch.setattr(linear, "ROWS_PACKED_AT_ONCE", 700)
    exprs = (
        "id % 2 AS `group`",
        "0 AS label",
        "array(double(id)) AS numbers",
        "array(0) AS codes",
    )
    batches = spark.range(10_000).selectExpr(*exprs).toArrow().to_batches(300)
    odd_blocks = [
        block.numbers.ravel()
        for group, block in linear._blocks_by_group(batches, {0: 2, 1: 2})
        if group
    ]
    assert list(map(len, odd_blocks)) == [2048, 2048, 904] and np.concatenate(
        odd_blocks
    ).tolist() == list(range(1, 10_000, 2))


def test_svm_shares_data_passes_with_logistic_pilot_fit(spark, rough_dir, monkeypatch):
    losses_per_pass = []
    original_totals = linear.PackedRows._totals

    def totals_spy(self, requests):
        losses_per_pass.append({search.objective.loss for _, search in requests})
        return original_totals(self, requests)

    monkeypatch.setattr(linear.PackedRows, "_totals", totals_spy)
    linear.fit_balanced(
        read_usable_responses(spark, rough_dir),
        FEATURES,
        [Objective(), Objective("hinge")],
    )
    assert losses_per_pass[0] == {"logistic", "hinge"}


@pytest.mark.parametrize("last", [7, 1 << 40])
def test_sparse_sums_handle_small_and_large_indices(last):
    partial_sums = [
        (np.array([last, 2]), np.array([[1.0, 2.0]])),
        (np.array([0, last]), np.array([[0.0, 4.0]])),
    ]
    indices, values = sparse.SparseSums.total(partial_sums)
    assert (indices.tolist(), values.tolist()) == ([0, 2, last], [[0, 2, 5]])


def test_hessian_omits_level_pairs_that_never_cooccur():
    rng, num_levels = np.random.default_rng(0), 5000
    search = newton.NewtonSearch(Objective(), num_levels)
    labels = np.ones(100, np.int8)
    partial_sums = []
    for codes in rng.integers(0, num_levels, (50, 100, 1)):
        block = Sample(np.zeros((100, 0)), codes, labels, 0 * labels)
        partial_sums.append(
            newton.loss_sums(
                sparse.DesignMatrix(block.points, num_levels),
                block,
                [(search.objective, search.path)],
            )
        )
    hessian_indices = (
        sparse.SparseSums.total(partial_sums).places
        - newton.LEADING_SUMS
        - (num_levels + 1)
    )
    rows, columns = np.divmod(hessian_indices[hessian_indices >= 0], num_levels + 1)
    assert (
        len(rows) > num_levels
        and ((rows == columns) | (rows == num_levels) | (columns == num_levels)).all()
    )


def test_wide_model_sums_are_aggregated_in_bounded_shards(spark, monkeypatch):
    width = 60_001
    original_packed_total = linear._packed_total

    def sum_with_limit(partial_sums):
        if sum(len(indices) for indices, _ in partial_sums) > 100_000:
            raise MemoryError("too many sums at once")
        return original_packed_total(partial_sums)

    exprs = (
        "int(id % 3 = 0) AS label",
        "array(double(id % 7)) AS numbers",
        "array(int(id % 60000)) AS codes",
    )
    encoded_df = spark.range(0, 200_000, 1, 4).selectExpr("0 AS `group`", *exprs)
    searches = [
        newton.NewtonSearch(Objective(loss), width) for loss in ("logistic", "hinge")
    ]
    monkeypatch.setattr(linear, "_packed_total", sum_with_limit)
    with linear.PackedRows(encoded_df, {0: width}) as packed:
        actual = packed._totals([(0, search) for search in searches])
    sample = Sample.of(encoded_df.toArrow())
    requests = [(search.objective, search.path) for search in searches]
    expected = sparse.SparseSums.total(
        [newton.loss_sums(sparse.DesignMatrix(sample.points, width), sample, requests)]
    )
    for (indices, totals), expected_totals, search in zip(
        actual, expected.values, searches, strict=True
    ):
        reference_search = newton.NewtonSearch(search.objective, width)
        reference_search.advance(expected.places, expected_totals)
        search.advance(indices, totals)
        assert search.fit.objective == pytest.approx(
            reference_search.fit.objective, rel=1e-10
        )
        np.testing.assert_allclose(
            search.path[-1].coefficients,
            reference_search.path[-1].coefficients,
            atol=1e-8,
        )


@pytest.mark.parametrize("count", [1, 3, 50])
def test_sharding_preserves_sums_even_with_empty_shards(count):
    sums = sparse.SparseSums(np.array([0, 7, 9, 1 << 40]), np.arange(8.0).reshape(2, 4))
    indices, values = sparse.SparseSums.total(shards := sums.shards(count))
    assert (len(shards), indices.tolist(), values.tolist()) == (
        count,
        sums.places.tolist(),
        sums.values.tolist(),
    )


@pytest.mark.parametrize("tasks", [1, 2])
def test_task_aggregation_memory_is_bounded_with_many_level_pairs(
    spark, monkeypatch, tasks
):
    num_levels = 1000
    max_bytes = 1 << 19
    original_packed_total = linear._packed_total

    def sum_with_limit(partial_sums):
        if (
            sum(indices.nbytes + values.nbytes for indices, values in partial_sums)
            > 2 * max_bytes
        ):
            raise MemoryError("too many sums at once")
        return original_packed_total(partial_sums)

    codes_sql = ", ".join(
        f"int({i * num_levels} + pmod(xxhash64(id, {i}), {num_levels}))"
        for i in range(3)
    )
    exprs = (
        "int(id % 3 = 0) AS label",
        "array(double(id % 7)) AS numbers",
        f"array({codes_sql}) AS codes",
    )
    encoded_df = spark.range(0, 60_000, 1, tasks).selectExpr("0 AS `group`", *exprs)
    width = 3 * num_levels + 1
    request = (0, newton.NewtonSearch(Objective(c=0.01, penalty="l1"), width))
    with linear.PackedRows(encoded_df, {0: width}) as packed:
        ((expected_indices, expected_totals),) = packed._totals([request])
        monkeypatch.setattr(linear, "MAX_BYTES_PER_PASS", max_bytes)
        monkeypatch.setattr(linear, "MAX_COLLECTED_BYTES", max_bytes // 2)
        monkeypatch.setattr(linear, "_packed_total", sum_with_limit)
        ((indices, totals),) = packed._totals([request])
    assert indices.nbytes + totals.nbytes > 8 * max_bytes
    np.testing.assert_array_equal(indices, expected_indices)
    np.testing.assert_allclose(totals, expected_totals, rtol=1e-12)
