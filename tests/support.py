"""Helpers for writing input tables, and simple, unoptimized reference implementations of the jobs."""

import csv
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from rarefit.sources.tables import FEATURES, SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def sum_shuffle_metric(df, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over its shuffle exchanges. Adaptive query execution must be disabled."""

    def sum_subtree(node) -> int:
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def write_table(data_dir, name: str, rows: list, part: str | None = None) -> None:
    """Write dicts or tuples to the Parquet table ``name``, as a single file or as the file ``part`` in its directory."""
    schema = pa.schema(
        (field.split()[0], _ARROW_TYPES[field.split()[1]])
        for field in SCHEMAS[name].split(", ")
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path = Path(data_dir, f"{name}.parquet", *([f"{part}.parquet"] if part else []))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def read_table_rows(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.from_arrow(pq.read_table(path)).create(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.6g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or Arrow tables have the same rows in any order, within floating-point tolerance."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert tables[0].num_rows == tables[1].num_rows
    left, right = (
        sorted((list(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in tables
    )
    for actual_row, expected_row in zip(left, right):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def read_report(report_dir) -> list[list[str]]:
    """Read the rows of the single CSV file in ``report_dir``."""
    (path,) = Path(report_dir).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def load_usable_forms(
    data_dir, name: str = "survey_responses", labelled: bool = True
) -> pd.DataFrame:
    """Load forms deduplicated and sorted by ID, keep those with finite numeric features, and add ``label``."""
    forms = pd.read_parquet(f"{data_dir}/{name}.parquet")
    forms = forms.drop_duplicates(forms.columns[0]).sort_values(forms.columns[0])
    forms = forms[np.isfinite(forms[list(FEATURES.numeric)]).all(axis=1)]
    if labelled:
        forms = forms[forms.heart_disease.isin(["Yes", "No"])]
    return forms.assign(label=(forms.heart_disease == "Yes").astype(int)).reset_index(
        drop=True
    )


def build_design_matrix(
    forms: pd.DataFrame, training: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Standardize numeric features and one-hot encode categorical ones, fitting on ``training`` (default: ``forms``)."""
    training = forms if training is None else training
    columns = {}
    for name in FEATURES.numeric:
        is_constant = training[name].nunique() == 1
        center = training[name].iloc[0] if is_constant else training[name].mean()
        columns[name] = (forms[name] - center) / (
            1 if is_constant else training[name].std(ddof=0)
        )
    for name in FEATURES.categorical:
        for level in sorted(training[name].dropna().unique()):
            columns[f"{name}_{level}"] = (forms[name] == level).astype(float)
    return pd.DataFrame(columns)


def class_weights(labels) -> np.ndarray:
    labels = np.asarray(labels)
    return (len(labels) / 2 / np.bincount(labels))[labels]


def reference_stratified_folds(labels: pd.Series) -> np.ndarray:
    by_class = labels.groupby(labels)
    return (5 * by_class.cumcount() // by_class.transform("size")).to_numpy()


def sigmoid(margins):
    return (1 + np.tanh(margins / 2)) / 2


def ridge_logistic(
    matrix, targets, weights, ridge: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit weighted L2-regularized logistic regression.

    Return the coefficients (intercept last) and the minimized objective.
    """
    matrix = np.column_stack([matrix, np.ones(len(matrix))])
    targets = np.asarray(targets)
    penalty = np.append(np.full(matrix.shape[1] - 1, ridge), 0)
    coefs = np.zeros(matrix.shape[1])
    for _ in range(70):
        probs = sigmoid(matrix @ coefs)
        hessian = matrix.T * (weights * probs * (1 - probs)) @ matrix + np.diag(penalty)
        coefs -= 0.5 * np.linalg.solve(
            hessian, matrix.T @ (weights * (probs - targets)) + penalty * coefs
        )
    margins = matrix @ coefs
    return (
        coefs,
        weights @ (np.logaddexp(0, margins) - targets * margins)
        + penalty @ coefs**2 / 2,
    )


def lasso_logistic(matrix, targets, weights) -> tuple[np.ndarray, float]:
    """Fit weighted L1-regularized logistic regression by coordinate descent on successive quadratic approximations.

    Return the coefficients (intercept last) and the minimized objective.
    """
    matrix = np.column_stack([matrix, np.ones(len(matrix))])
    penalty = np.append(np.ones(matrix.shape[1] - 1), 0)
    coefs = np.zeros(matrix.shape[1])
    for _ in range(12):
        probs = sigmoid(matrix @ coefs)
        hessian = matrix.T * (weights * probs * (1 - probs)) @ matrix
        gradient = matrix.T @ (weights * (probs - targets))
        for j in np.tile(np.flatnonzero(hessian.diagonal()), 150):
            rho = hessian[j, j] * coefs[j] - gradient[j]
            delta = (
                math.copysign(max(abs(rho) - penalty[j], 0), rho) / hessian[j, j]
                - coefs[j]
            )
            coefs[j] += delta
            gradient += delta * hessian[j]
    margins = matrix @ coefs
    return coefs, weights @ (
        np.logaddexp(0, margins) - targets * margins
    ) + penalty @ np.abs(coefs)


def exact_svm(matrix, labels, costs) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by solving the dual problem with an interior-point method.

    Return the coefficients (intercept last) and the dual objective.
    """
    signs = 2.0 * np.asarray(labels) - 1
    signed_matrix = np.column_stack([matrix, np.ones(len(signs))]) * signs[:, None]
    penalty = np.append(np.ones(signed_matrix.shape[1] - 1), 0)
    coefs = np.zeros(signed_matrix.shape[1])
    duals = costs / 2
    surplus = np.ones(len(signs))
    slack = np.ones(len(signs))
    for _ in range(300):
        slack_duals = costs - duals
        duality_gap = duals @ surplus + slack_duals @ slack
        if duality_gap < 1e-8 * duals.sum():
            break
        barrier = 0.15 * duality_gap / len(signs)
        scaling = 1 / (slack / slack_duals + surplus / duals)
        residual = 1 - signed_matrix @ coefs + barrier / duals - barrier / slack_duals
        normal_matrix = signed_matrix.T * scaling @ signed_matrix + np.diag(penalty)
        coef_step = np.linalg.solve(
            normal_matrix,
            signed_matrix.T @ (duals + scaling * residual) - penalty * coefs,
        )
        dual_step = scaling * (residual - signed_matrix @ coef_step)
        variables = np.stack([duals, slack_duals, surplus, slack])
        targets = (
            (barrier - surplus * dual_step) / duals,
            (barrier + slack * dual_step) / slack_duals,
        )
        directions = np.stack(
            [dual_step, -dual_step, targets[0] - surplus, targets[1] - slack]
        )
        step_size = 0.95 / max(0.95, (-directions / variables).max())
        coefs += step_size * coef_step
        duals, _, surplus, slack = variables + step_size * directions
    return coefs, duals.sum() - ((signed_matrix.T @ duals) ** 2 @ penalty) / 2


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1
    ) / 2
