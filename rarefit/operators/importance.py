"""Model-agnostic permutation importance and feature ranking.

All features share one permutation per repeat, so encoded rows are paired with their donor rows only once. Each
row then produces one permuted row per feature whose value differs from the donor's. Unchanged features cannot
affect the prediction and are skipped. Permuted rows are scored and aggregated map-side, so they are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefit.functions.chance import DEFAULT_SEED
from rarefit.functions.values import array_sql
from rarefit.models.scoring import Classifier
from rarefit.operators.encoding import ENCODED, Encoder
from rarefit.operators.sampling import pair_with_donor_rows
from rarefit.runtime import create_small_dataframe

REPEATS = 2

# Sentinel feature index for the unpermuted baseline rows.
_BASELINE = -1


class _SwapSpec(NamedTuple):
    """Permutable feature names, and SQL expressions over a row, its ``donor`` and the feature index ``swapped``.

    Each expression in ``changes`` returns a feature index if the donor's value differs, and null otherwise.
    ``numbers`` and ``codes`` build the array elements of the permuted row.
    """

    names: list[str]
    changes: list[str]
    numbers: list[str]
    codes: list[str]


def permutation_importance(
    df: DataFrame,
    key: Sequence[str],
    model: Classifier,
    per_indicator: bool = False,
    balanced: bool = True,
    by: Sequence[str] = (),
    repeats: int = REPEATS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the mean drop in accuracy on the labelled rows in ``df`` when each feature is permuted.

    A feature is a raw column, or a single encoded feature if ``per_indicator`` is set. ``balanced`` weights both
    classes equally. ``by`` lists the columns that distinguish multiple predictions per row. The result contains
    those columns, ``feature_no``, ``feature``, the unpermuted ``baseline``, ``importance`` and ``rank_no``.
    """
    swap_spec = (
        _build_indicator_swaps(model.encoder)
        if per_indicator
        else _build_column_swaps(model.encoder)
    )
    encoded_df = model.encoder.encode(df, *key, "label")
    paired_df = pair_with_donor_rows(
        encoded_df, key, ["label", *ENCODED], ENCODED, repeats, seed
    )
    counts_df = (
        model.predict(_build_permuted_rows(paired_df, swap_spec))
        .select(
            *by,
            "label",
            "sign",
            "prediction",
            F.explode("counts_for").alias("feature_no"),
        )
        .groupBy(*by, "feature_no", "label")
        .agg(
            F.expr("sum(if(prediction = label, sign, 0)) AS hits"),
            F.count("*").alias("rows"),
        )
    )
    return _compute_mean_accuracy_drops(counts_df, by, swap_spec.names, balanced)


def _build_swap_entries(
    array_col: str, feature_indices: Sequence[int]
) -> tuple[list[str], list[str]]:
    """Build the change and swap expressions for an array column whose elements map to ``feature_indices``."""
    elements = [
        (f"{array_col}[{i}]", feature_idx)
        for i, feature_idx in enumerate(feature_indices)
    ]
    return (
        [
            f"if({element} != donor.{element}, {feature_idx}, NULL)"
            for element, feature_idx in elements
        ],
        [
            f"if(swapped = {feature_idx}, donor.{element}, {element})"
            for element, feature_idx in elements
        ],
    )


def _build_column_swaps(encoder: Encoder) -> _SwapSpec:
    names = list(dict.fromkeys(encoder.features.names))
    number_changes, numbers = _build_swap_entries(
        "numbers", [names.index(name) for name in encoder.features.numeric]
    )
    code_changes, codes = _build_swap_entries(
        "codes", [names.index(name) for name in encoder.features.categorical]
    )
    return _SwapSpec(names, number_changes + code_changes, numbers, codes)


def _build_indicator_swaps(encoder: Encoder) -> _SwapSpec:
    """Build per-indicator swaps, which clear the row's level or set the donor's in an extra ``codes`` element."""
    num_numeric = len(encoder.centers)
    changes, numbers = _build_swap_entries("numbers", range(num_numeric))
    swapped_code = f"(swapped - {num_numeric})"
    codes = []
    for row_code in (f"codes[{i}]" for i in range(len(encoder.levels))):
        for code in (row_code, f"donor.{row_code}"):
            changes.append(
                f"if({row_code} != donor.{row_code} AND {code} >= 0, {code} + {num_numeric}, NULL)"
            )
        codes.append(f"if({row_code} = {swapped_code}, -1, {row_code})")
    codes.append(
        f"if({swapped_code} < 0 OR array_contains(codes, {swapped_code}), -1, {swapped_code})"
    )
    return _SwapSpec(encoder.feature_names, changes, numbers, codes)


def _build_permuted_rows(paired_df: DataFrame, swap_spec: _SwapSpec) -> DataFrame:
    """Explode each row into the original plus one permuted row per changed feature.

    A correct prediction adds ``sign`` to every feature in ``counts_for``. The original row adds 1 to the baseline
    and to all its changed features, and each permuted row subtracts 1 from its swapped feature.
    """
    candidates_sql = array_sql([str(_BASELINE), *swap_spec.changes], "int")
    changes_df = paired_df.withColumn(
        "changed", F.expr(f"array_except({candidates_sql}, array(int(NULL)))")
    )
    return changes_df.withColumn("swapped", F.explode_outer("changed")).selectExpr(
        "label",
        f"if(swapped = {_BASELINE}, 1, -1) AS sign",
        f"if(swapped = {_BASELINE}, changed, array(swapped)) AS counts_for",
        f"{array_sql(swap_spec.numbers, 'double')} AS numbers",
        f"{array_sql(swap_spec.codes, 'int')} AS codes",
    )


def _compute_mean_accuracy_drops(
    counts_df: DataFrame, by: Sequence[str], names: Sequence[str], balanced: bool
) -> DataFrame:
    """Convert the per-class counts for each model and feature into ranked mean accuracy drops."""
    hits_by_group = defaultdict(lambda: np.zeros((len(names) + 1, 2)))
    class_sizes = np.zeros(2)
    for *group, feature_no, label, hit_count, row_count in counts_df.collect():
        hits_by_group[tuple(group)][feature_no, label] = hit_count
        if feature_no == _BASELINE:
            class_sizes[label] = row_count
    if not class_sizes.all():
        raise ValueError(
            "permutation importance needs a model and rows of both classes"
        )

    result = []
    for group, counts in hits_by_group.items():
        scores = (
            (counts / class_sizes).mean(axis=1)
            if balanced
            else counts.sum(axis=1) / class_sizes.sum()
        )
        for rank_no, (_, name, feature_idx) in enumerate(
            sorted(zip(-scores, names, range(len(names)))), 1
        ):
            result.append(
                (
                    *group,
                    feature_idx,
                    name,
                    scores[_BASELINE],
                    scores[feature_idx],
                    rank_no,
                )
            )
    group_ddl = "".join(
        f"{name} {data_type}, " for name, data_type in counts_df.dtypes[: len(by)]
    )
    schema = f"{group_ddl}feature_no int, feature string, baseline double, importance double, rank_no int"
    return create_small_dataframe(counts_df.sparkSession, result, schema)


def rank_features(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Add a 1-based ``rank_no`` by signed ``value_col`` descending, with NaN last and ties broken by ``feature``.

    Each window partition holds only one model's features, so it stays small.
    """
    value_desc = F.expr(f"nanvl({value_col}, NULL)").desc_nulls_last()
    return df.withColumn(
        "rank_no",
        F.row_number().over(Window.partitionBy(*by).orderBy(value_desc, "feature")),
    )
