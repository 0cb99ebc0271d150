"""Compare feature importance rankings across tuned models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefit.models.scorecards import Scorecards
from rarefit.models.tuning import GRIDS
from rarefit.operators.importance import permutation_importance
from rarefit.runtime import run_concurrently
from rarefit.studies.sets import StudySets, StudySettings
from rarefit.studies.steps import tune

TOP_RANKS = 5


def compare_rankings(
    datasets: StudySets, settings: StudySettings, grids: Mapping[str, Sequence] = GRIDS
) -> DataFrame:
    """Return one row per raw feature, with ``<kind>_importance`` and ``<kind>_rank`` for each model kind.

    Raw features are permuted for all models, since the importances of individual one-hot columns do not sum to
    that of the feature. Linear models also report ``<kind>_effect``: the coefficient per standard deviation for
    a numeric feature, or the range of the coefficients for a categorical one. ``top_votes`` counts the
    models that rank the feature in their top five, and ``rank_no`` orders features by ``mean_rank``.
    """
    spark = datasets.train.sparkSession

    def rank_features(kind: str) -> DataFrame:
        tuned = tune(kind, datasets, settings, grids[kind])
        importances = permutation_importance(
            tuned.scorable(datasets.test),
            ["sample_no"],
            tuned.model,
            repeats=settings.repeats,
            seed=settings.seed,
        )
        ranked = importances.selectExpr(
            "feature", f"importance AS {kind}_importance", f"rank_no AS {kind}_rank"
        )
        if not isinstance(tuned.model, Scorecards):
            return ranked
        effect = F.expr(
            f"if(count(level_name) = 0, max(weight), max(weight) - min(weight)) AS {kind}_effect"
        )
        effects = (
            tuned.model.term_table(spark)
            .groupBy(F.col("column_name").alias("feature"))
            .agg(effect)
        )
        return ranked.join(effects, "feature", "left")

    rankings = run_concurrently(spark, [partial(rank_features, kind) for kind in grids])
    combined = reduce(
        lambda left, right: left.join(right, "feature"), rankings
    ).withColumns(
        {
            "top_votes": F.expr(
                " + ".join(f"int({kind}_rank <= {TOP_RANKS})" for kind in grids)
            ),
            "mean_rank": F.expr(" + ".join(f"{kind}_rank" for kind in grids))
            / len(grids),
        }
    )
    # An unpartitioned window is safe here: there is one row per feature regardless of the input size.
    return combined.withColumn(
        "rank_no", F.row_number().over(Window.orderBy("mean_rank", "feature"))
    )
