"""Linear models as scorecards: an intercept, a calibration sigmoid and one weight per term.

A scorecard stores its own scaling and levels, so two small tables hold everything needed for scoring, whether
the model was fitted or specified manually. Scoring is a single SQL expression, with no shuffle or Python UDF,
and also works on streaming DataFrames.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.features import Features
from rarefit.functions.values import constant, finite_or_null, sigmoid_probability
from rarefit.models.scoring import Classifier
from rarefit.operators.encoding import Encoder, EncodedFeature
from rarefit.runtime import collect_bounded, run_concurrently, create_small_dataframe
from rarefit.sources.outputs import Outputs
from rarefit.sources.tables import SCHEMAS, read_table

MAX_TERMS = 1_000_000

_SCORECARD_TYPE = (
    "struct<model_id: bigint, intercept: double, sigmoid_a: double, sigmoid_b: double, "
    "centers: array<double>, spreads: array<double>, weights: array<double>, effects: array<double>>"
)


@dataclass(frozen=True)
class Scorecard:
    model_id: int
    model_kind: str
    intercept: float
    sigmoid_a: float
    sigmoid_b: float
    terms: Sequence[EncodedFeature]
    weights: Sequence[float]

    @classmethod
    def fitted(
        cls,
        model_id: int,
        model_kind: str,
        encoder: Encoder,
        coefficients: Sequence[float],
    ) -> Scorecard:
        """Build a scorecard from encoded-feature coefficients (intercept last), using the standard logistic sigmoid."""
        *weights, intercept = map(float, coefficients)
        return cls(model_id, model_kind, intercept, -1.0, 0.0, encoder.terms, weights)


class Scorecards(Classifier):
    """A set of scorecards over the same columns. Rows are encoded once, without scaling, for all models."""

    def __init__(self, features: Features, cards: Sequence[Scorecard]):
        self.cards = list(cards)
        term_inputs = [_resolve_term_inputs(card, features) for card in self.cards]
        levels = {(name, 0): set() for name in features.names}
        for name, copy_index, level in (
            source for sources in term_inputs for source in sources if source
        ):
            levels.setdefault((name, copy_index), set()).add(level)
        numeric = [key for key in levels if key[0] in features.numeric]
        categorical = {
            key: tuple(sorted(levels[key])) for key in levels if key not in numeric
        }
        self.encoder = Encoder(
            Features(
                tuple(name for name, _ in levels), tuple(name for name, _ in numeric)
            ),
            centers=(0.0,) * len(numeric),
            spreads=(1.0,) * len(numeric),
            levels=tuple(categorical.values()),
        )
        encoded = [(*key, None) for key in numeric] + [
            (*key, level) for key in categorical for level in categorical[key]
        ]
        index_by_source = {source: index for index, source in enumerate(encoded)}
        self._feature_nos = [
            [index_by_source.get(source) for source in sources]
            for sources in term_inputs
        ]

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: Features | None = None
    ) -> Scorecards:
        """Load ``linear_models`` and ``model_terms`` from a folder. ``features`` defaults to the columns they use."""
        dfs = (
            read_table(spark, folder, name) for name in ("linear_models", "model_terms")
        )
        model_rows, term_rows = run_concurrently(
            spark, [partial(collect_bounded, df, MAX_TERMS, "terms") for df in dfs]
        )
        terms_by_model = defaultdict(lambda: {"terms": [], "weights": []})
        for row in sorted(term_rows, key=lambda row: row["feature"]):
            terms_by_model[row["model_id"]]["terms"].append(
                EncodedFeature(*(row[field] for field in EncodedFeature._fields))
            )
            terms_by_model[row["model_id"]]["weights"].append(row["weight"])
        if features is None:
            is_numeric = dict(
                sorted(
                    (row["column_name"], row["level_name"] is None) for row in term_rows
                )
            )
            features = Features(
                tuple(is_numeric), tuple(filter(is_numeric.get, is_numeric))
            )
        model_rows.sort(key=lambda row: row["model_id"])
        return cls(
            features,
            [Scorecard(**row, **terms_by_model[row["model_id"]]) for row in model_rows],
        )

    def save(self, outputs: Outputs) -> None:
        outputs.write_tables(self.tables(outputs.spark))

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the two tables that ``load`` reads, keyed by file name."""
        model_rows = [
            (
                card.model_id,
                card.model_kind,
                card.intercept,
                card.sigmoid_a,
                card.sigmoid_b,
            )
            for card in self.cards
        ]
        return {
            "linear_models.parquet": create_small_dataframe(
                spark, model_rows, SCHEMAS["linear_models"]
            ).coalesce(1),
            "model_terms.parquet": self.term_table(spark)
            .drop("feature_no")
            .coalesce(1),
        }

    def term_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term, with its weight and its index (``feature_no``) in the shared encoding."""
        term_rows = [
            (card.model_id, *term, weight, feature_index)
            for card, feature_indices in zip(self.cards, self._feature_nos)
            for term, weight, feature_index in zip(
                card.terms, card.weights, feature_indices
            )
        ]
        return create_small_dataframe(
            spark, term_rows, f"{SCHEMAS['model_terms']}, feature_no int"
        )

    def predict(self, encoded_df: DataFrame, only: Column | None = None) -> DataFrame:
        """Return one row per input row and model, with ``model_id``, ``margin``, ``prediction`` and ``probability``.

        The last three are null if a numeric feature or the margin is not finite. ``only`` optionally selects
        a single model per row by its index in ``cards``.
        """
        cards = constant(
            [self._compiled(*pair) for pair in zip(self.cards, self._feature_nos)],
            f"array<{_SCORECARD_TYPE}>",
        )
        with_card_df = encoded_df.withColumn(
            "_card", F.explode(cards) if only is None else cards[only]
        )
        margin_terms = [
            "_card.intercept",
            *(
                f"_card.weights[{i}] * ((numbers[{i}] - _card.centers[{i}]) / _card.spreads[{i}])"
                for i in range(len(self.encoder.centers))
            ),
            *(
                f"_card.effects[codes[{i}] + 1]"
                for i in range(len(self.encoder.levels))
            ),
            # Rows have one extra code when a single indicator is being permuted.
            f"_card.effects[coalesce(get(codes, {len(self.encoder.levels)}), -1) + 1]",
        ]
        raw_margin_df = with_card_df.withColumn(
            "margin", F.expr(" + ".join(margin_terms))
        )
        margin_df = raw_margin_df.withColumn("margin", finite_or_null("margin"))
        output_cols = {
            "model_id": F.col("_card.model_id"),
            "prediction": F.expr("int(margin > 0)"),
            "probability": sigmoid_probability(
                F.col("margin"), F.col("_card.sigmoid_a"), F.col("_card.sigmoid_b")
            ),
        }
        return margin_df.withColumns(output_cols).drop("_card", "numbers", "codes")

    def _compiled(self, card: Scorecard, feature_indices: Sequence[int | None]) -> dict:
        num_numeric = len(self.encoder.centers)
        centers = [0.0] * num_numeric
        scales = [1.0] * num_numeric
        weights = [0.0] * self.encoder.width
        for term, weight, index in zip(card.terms, card.weights, feature_indices):
            if index is not None:
                weights[index] = weight
                if index < num_numeric:
                    centers[index], scales[index] = term.center, term.spread or 1.0
        return {
            "model_id": card.model_id,
            # A non-finite weight invalidates every margin, since it yields NaN even when multiplied by 0.
            "intercept": (
                card.intercept if all(map(math.isfinite, card.weights)) else math.nan
            ),
            "sigmoid_a": card.sigmoid_a,
            "sigmoid_b": card.sigmoid_b,
            "centers": centers,
            "spreads": scales,
            "weights": weights[:num_numeric],
            "effects": [0.0, *weights[num_numeric:]],
        }


def _resolve_term_inputs(card: Scorecard, features: Features) -> list[tuple | None]:
    """Return each term's input as (column, copy index, level), or None if it matches no feature.

    Additional terms on the same input read a copy of the column, so each term can be permuted independently.
    """
    use_counts, term_inputs = Counter(), []
    for term in card.terms:
        is_numeric = term.column_name in features.numeric
        level = None if is_numeric else term.level_name
        is_matched = is_numeric or (
            term.column_name in features.names and level is not None
        )
        term_inputs.append(
            (term.column_name, use_counts[term.column_name, level], level)
            if is_matched
            else None
        )
        use_counts[term.column_name, level] += 1
    return term_inputs
