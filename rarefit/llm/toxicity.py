"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Categories are predicted sequentially. Each linear model uses a text's words and the probabilities of the preceding
categories as features. Training uses out-of-fold probabilities, so later models weight them according to how well
they generalize to unseen documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefit.functions.chance import DEFAULT_SEED, seeded_hash, uniform
from rarefit.functions.values import column
from rarefit.llm.arrays import list_array, matrix_to_list_array, iter_text_slices
from rarefit.llm.frames import limit_arrow_batch_size, text_or_empty
from rarefit.llm.word_models import (
    STYLE_FEATURES,
    BagsOfWords,
    WordModel,
    extract_features,
    sigmoid,
)
from rarefit.sources.folders import checkpoint

UNLABELLED = -1
NO_FOLD = -1

MAX_WORDS = 4096
# Minimum G-test statistic for a word to be selected as a feature (p = 0.001).
MIN_TEST_STATISTIC = 10.8
PRIOR_DOCUMENTS = 4.0

_LIST_COLUMNS = ("words", "values", "style", "answers")


@dataclass(frozen=True)
class ChainStage:
    """One category's model, its decision threshold and its out-of-fold accuracy at that threshold."""

    category: str
    model: WordModel
    threshold: float
    accuracy: float | None


@dataclass(frozen=True)
class ClassifierChain:
    links: tuple[ChainStage, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_documents: int = 20_000,
        max_entries: int = 8_000_000,
        folds: int = 4,
        seed: int = DEFAULT_SEED,
    ) -> ClassifierChain:
        """Train one stage per binary column of ``labels``, in the order of ``categories``, joining on ``doc_id``.

        Training uses a random sample of at most ``max_documents`` full texts, or fewer if their distinct word counts
        would sum to more than ``max_entries``. Identical texts are deduplicated, keeping the maximum of each label.
        A null label excludes the text from that category only; labels without a matching document are ignored.
        A category with no positive examples never flags a text.
        """
        sample_df = _labelled_sample(
            documents, labels, categories, max_documents, max_entries, seed
        )
        sample_df = sample_df.withColumn("fold", F.pmod("ticket", F.lit(folds)))
        vocabularies = _select_predictive_words(sample_df, len(categories), folds)
        sample = (
            _filter_to_vocabulary(sample_df, set().union(*vocabularies.values()))
            .toArrow()
            .sort_by("ticket")
            .combine_chunks()
        )
        words, values, inputs, targets = (
            pc.list_flatten(sample[name]).to_numpy() for name in _LIST_COLUMNS
        )
        bags = BagsOfWords(
            pc.list_parent_indices(sample["words"]).to_numpy(), words, values
        )
        inputs = inputs.reshape(-1, STYLE_FEATURES)
        targets = targets.reshape(-1, len(categories))

        stages = []
        for category_idx, (category, target) in enumerate(zip(categories, targets.T)):
            is_positive = target == 1
            is_labelled = target != UNLABELLED
            margins = np.zeros(len(sample))
            for fold in range(folds):
                held_out = sample["fold"].to_numpy() == fold
                model = WordModel.fit(
                    bags,
                    inputs,
                    is_positive,
                    is_labelled & ~held_out,
                    vocabularies[category_idx, fold],
                )
                margins[held_out] = model.margins(bags, inputs)[held_out]
            model = WordModel.fit(
                bags,
                inputs,
                is_positive,
                is_labelled,
                vocabularies[category_idx, NO_FOLD],
            )
            stages.append(
                ChainStage(
                    category,
                    model,
                    *_best_threshold(margins[is_labelled], is_positive[is_labelled]),
                )
            )
            inputs = np.c_[inputs, sigmoid(margins)]
        return cls(tuple(stages))

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``<category>_probability`` and ``is_<category>`` columns, computed only from each row's full ``text``.

        Null or blank text gets probability 0. Existing columns with those names are replaced; other columns and
        duplicate rows are preserved. Does not trigger a shuffle.
        """

        @F.arrow_udf("array<double>")
        def score_texts(texts: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                np.concatenate(
                    [self._probabilities(batch) for batch in iter_text_slices(texts)]
                )
            )

        probabilities = score_texts(text_or_empty())
        output_columns = {}
        for category_idx, stage in enumerate(self.links):
            output_columns[f"{stage.category}_probability"] = probabilities[
                category_idx
            ]
            output_columns[f"is_{stage.category}"] = (
                probabilities[category_idx] > stage.threshold
            )
        return limit_arrow_batch_size(documents).withColumns(output_columns)

    def drop_flagged(self, documents: DataFrame, category: str) -> DataFrame:
        """Filter out rows flagged as ``category``, leaving the remaining rows unchanged."""
        scored = self.predict(documents.select(F.struct("*").alias("row"), "text"))
        return scored.filter(~column(f"is_{category}")).select("row.*")

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        bags, inputs = extract_features(texts)
        has_content = inputs.any(axis=1) | (
            np.bincount(bags.owners, minlength=len(texts)) > 0
        )
        for stage in self.links:
            inputs = np.c_[inputs, sigmoid(stage.model.margins(bags, inputs))]
        return inputs[:, STYLE_FEATURES:] * has_content[:, None]


def _features(texts: pa.Array) -> pa.Array:
    feature_batches = []
    for batch in iter_text_slices(texts):
        bags, style = extract_features(batch)
        offsets = np.searchsorted(bags.owners, np.arange(len(batch) + 1))
        fields = [
            list_array(bags.words, offsets),
            list_array(bags.values, offsets),
            matrix_to_list_array(style),
        ]
        feature_batches.append(
            pa.StructArray.from_arrays(fields, ["words", "values", "style"])
        )
    return pa.concat_arrays(feature_batches)


def _labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_documents: int,
    max_entries: int,
    seed: int,
) -> DataFrame:
    """Return a bounded random sample of distinct texts with their hash (``ticket``), features and labels (``answers``)."""
    targets = [
        F.coalesce((column(name).cast("double") > 0).cast("int"), F.lit(UNLABELLED))
        for name in categories
    ]
    valid_labels = labels.select("doc_id", F.array(*targets).alias("answers"))
    valid_labels = valid_labels.filter(
        F.col("doc_id").isNotNull() & (F.array_max("answers") != UNLABELLED)
    ).distinct()
    sample_key = uniform(seed, "labelled", "doc_id")
    candidates = valid_labels.filter(
        sample_key < 2 * max_documents / max(valid_labels.count(), 1)
    )
    sampled_labels = candidates.orderBy(sample_key, "answers").limit(max_documents)

    max_labels = F.array(
        *(
            F.max(F.col("answers")[category_idx])
            for category_idx in range(len(categories))
        )
    )
    joined = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = joined.groupBy("text").agg(max_labels.alias("answers"))
    features = F.arrow_udf(
        _features, "words array<int>, values array<float>, style array<double>"
    )("text")
    text_hash = seeded_hash(seed, "text", "text").alias("ticket")
    featurized = limit_arrow_batch_size(texts).select(
        text_hash, "answers", features.alias("features")
    )
    sample = checkpoint(featurized.select("ticket", "answers", "features.*"))

    sizes = (
        sample.select("ticket", F.size("words").alias("entries"))
        .toArrow()
        .sort_by("ticket")
    )
    excess_hashes = sizes["ticket"].to_numpy()[
        np.cumsum(sizes["entries"].to_numpy()) > max_entries
    ]
    return (
        sample.filter(F.col("ticket") < int(excess_hashes[0]))
        if len(excess_hashes)
        else sample
    )


def _select_predictive_words(
    sample: DataFrame, n_categories: int, folds: int
) -> dict[tuple[int, int], dict[int, float]]:
    """Return the log ratios of words significantly more frequent in positive texts, per category and held-out fold.

    Negatively associated words are excluded, so padding a text with them cannot be used to evade detection.
    """
    fit_keys = list(product(range(n_categories), [*range(folds), NO_FOLD]))
    count_exprs = [
        F.count_if(
            F.expr(f"answers[{category_idx}] = {label} AND fold != {fold}")
        ).alias(f"texts_{fit_idx}_{label}")
        for (fit_idx, (category_idx, fold)), label in product(
            enumerate(fit_keys), (0, 1)
        )
    ]
    totals = sample.agg(*count_exprs).first()
    class_sizes = zip(totals[::2], totals[1::2])
    stack_args = ", ".join(
        f"{i}, texts_{i}_0, texts_{i}_1, {neg}D, {pos}D"
        for i, (neg, pos) in enumerate(class_sizes)
    )
    counts = (
        sample.select("answers", "fold", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*count_exprs)
    )
    unpivoted = counts.selectExpr(
        "word",
        f"stack({len(fit_keys)}, {stack_args}) AS (fit, misses, hits, negatives, positives)",
    )

    hits, misses, positives, negatives = map(
        F.col, ("hits", "misses", "positives", "negatives")
    )
    n_texts = positives + negatives
    cells = (hits, misses, positives - hits, negatives - misses, n_texts)
    marginals = (hits + misses, n_texts - hits - misses, positives, negatives)
    cell_term, marginal_term = (
        sum(n * F.log(F.greatest(n, F.lit(1))) for n in group)
        for group in (cells, marginals)
    )
    ratio = F.log(
        (hits * n_texts / positives + PRIOR_DOCUMENTS)
        / (misses * n_texts / negatives + PRIOR_DOCUMENTS)
    )
    scored = unpivoted.filter(hits * negatives > misses * positives).withColumn(
        "evidence", 2 * (cell_term - marginal_term)
    )
    rank = F.row_number().over(
        Window.partitionBy("fit").orderBy(F.desc("evidence"), "word")
    )
    top_words = (
        scored.filter(F.col("evidence") >= MIN_TEST_STATISTIC)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= MAX_WORDS)
    )
    vocabularies = defaultdict(dict)
    for fit_idx, word, log_ratio in top_words.select("fit", "word", ratio).collect():
        vocabularies[fit_keys[fit_idx]][word] = log_ratio
    return vocabularies


def _filter_to_vocabulary(
    sample: DataFrame, selected_words: Collection[int]
) -> DataFrame:
    """Remove words that no model uses from the sample."""
    vocabulary = np.array(list(selected_words), np.int32)

    @F.arrow_udf("words array<int>, values array<float>")
    def filter_words(words: pa.Array, values: pa.Array) -> pa.Array:
        in_vocabulary = np.isin(words.flatten().to_numpy(), vocabulary)
        offsets = np.searchsorted(
            pc.list_parent_indices(words).to_numpy()[in_vocabulary],
            np.arange(len(words) + 1),
        )
        fields = [
            list_array(array.flatten().filter(in_vocabulary), offsets)
            for array in (words, values)
        ]
        return pa.StructArray.from_arrays(fields, ["words", "values"])

    return sample.withColumn("kept", filter_words("words", "values")).select(
        "ticket", "fold", "style", "answers", "kept.*"
    )


def _best_threshold(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float | None]:
    """Return the most accurate threshold in [0.1, 0.9] and its accuracy. Ties go to the threshold closest to 0.5."""
    if not is_positive.any():
        return 1.0, None
    candidates = sorted(
        np.linspace(0.1, 0.9, 17), key=lambda threshold: abs(threshold - 0.5)
    )
    accuracies = [
        np.mean((sigmoid(margins) > threshold) == is_positive)
        for threshold in candidates
    ]
    return float(candidates[np.argmax(accuracies)]), float(max(accuracies))
