"""Tests for toxicity classification. Nonsense words stand in for toxic terms."""

import random

import numpy as np
import pandas as pd
import pytest

from rarefit.llm import queries, toxicity, word_models
from rarefit.llm.toxicity import ClassifierChain
from rarefit.llm.word_models import BagsOfWords, WordModel
from tests.llm.support import (
    collect_by_id,
    documents,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ("grobble", "snark", "wuzzle")
THREATS = ("zorch", "blap")
CATEGORIES = ("insult", "threat", "severe")
LABELS_SCHEMA = "doc_id long, insult int, threat int, severe int"


def generate_labelled_comment(seed) -> tuple[str, int, int, int]:
    """Return (text, insult, threat, severe), where severe means both an insult and a threat are present."""
    rng = random.Random(seed)
    insult = rng.random() < 0.4
    threat = rng.random() < 0.4
    words = [
        *generate_text(seed, 60).split(),
        *rng.choices(INSULTS, k=3 * insult),
        *rng.choices(THREATS, k=3 * threat),
    ]
    return (
        " ".join(rng.sample(words, len(words))),
        int(insult),
        int(threat),
        int(insult and threat),
    )


@pytest.fixture(scope="module")
def training(spark):
    comments = [generate_labelled_comment(n) for n in range(400)]
    labels = [
        (n, *(None if (n + i) % 9 == 0 else comment[i] for i in (1, 2, 3)))
        for n, comment in enumerate(comments)
    ]
    edge_case_labels = [
        (None, 1, 1, 1),
        (9999, 1, 1, 1),
        (400, 0, 0, 0),
        (401, None, None, None),
        *labels[:20],
    ]
    docs_df = documents(spark, [*(comment[0] for comment in comments), None, ""])
    training_df = with_conflicting_columns(
        docs_df.union(docs_df.limit(30)), "answers", "insult"
    )
    return training_df, spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def chain(training):
    return ClassifierChain.fit(*training, CATEGORIES)


def test_chain_is_accurate_on_unseen_texts_and_last_model_uses_earlier_predictions(
    spark, chain
):
    comments = [generate_labelled_comment(f"new {n}") for n in range(200)]
    predictions = collect_by_id(
        chain.predict(documents(spark, [comment[0] for comment in comments]))
    )
    for i, category in enumerate(CATEGORIES, 1):
        assert (
            np.mean(
                [
                    predictions[n][f"is_{category}"] == comment[i]
                    for n, comment in enumerate(comments)
                ]
            )
            > 0.98
        )
    assert (chain.links[-1].model.input_weights[-2:] > 1).all() and min(
        link.accuracy for link in chain.links
    ) > 0.97


def test_later_models_train_on_out_of_fold_probabilities(training, monkeypatch):
    calls, original_fit = [], WordModel.fit

    def spy_fit(bags, inputs, positive, train_mask, informative):
        calls.append(
            (
                original_fit(bags, inputs, positive, train_mask, informative),
                bags,
                inputs,
                train_mask,
            )
        )
        return calls[-1][0]

    monkeypatch.setattr(toxicity.WordModel, "fit", spy_fit)
    ClassifierChain.fit(*training, CATEGORIES[:2], folds=2)
    chained_feature = calls[3][2][:, -1]
    out_of_fold = [
        np.where(train_mask, np.nan, word_models.sigmoid(model.margins(bags, inputs)))
        for model, bags, inputs, train_mask in calls[:2]
    ]
    assert (
        len(calls) == 6
        and (
            (out_of_fold[0] == chained_feature) | (out_of_fold[1] == chained_feature)
        ).all()
    )


def test_fit_minimizes_regularized_log_loss():
    rng = np.random.default_rng(0)
    sparse = rng.random((300, 6)) * (rng.random((300, 6)) < 0.3)
    dense = np.ones((300, 1))
    positive = sparse[:, 0] + rng.normal(0, 0.3, 300) > 0.3
    weights = word_models._minimise_log_loss(
        BagsOfWords(*np.nonzero(sparse), sparse[sparse != 0]), 6, dense, positive
    )
    matrix = np.hstack([sparse, dense])
    gradient = (
        word_models.sigmoid(matrix @ weights) - positive
    ) @ matrix + word_models.PENALTY * weights
    assert np.abs(gradient).max() < 0.3 and weights[0] > 3


def test_handles_edge_case_texts(spark, chain):
    text_with_toxic_suffix = (
        generate_text(1, 100_000) + " “Grobble”, SNARK wuzzle!" * 2000
    )
    docs_df = with_conflicting_columns(
        documents(
            spark, [None, "", " \n", generate_text(1, 100_000), text_with_toxic_suffix]
        ),
        "is_insult",
    )
    predictions = collect_by_id(chain.predict(docs_df))
    assert [predictions[n].insult_probability for n in range(3)] == [0, 0, 0]
    assert [predictions[n].is_insult for n in range(5)] == [False] * 4 + [True]
    filtered_df = chain.drop_flagged(docs_df.union(docs_df), "insult")
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 0, 1, 1, 2, 2, 3, 3]
    assert (
        get_query_plan(chain.drop_flagged(docs_df, "insult")).count("ArrowEvalPython")
        == 1
    )
    assert chain.predict(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(0, 0, 0, 0)]], ids=["no labels", "no positives"]
)
def test_flags_nothing_without_positive_examples(spark, labels):
    docs_df = documents(spark, ["grobble snark", "kaki"])
    classifier = ClassifierChain.fit(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), CATEGORIES
    )
    assert classifier.drop_flagged(docs_df, "severe").count() == 2


def test_labelled_sample_respects_document_and_word_limits(training):
    assert (
        40
        < toxicity._labelled_sample(*training, CATEGORIES, 50, 10**6, 0).count()
        <= 50
    )
    sample_df = toxicity._labelled_sample(*training, CATEGORIES, 500, 1000, 0)
    assert 900 < sum(len(row.words) for row in sample_df.collect()) <= 1000


def test_held_out_accuracy_on_sample_tables(spark, medium_dir):
    docs_df, labels_df = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scored_df = ClassifierChain.fit(
        docs_df, labels_df.where("doc_id % 4 != 0"), ["toxic"]
    ).predict(docs_df)
    held_out = scored_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id").toPandas()
    assert (held_out.is_toxic == held_out.toxic).mean() > max(
        0.92, 1 - held_out.toxic.mean()
    )
    result = queries.toxicity_scores(spark, medium_dir).toPandas()
    assert sorted(result.doc_id) == sorted(
        pd.read_parquet(f"{medium_dir}/documents.parquet").doc_id
    )
    assert (
        result.kept != result.is_toxic
    ).all() and 0.05 < result.is_toxic.mean() < 0.15
