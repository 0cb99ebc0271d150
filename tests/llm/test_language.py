import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarefit.llm import language, queries
from rarefit.llm.cross_parsing import (
    BLOCK_BYTES,
    PhraseCounter,
    normalise_to_bytes,
    interleave_blocks,
)
from rarefit.llm.language import LanguageIdentifier
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    collect_by_id,
    documents,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
)


def reference_phrase_count(text: bytes, sample: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.text("ab ", min_size=1, max_size=60),
    st.lists(st.text("abc ", max_size=30), min_size=1),
    st.integers(1, 40),
)
def test_phrase_counts_match_reference_greedy_parse(sample, texts, repeats):
    data, offsets = normalise_to_bytes(pa.array([text * repeats for text in texts]))
    blocks, text_indices = interleave_blocks(data, offsets)
    counts = np.bincount(
        text_indices, PhraseCounter.of(sample.encode()).phrases(blocks), len(texts)
    )
    for text, count in zip(texts, counts):
        normalised = "".join(f"{word} " for word in (text * repeats).split()).encode()
        block_starts = range(0, len(normalised), BLOCK_BYTES)
        assert count == sum(
            reference_phrase_count(
                normalised[start : start + BLOCK_BYTES], sample.encode()
            )
            for start in block_starts
        )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang, "web")
        for lang in SYLLABLES
        for n in range(20)
    ]
    edge_cases = [
        (None, None, "aa", None),
        (1, "", "bb", None),
        (2, "zzz qqq", None, None),
        (3, "123", "digits", None),
    ]
    return spark.createDataFrame(
        [*rows, *rows[:5], *edge_cases, (4, "ka", "rare", None)], DOCUMENT_SCHEMA
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(with_conflicting_columns(labelled, "share", "start"))


def test_held_out_accuracy_on_sample_data(spark, medium_dir):
    result = queries.document_languages(spark, medium_dir).toPandas()
    result = result.merge(
        pd.read_parquet(f"{medium_dir}/documents.parquet"), on="doc_id", how="outer"
    )
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[
        result.held_out
    ].mean() > 0.98 and result.score.between(0, 1).all()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    ids = range(40)
    langs = ["bb" if zlib.crc32(str(n).encode()) % 4 == 2 else "aa" for n in ids]
    columns = {
        "doc_id": ids,
        "text": [generate_text(n, 50, lang) for n, lang in zip(ids, langs)],
        "lang": langs,
    }
    pd.DataFrame(columns).to_parquet(tmp_path / "documents.parquet")
    assert {
        row.lang_pred
        for row in queries.document_languages(spark, str(tmp_path)).collect()
    } == {"aa"}


def test_handles_edge_case_texts(spark, identifier):
    mixed_language_text = (
        generate_text(0, 2000, "aa") + " " + generate_text(0, 200_000, "bb")
    )
    texts = [
        None,
        "",
        " 12 ... €",
        generate_text("new", 30, "cc").upper(),
        mixed_language_text,
        "这是一种没有学过的语言" * 5,
    ]
    df = with_conflicting_columns(documents(spark, texts), "score", "lang_pred")
    actual = collect_by_id(identifier.predict(df))
    assert [(actual[n].lang_pred, actual[n].score) for n in range(3)] == [
        ("und", 0.0)
    ] * 3
    assert (actual[3].lang_pred, actual[4].lang_pred) == ("cc", "bb") and actual[
        5
    ].score < 0.01
    assert actual[0]["dotted.name"] == "clutter"
    identified_df = identifier.keep_identified(df.union(df))
    assert identified_df.columns == df.columns and sorted(
        row.doc_id for row in identified_df.collect()
    ) == [3, 3, 4, 4]
    assert get_query_plan(identifier.keep_identified(df)).count("ArrowEvalPython") == 1


def test_training_samples_are_bounded_and_independent_of_partitioning(labelled):
    baseline, repartitioned = (
        LanguageIdentifier.fit(df, 1000).counters
        for df in (labelled, labelled.repartition(7))
    )
    assert list(baseline) == ["aa", "bb", "cc", "rare"]
    assert all(
        (baseline[lang].table == repartitioned[lang].table).all() for lang in baseline
    )
    assert all(
        counter.bits_per_phrase <= np.log2(1000 + 256) for counter in baseline.values()
    )


def test_breaks_ties_by_language_name(spark):
    tied_df = spark.createDataFrame(
        [(0, generate_text(0, 15), lang, None) for lang in ("zz", "mm")],
        DOCUMENT_SCHEMA,
    )
    prediction = LanguageIdentifier.fit(tied_df).predict(tied_df).first()
    assert prediction.lang_pred == "mm" and prediction.score == pytest.approx(0.5)


def test_handles_empty_input(spark, identifier):
    empty_df = documents(spark, [])
    assert identifier.predict(empty_df).count() == 0
    assert LanguageIdentifier.fit(empty_df).predict(documents(spark, ["kaki"])).first()[
        -2:
    ] == ("und", 0.0)


def test_fit_rejects_too_many_languages(labelled, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="at most 2 languages"):
        LanguageIdentifier.fit(labelled)
