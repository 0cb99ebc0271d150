from collections import Counter

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarefit.llm import queries
from rarefit.llm.frames import WORD_PATTERN
from rarefit.llm.mixing import capped_targets, mix_sources
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, session_settings


def reference_targets(sizes: dict, weights: dict, budget: float, epochs: int) -> dict:
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: epochs * sizes[source]
            for source in uncapped
            if scale * weights[source] > epochs * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 5)), min_size=1),
    st.floats(0, 4),
)
def test_capped_targets_match_iterative_redistribution(sources, budget_ratio):
    sizes, weights = (dict(enumerate(column)) for column in zip(*sources))
    budget = budget_ratio * sum(sizes.values())
    expected = reference_targets(sizes, weights, budget, 2)
    assert capped_targets(sizes, weights, budget, 2) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["hot"] * 6 + ["warm"] * 3 + ["rare"]
    return spark.createDataFrame(
        [(n, generate_text(n, 5 + n % 23), None, sources[n % 10]) for n in range(1500)],
        DOCUMENT_SCHEMA,
    )


def test_schedule_uses_weighted_fair_queueing_up_to_budget(corpus):
    mix = mix_sources(
        corpus, {"hot": 1, "warm": 1, "rare": 2}, budget_share=1.1, epochs=3
    )
    schedule = mix.schedule.toPandas().sort_values("start")
    usage = mix.usage().toPandas()
    targets = usage.groupby("source").target.first()
    assert (
        targets["rare"] == 3 * usage[usage.source == "rare"]["size"].sum()
        and targets["hot"] == targets["warm"]
    )
    assert schedule.finish.is_monotonic_increasing and list(schedule.start) == list(
        schedule["size"].cumsum() - schedule["size"]
    )
    assert list(schedule.finish) == list(
        schedule.groupby("source")["size"].cumsum()
        / targets[schedule.source].to_numpy()
    )
    assert 0 <= 1.1 * usage["size"].sum() - schedule["size"].sum() < 28
    assert schedule.groupby("source").epoch.is_monotonic_increasing.all()
    assert not schedule.duplicated(["doc_id", "epoch"]).any()
    first_decile_sizes = schedule[: len(schedule) // 10].groupby("source")["size"].sum()
    assert list(first_decile_sizes / first_decile_sizes.sum()) == pytest.approx(
        list(targets / targets.sum()), abs=0.02
    )
    assert abs(schedule[schedule.source == "hot"].doc_id.corr(schedule.start)) < 0.15
    assert Counter(row.doc_id for row in mix.documents().collect()) == Counter(
        schedule.doc_id
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, corpus):
    expected = mix_sources(corpus, {"hot": 1, "warm": 2}, 0.3).schedule.toArrow()
    assert set(expected["source"].to_pylist()) == {"hot", "warm"}
    with session_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert_same_rows(
            mix_sources(corpus.repartition(5), {"hot": 1, "warm": 2}, 0.3).schedule,
            expected,
        )
    reseeded = mix_sources(
        corpus, {"hot": 1, "warm": 2}, 0.3, seed=1
    ).schedule.toArrow()
    assert set(reseeded["doc_id"].to_pylist()) != set(expected["doc_id"].to_pylist())


def test_standard_mix_matches_reference_targets_on_sample_data(spark, medium_dir):
    docs_pdf = pd.read_parquet(f"{medium_dir}/documents.parquet").sort_values("doc_id")
    result = queries.source_mix(spark, medium_dir).toPandas().sort_values("doc_id")
    assert list(result["size"]) == list(docs_pdf.text.str.count(WORD_PATTERN))
    sizes = result.groupby("source")["size"].sum().to_dict()
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = reference_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert (result.taken <= 2 * result["size"]).all()
    for source, group in result.groupby("source"):
        assert set(group.source_size) == {
            sizes[source]
        } and group.target.to_numpy() == pytest.approx(targets[source])
        assert abs(group.taken.sum() - targets[source]) <= group["size"].max()


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None, "B"),
        (1, "", "empty"),
        *[(2, "a b", "B")] * 2,
        (None, "c", None),
        (3, "d " * 300_000, "a"),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, ["doc_id", "text", "source"]),
        "size",
        "key",
        "copies",
    )
    source_order = []
    mix = mix_sources(
        df,
        lambda sources: source_order.extend(sources) or dict.fromkeys(sources, 1),
        5.0,
        2,
    )
    assert source_order == ["B", "a", "empty", None]
    usage = Counter((row.doc_id, row.size, row.taken) for row in mix.usage().collect())
    assert usage == Counter(
        [
            (0, 0, 0),
            (1, 0, 0),
            (2, 2, 4),
            (2, 2, 4),
            (None, 1, 2),
            (3, 300_000, 600_000),
        ]
    )
    mixed_df = mix.documents()
    assert mixed_df.columns == df.columns and Counter(
        row.doc_id for row in mixed_df.collect()
    ) == {2: 4, None: 2, 3: 2}
    assert [row.source for row in mix.schedule.orderBy("start").collect()] == [
        "B",
        "a",
        None,
    ] * 2


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_mix = queries.standard_mix(documents(spark, []))
    assert empty_mix.usage().count() == empty_mix.documents().count() == 0
    with pytest.raises(ValueError, match="not negative"):
        capped_targets({"a": 1}, {"a": -1}, 1, 1)
