import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rarefit.llm import darts, queries
from rarefit.llm.frames import WORD_PATTERN
from rarefit.llm.near_duplicates import NearDuplicates
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    least_relatives,
    generate_text,
    with_conflicting_columns,
)


def reference_clusters(texts: dict, threshold: float = 0.8) -> dict:
    """Cluster documents by the exact weighted Jaccard similarity of all pairs that share a shingle."""
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = re.findall(WORD_PATTERN, (text or "").lower())
        shingle_counts[doc_id] = Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(doc_ids, 2)
    }
    shingle_sets = {n: set(counts) for n, counts in shingle_counts.items()}
    totals = {n: counts.total() for n, counts in shingle_counts.items()}
    overlaps = {
        (a, b): sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle])
            for shingle in shingle_sets[a] & shingle_sets[b]
        )
        for a, b in pairs
    }
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap / (totals[a] + totals[b] - overlap) >= threshold
    ]
    return least_relatives(texts, edges)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("size", "heaviest"), [(1, 9), (6, 1000), (300, 3), (20_000, 2)]
)
def test_minhash_match_rate_approximates_weighted_jaccard(size, heaviest):
    rng = np.random.default_rng(size)
    weights = rng.uniform(1, heaviest, (2, size))
    elements = np.tile(rng.integers(0, 2**52, size, np.uint64), 2)
    first, second = darts.minhash_signatures(
        darts.WeightedSets(elements, weights.ravel(), np.arange(3) * size), 4000
    )
    assert (first == second).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_minhash_signatures_are_independent_of_batching():
    texts = [
        generate_text(n, n_words) for n, n_words in enumerate([1, 4, 5, 0, 300, 7])
    ]
    batched = darts.minhash_signatures(darts.shingles(pa.array(texts), 5), 125)
    unbatched = [
        darts.minhash_signatures(darts.shingles(pa.array([text]), 5), 125)[0]
        for text in texts
    ]
    assert (batched == unbatched).all()


def test_clusters_match_brute_force_on_sample_data(spark, medium_dir):
    docs_pdf = pd.read_parquet(f"{medium_dir}/documents.parquet")
    actual = collect_by_id(queries.near_duplicate_classes(spark, medium_dir))
    assert {
        doc_id: row.class_id for doc_id, row in actual.items()
    } == reference_clusters(dict(zip(docs_pdf.doc_id, docs_pdf.text)))
    assert all(row.kept == (doc_id == row.class_id) for doc_id, row in actual.items())


def test_tiling_large_buckets_preserves_clusters(spark):
    rng = random.Random(0)
    original = generate_text("original", 200)
    passage = generate_text("passage", 120)
    chain_start = generate_text("drift", 200)
    edit_chain = list(
        itertools.accumulate(
            range(15),
            lambda text, _: apply_random_edits(text, 3, rng),
            initial=chain_start,
        )
    )
    overlapping_texts = [
        f"{passage} {generate_text(n // 2, 40)} x{n}" for n in range(60)
    ]
    near_duplicates = [
        apply_random_edits(original, rng.randint(1, 7), rng) for _ in range(90)
    ]
    texts = [*near_duplicates, *edit_chain, *overlapping_texts, *[original] * 80]
    rng.shuffle(texts)
    actual = collect_by_id(
        NearDuplicates(tile_load=12_000).classes(documents(spark, texts))
    )
    expected = reference_clusters(dict(enumerate(texts)))
    assert {doc_id: row.class_id for doc_id, row in actual.items()} == expected
    assert 40 < len(set(expected.values())) < 100


def test_comparison_count_is_linear_for_large_buckets_of_similar_texts(
    spark, monkeypatch
):
    rng = random.Random(0)
    original = generate_text("original", 200)
    passage = generate_text("passage", 160)
    near_duplicates = [
        original,
        *(apply_random_edits(original, rng.randint(1, 8), rng) for _ in range(3000)),
    ]
    overlapping_texts = [f"{passage} {generate_text(n, 40, 'bb')}" for n in range(3000)]
    original_links = NearDuplicates._links
    comparison_counts = []

    def spy_on_links(self, candidates_df, texts_df):
        pair_counts_df = candidates_df.groupBy("meeting").agg(
            F.expr("count_if(asks) * count(*) AS pairs")
        )
        comparison_counts.append(sum(row.pairs for row in pair_counts_df.collect()))
        return original_links(self, candidates_df, texts_df)

    monkeypatch.setattr(NearDuplicates, "_links", spy_on_links)
    cluster_sizes = Counter(
        row.class_id
        for row in NearDuplicates()
        .classes(documents(spark, near_duplicates + overlapping_texts))
        .collect()
    )
    assert 1300 < cluster_sizes.pop(0) < 2000 and set(cluster_sizes.values()) == {1}
    assert sum(comparison_counts) < 2 * len(near_duplicates + overlapping_texts)


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    eight_words = " ".join("abcdefgh")
    texts = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two  WORDS",
        "two",
        long_text,
        long_text + " more",
        eight_words,
        eight_words + " i",
    ]
    texts += [f"{long_text[:5000]} {generate_text(n, 2000)}" for n in range(2)]
    rows = [(n, text, None, None) for n, text in enumerate(texts)]
    rows += [
        rows[4],
        (None, long_text, None, None),
        (20, generate_text(1, 30), None, None),
        (20, generate_text(2, 30), None, None),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "node",
        "class_id",
        "kept",
        "fingerprint",
    )
    actual = collect_by_id(NearDuplicates().classes(df))
    assert {n: row.class_id for n, row in actual.items()} == {
        n: n for n in [*range(13), 20]
    } | {5: 4, 8: 7, 10: 9}
    deduplicated_df = NearDuplicates().drop(df)
    assert deduplicated_df.columns == df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 1, 2, 3, 4, 6, 7, 9, 11, 12, 20, None]
    )


def test_handles_empty_input(spark):
    assert NearDuplicates().drop(documents(spark, [])).count() == 0
