import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rarefit.llm import arrays
from rarefit.llm.components import connected_components
from rarefit.llm.frames import WORD_PATTERN, aggregate_for_skew_join, with_offsets
from rarefit.sources.folders import checkpoint
from tests.llm.support import least_relatives, get_query_plan
from tests.support import session_settings

HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text("aB \n\t\0é\N{NO-BREAK SPACE}\N{GRINNING FACE}", max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    data, offsets = arrays.lowercase_buffers(pa.array(["skipped", *texts]).slice(1))
    hashes, word_offsets = arrays.word_hashes(
        data, offsets, arrays.non_whitespace_mask(data)
    )
    words_per_text = [re.findall(WORD_PATTERN, text.lower()) for text in texts]
    assert np.diff(word_offsets).tolist() == [len(words) for words in words_per_text]
    all_words = [word for words in words_per_text for word in words]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_letter_mask_excludes_non_ascii_punctuation_and_symbols():
    data, _ = arrays.lowercase_buffers(
        pa.array(["«Été» — “fin”… 3€ \N{GRINNING FACE}中文。"])
    )
    assert data[arrays.letter_mask(data)].tobytes().decode() == "étéfin中文"


def test_slices_include_each_text_once_and_isolate_oversized_texts():
    texts = ["a" * size for size in (3, 4, 50, 0, 10, 1)]
    batches = [
        batch.to_pylist() for batch in arrays.iter_text_slices(pa.array(texts), 10)
    ]
    assert batches == [texts[:2], texts[2:3], texts[3:5], ["a"]]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_spanning_edges_map_nodes_to_component_minimum(edges):
    nodes, roots = arrays.spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = least_relatives({node for edge in edges for node in edge}, edges)
    assert dict(zip(nodes, roots)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (7, 7),
        (-5, 2**62),
        (2**62, -5),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, root long")
        ).collect()
    )
    expected = least_relatives({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_offsets_are_exact_and_tied_rows_span_partitions(spark):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        df = spark.range(6000).selectExpr("if(id % 3 = 0, id, 0) AS value")
        offsets_df = checkpoint(with_offsets(df, ["value"], F.lit(2), "offset"))
    assert [
        row.offset for row in offsets_df.orderBy("value", "offset").collect()
    ] == list(range(0, 12_000, 2))
    assert (
        max(
            count
            for _, count in offsets_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_joining_aggregate_on_hot_key_uses_skew_join(spark):
    size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with session_settings(
        spark, {f"spark.sql.adaptive.{name}": "4k" for name in size_configs}
    ):
        df = spark.range(0, 40_000, 1, 8).selectExpr(
            "xxhash64(id) AS id", "if(id % 50 = 0, id, 1) AS key"
        )
        joined_df = df.join(
            aggregate_for_skew_join(df, "key", F.min("id").alias("least")), "key"
        )
        assert len(joined_df.collect()) == 40_000 and "skew=true" in get_query_plan(
            joined_df
        )
