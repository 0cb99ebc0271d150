import itertools
import random
import re
import string
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rarefit.llm import queries, queries_sql
from rarefit.llm.frames import WORD_PATTERN
from rarefit.llm.quality import FrequentLineFilter, text_statistics
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    get_query_plan,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_statistics(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated_positions = {
        start + offset
        for starts in trigram_starts.values()
        if len(starts) > 1
        for start in starts
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def odd_texts():
    """Return edge-case texts: synthetic mixes of words, symbols and whitespace, plus two very long texts."""
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "ab",
        *"   \n\r\x0b\xa0#\N{GRINNING FACE}",
    ]
    short_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(600)
    ]
    return [
        None,
        "",
        "a a a",
        "a a a a",
        "a b c a b c",
        *short_texts,
        "spam " * 200_000,
        generate_text(0, 200_000),
    ]


def test_text_statistics_match_reference(spark, odd_texts):
    actual = collect_by_id(
        documents(spark, odd_texts).select(
            "doc_id", text_statistics(F.col("text")).alias("counts")
        )
    )
    assert [tuple(actual[n].counts) for n in range(len(odd_texts))] == [
        reference_statistics(text) for text in odd_texts
    ]


def test_verdicts_match_reference_sql_without_python_udfs(
    spark, medium_dir, tmp_path, odd_texts
):
    pq.write_table(
        documents(spark, odd_texts[:-2], source=None).toArrow(),
        tmp_path / "documents.parquet",
    )
    for data_dir in (medium_dir, str(tmp_path)):
        result_df = queries.quality_verdicts(spark, data_dir)
        assert not re.search("Python|Pandas|Arrow", get_query_plan(result_df))
        expected = run_sql(
            pq.read_table(f"{data_dir}/documents.parquet"), queries_sql.QUALITY_VERDICTS
        )
        assert_same_rows(result_df, expected)
        assert sum(expected["n_removed_lines"].to_pylist()) > 20


def test_removes_frequent_lines_per_host_and_flags_depleted_documents(spark):
    bodies = [generate_text(n, 20) for n in range(12)]
    rows = [
        (n, f"Page {n} of 9 - HOME\n{bodies[n]}\n\n---\nhome, page of", None, "shop")
        for n in range(3)
    ]
    rows += [
        (3, "page of home\nPAGE OF HOME!\nok", None, "shop"),
        (4, None, None, "shop"),
        (5, "", None, "shop"),
    ]
    rows += [
        (6, f"page of home\n{bodies[6]}", None, "blog"),
        *[(7, "once\nonce\nonce", None, "blog")] * 4,
    ]
    rows += [(None, f"nobody's line\n{bodies[n]}", None, None) for n in range(8, 11)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "depleted",
        "document",
        "line",
        "host",
    )
    result = (
        FrequentLineFilter(max_documents=2).remove(docs_df, host="source").collect()
    )
    actual = {
        row.doc_id: (row.clean_text, row.n_removed_lines, row.depleted)
        for row in result
    }
    assert len(result) == len(rows) and all(
        row.document == row["dotted.name"] == "clutter" for row in result
    )
    assert actual[1] == (f"{bodies[1]}\n\n---", 2, False) and actual[3] == (
        "ok",
        2,
        True,
    )
    assert actual[4] == (None, 0, False) and actual[5] == ("", 0, False)
    assert actual[6][1] == actual[7][1] == 0
    assert {row.clean_text for row in result if row.doc_id is None} == set(bodies[8:11])
    lenient_df = FrequentLineFilter(max_documents=2, max_share=0.5).remove(
        docs_df, "source"
    )
    assert lenient_df.where("doc_id = 1").first().n_removed_lines == 1


@pytest.mark.parametrize("size", [100, 20_000])
def test_removes_frequent_passages_regardless_of_source_size(spark, tmp_path, size):
    passages = [
        generate_text(f"in {count}", 60) for count in (10, 6, 5) for _ in range(count)
    ]
    texts = [
        f"{passage}\n{generate_text(n, 10)}"
        for n, passage in enumerate(passages + [""] * (size - len(passages)))
    ]
    table = documents(spark, texts).toArrow()
    pq.write_table(table, tmp_path / "documents.parquet")
    result_df = queries.quality_verdicts(spark, str(tmp_path))
    actual = collect_by_id(result_df)
    assert [(actual[n].n_removed_lines, actual[n].kept) for n in range(21)] == [
        (1, False)
    ] * 16 + [(0, True)] * 5
    assert_same_rows(result_df, run_sql(table, queries_sql.QUALITY_VERDICTS))


def test_empty_input_produces_empty_output(spark):
    assert FrequentLineFilter().remove(documents(spark, []), "source").count() == 0


def test_filters_many_distinct_lines_in_linear_time(spark):
    body = "\n".join(map("".join, itertools.product(string.ascii_lowercase, repeat=4)))
    rows = [
        (0, f"Sign in\n{body}\nsign in!", "a"),
        *((n, "Sign in", "a") for n in range(1, 7)),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    start = time.monotonic()
    actual = (
        FrequentLineFilter().remove(docs_df, host="source").where("doc_id = 0").first()
    )
    assert actual.n_removed_lines == 2 and actual.clean_text == body
    # Comparing all pairs of these 456,976 lines would take many minutes.
    assert time.monotonic() - start < 120
