"""Tests for main text extraction. All pages and hosts are synthetic."""

import re
from collections import Counter
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarefit.llm import main_text, queries, shard_sketches
from rarefit.llm.html_blocks import FURNITURE, extract_blocks
from rarefit.llm.main_text import MainTextExtractor
from rarefit.llm.suffix_array import RepeatIndex, suffix_array
from tests.llm.support import collect_by_id, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 2), min_size=1, max_size=70))
def test_suffix_array_matches_naive_sort(tokens):
    assert suffix_array(np.array(tokens)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=1, max_size=6),
    st.integers(1, 5),
    st.integers(2, 3),
)
def test_repeat_index_covers_tokens_in_ngrams_meeting_min_pages(
    pages, length, min_pages
):
    page_mask = np.arange(len(pages)) != 1
    tokens = np.frombuffer("".join(pages).encode(), np.uint8)
    repeat_index = RepeatIndex(
        tokens, np.repeat(np.arange(len(pages)), list(map(len, pages))), length
    )

    def is_covered(page: str, pos: int) -> bool:
        ngrams = (
            page[start : start + length]
            for start in range(max(0, pos - length + 1), pos + 1)
        )
        page_counts = (
            sum(ngram in other for other in np.array(pages)[page_mask])
            for ngram in ngrams
            if len(ngram) == length
        )
        return any(page_count >= min_pages for page_count in page_counts)

    expected = [is_covered(page, pos) for page in pages for pos in range(len(page))]
    assert repeat_index.covered(page_mask, min_pages).tolist() == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p>&lt;p&gt; &amp;amp; &#233;&nbsp;&copy</p>",
            ["a bc d e", "<p> &amp; é ©"],
        ),
        (
            '<script>var t="</p>x"</script><STYLE>p{}</STYLE><!-- <p>no --><title>t</title>1 < 2',
            ["1 < 2"],
        ),
        (
            '<p title="a > b">one<img src=x/>two<span hidden>no</span><button>no</button></i></div>',
            ["onetwo"],
        ),
        (
            "<p class='ad-slot'>buy<p>text<ul><li class=share>x<li>item</ul>",
            ["text", "item"],
        ),
        (
            '<div class="has-sidebar"><header>top</header><article><header>Title</header></article>',
            ["Title"],
        ),
        (
            '<div id="comments"><article>first!</article></div><form><main>inside</main></form>',
            ["inside"],
        ),
        (
            "<div><a href=x>Home</a> <a href=y>News</a></div><p>see <a href=z>this</a>",
            ["see this"],
        ),
        (
            '<h2 id="related-work">Related work</h2><h2 class="related">More</h2>',
            ["Related work"],
        ),
        (
            '<pre>x = 1 <span class="comment"># one</span></pre><p>a<span class="comment">b</span>',
            ["x = 1 # one", "a"],
        ),
        (
            "<form>Search<article>story<form>Reply</form></article><nav><form><article>teaser",
            ["story"],
        ),
        ("kept<script>never closed", ["kept"]),
        (f"&#{'9' * 5000};<a href='never closed", ["\N{REPLACEMENT CHARACTER}"]),
        ("<div><b>" * 50_000 + "deep" + "<" * 50_000, ["deep" + "<" * 50_000]),
    ],
    ids=range(13),
)
def test_extract_blocks_handles_markup_edge_cases(html, expected):
    assert [
        text for text, _, zone in extract_blocks(html) if zone != FURNITURE
    ] == expected


def make_non_semantic_page(page_number: int, article: list[str]) -> str:
    """Build a page without semantic markup, so its boilerplate can only be detected by repetition."""
    body = f"<p>{generate_text('plea', 12)}</p>".join(
        f"<p>{paragraph}</p>" for paragraph in article[:2]
    )
    return (
        f"<div class=a>{generate_text('menu', 9)}</div><div class=b>{generate_text(f'advert {page_number % 5}', 10)}</div>"
        f"<div class=c>{body}{''.join(f'<p>{paragraph}' for paragraph in article[2:])}</div>"
        f"<div class=d>Next</div><div class=e>{generate_text('legal', 25)} page {page_number}</div>"
    )


@pytest.mark.parametrize("shard_pages", [256, 60], ids=["one shard", "three shards"])
def test_removes_repeated_boilerplate_but_keeps_duplicate_articles_and_quotes(
    spark, shard_pages
):
    quote = generate_text("quote", 20)
    articles = [
        [generate_text(f"{n}/{part}", 40) for part in range(2)] + [quote] * (n % 7 == 0)
        for n in range(120)
    ]
    articles += [articles[1]] * 60
    rows = [
        (n, f"HTTPS://user@Soup.example:80/{n}", make_non_semantic_page(n, article))
        for n, article in enumerate(articles)
    ]
    rows.append((-1, "https://other.example/", make_non_semantic_page(0, articles[0])))
    actual = collect_by_id(
        MainTextExtractor(shard_pages=shard_pages).extract(
            spark.createDataFrame(rows, PAGES_SCHEMA)
        ),
        "page_id",
    )
    assert [actual[n].text for n in range(len(articles))] == [
        "\n\n".join(article) for article in articles
    ]
    assert {
        (actual[n].n_repeated_blocks, actual[n].n_marked_blocks)
        for n in range(len(articles))
    } == {(5, 0)}
    assert generate_text("menu", 9) in actual[-1].text


def test_removes_unmarked_notice_repeated_on_a_third_of_large_host_pages(spark):
    articles = [
        [generate_text(f"{n}/{part}", 40) for part in range(2)] for n in range(600)
    ]
    notice = f"<p>{generate_text('notice', 20)}</p>"
    rows = [
        (
            n,
            f"https://large.example/{n}",
            f"<div><p>{first}</p>{notice * (n % 3 == 0)}<p>{second}</p></div>",
        )
        for n, (first, second) in enumerate(articles)
    ]
    actual = collect_by_id(
        MainTextExtractor().extract(spark.createDataFrame(rows, PAGES_SCHEMA)),
        "page_id",
    )
    assert sum(row.n_repeated_blocks for row in actual.values()) == 200
    assert [actual[n].text for n in range(600)] == [
        "\n\n".join(article) for article in articles
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    actual = collect_by_id(queries.page_texts(spark, medium_dir), "page_id")
    pages_pdf = pd.read_parquet(f"{medium_dir}/pages.parquet")
    assert (
        len(actual) == len(pages_pdf)
        and sum(row.n_repeated_blocks for row in actual.values()) > 0
    )
    for page_id, url, html in pages_pdf.itertuples(index=False):
        parts = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", html)[1])
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", "", part)).split())
                    for part in parts
                ),
            )
        )
        assert actual[page_id][1:4] == (url, text, len(text))


def test_handles_null_empty_large_and_duplicate_pages(spark):
    long_text = generate_text("long", 200_000)
    duplicate_html = f"<nav>menu</nav><p>{generate_text('twin', 30)} \N{GRINNING FACE}"
    rows = [
        (0, "http://a.example", None),
        (1, "http://b.example", ""),
        (2, "http://b.example", f"<p>{long_text}</p>"),
    ]
    rows += [(3, "http://c.example", duplicate_html)] * 3 + [
        (None, None, duplicate_html),
        (4, "", "<footer>only this</footer>"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "text", "host", "shard", "blocks"
    )
    expected = [
        (0, ""),
        (1, ""),
        (2, long_text),
        *[(3, duplicate_html[18:])] * 3,
        (None, duplicate_html[18:]),
        (4, ""),
    ]
    actual = Counter(
        (row.page_id, row.text, row.n_chars)
        for row in MainTextExtractor().extract(pages_df).collect()
    )
    assert actual == Counter((page_id, text, len(text)) for page_id, text in expected)
    assert (
        MainTextExtractor().extract(spark.createDataFrame([], PAGES_SCHEMA)).count()
        == 0
    )


def test_host_results_are_independent_of_shard_size(spark):
    articles = [
        [generate_text(f"{n}/{part}", 40) for part in range(2)] for n in range(300)
    ]
    articles += articles[100:140]
    notices = (
        [[generate_text("notice", 20)]] * 20
        + [[generate_text("aside", 20)]] * 19
        + [[]] * 301
    )
    rows = [
        (
            n,
            f"https://large.example/{n}",
            make_non_semantic_page(n, articles[n] + notices[n]),
        )
        for n in range(340)
    ]
    pages_df = spark.createDataFrame(
        [*rows, (340, "https://large.example/empty", None)], PAGES_SCHEMA
    )
    unsharded = collect_by_id(
        MainTextExtractor(shard_pages=1000).extract(pages_df), "page_id"
    )
    expected = ["\n\n".join(articles[n] + notices[n] * (n >= 20)) for n in range(340)]
    assert [unsharded[n].text for n in range(340)] == expected
    for shard_pages in (256, 5):
        assert (
            collect_by_id(
                MainTextExtractor(shard_pages=shard_pages).extract(pages_df), "page_id"
            )
            == unsharded
        )


def test_ngrams_unique_to_a_shard_shuffle_under_two_bytes_each(spark, monkeypatch):
    payload_sizes = []

    def track_payload_size(func):
        return lambda messages_df: payload_sizes.append(
            messages_df.toArrow().nbytes
        ) or func(messages_df)

    for name in ("replies_to", "shared_cells"):
        monkeypatch.setattr(
            main_text, name, track_payload_size(getattr(main_text, name))
        )
    rows = [
        (n, f"https://large.example/{n}", f"<p>{generate_text(n, 1000)}")
        for n in range(60)
    ]
    MainTextExtractor(shard_pages=20).extract(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert len(payload_sizes) == 3 and sum(payload_sizes) < 2 * 60 * 1000


def test_parsed_pages_are_compressed_and_round_trip_losslessly():
    pages = [
        make_non_semantic_page(
            1,
            [
                generate_text("long", 900),
                "caf\N{LATIN SMALL LETTER E WITH ACUTE}\n&#10;x",
            ],
        ),
        "",
        "<nav>menu</nav>",
    ]
    parsed = pa.chunked_array(main_text._parse_pages(iter([pa.array(pages)])))
    expected = [
        (*block, page_idx)
        for page_idx, html in enumerate(pages)
        for block in extract_blocks(html)
    ]
    assert (
        list(zip(*(field.tolist() for field in main_text._unpack_blocks(parsed))))
        == expected
    )
    assert parsed.nbytes < len(pages[0]) / 2


@pytest.mark.parametrize("cells", [1, 5000, 3 * shard_sketches.CELLS_PER_BUCKET + 5])
def test_sketch_flags_exactly_the_keys_in_cells_shared_with_other_shards(spark, cells):
    key_pool = np.random.default_rng(0).integers(0, 1 << 64, 3000, np.uint64)
    keys = [key_pool[:2000].repeat(2), key_pool[1500:], key_pool[7:8], key_pool[:0]]
    headers = (
        pa.table({"host": ["a.example"], "shard": [shard_id], "cells": [cells]})
        for shard_id in range(len(keys))
    )
    sketches = list(map(shard_sketches.Sketch, headers, keys))
    messages_df = spark.createDataFrame(
        pa.concat_tables(sketch.notes() for sketch in sketches)
    )
    replies = shard_sketches.shared_cells(messages_df).toArrow()
    for shard_id, sketch in enumerate(sketches):
        expected = np.isin(
            keys[shard_id] % cells,
            np.concatenate(keys[:shard_id] + keys[shard_id + 1 :]) % cells,
        )
        assert (
            sketch.read(
                replies.filter(np.asarray(replies["shard"]) == shard_id)
            ).tolist()
            == expected.tolist()
        )
