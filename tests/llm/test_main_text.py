"""Tests for main-text extraction on synthetic sites, and for the suffix array against brute-force n-gram counts."""

import html
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktake.llm import main_text
from stocktake.llm.hashing import hash_ngrams
from stocktake.llm.html_blocks import ARTICLE, FURNITURE, MAIN, UNMARKED, parse_page
from stocktake.llm.main_text import extract_main_text
from stocktake.llm.queries import page_texts
from stocktake.llm.suffix_array import find_repeated_ngrams, build_suffix_array
from stocktake.sources.tables import read_table
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import generate_text

SCHEMA = "page_id bigint, url string, html string"
BANNER = "<div>Home</div><div>World news</div><div>Sport</div><div>We use biscuits to run this site</div>"
FOOTER = "<div>All rights reserved by the owners of this made-up site</div>"


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], SCHEMA
    )
    return [
        text
        for _, text in collect_sorted_rows(extract_main_text(df), "page_id", "text")
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=30), min_size=1, max_size=6),
    st.integers(1, 7),
    st.integers(1, 3),
)
def test_suffix_array_and_repeated_ngrams_match_brute_force(pages, length, min_pages):
    tokens = [token for page in pages for token in page]
    suffix_starts, _ = build_suffix_array(np.array(tokens, np.uint64), length)
    assert [tokens[i : i + length] for i in suffix_starts] == sorted(
        tokens[i : i + length] for i in range(len(tokens))
    )
    page_counts = Counter(
        ngram
        for page in pages
        for ngram in {
            tuple(page[i : i + length]) for i in range(len(page) - length + 1)
        }
    )
    expected = [
        hash_ngrams(np.array(ngram, np.uint64), length)[0]
        for ngram, count in page_counts.items()
        if count >= min_pages
    ]
    assert sorted(
        find_repeated_ngrams(
            [np.array(page, np.uint64) for page in pages], length, min_pages
        )
    ) == sorted(expected)


@pytest.mark.parametrize("piece_bytes", [1 << 20, 1])
def test_removes_unmarked_boilerplate_regardless_of_host_partitioning(
    spark, monkeypatch, piece_bytes
):
    monkeypatch.setattr(main_text, "PIECE_BYTES", piece_bytes)
    rng = Random(13)
    articles = [generate_text(rng, 30) for _ in range(600)]
    # The notice is exactly at the page-frequency threshold for boilerplate; the quotation is one page below it.
    notice = generate_text(rng, 12)
    quotation = generate_text(rng, 12)
    extras = [notice] * 30 + [quotation] * 29 + [""] * 541
    pages = [
        (
            f"https://user@News.example:80/{n}",
            f"{BANNER}<p>{article}</p>{FOOTER}<p>{extra}</p>",
        )
        for n, (article, extra) in enumerate(zip(articles, extras))
    ]
    *news_texts, other_host_text = extract_texts(
        spark, [*pages, ("https://other.example/", f"<p>{notice}</p>")]
    )
    assert news_texts == [
        f"{article} {extra}" if extra == quotation else article
        for article, extra in zip(articles, extras)
    ]
    assert other_host_text == notice


def test_keeps_duplicate_articles_and_shared_passages_but_removes_sitewide_boilerplate(
    spark,
):
    rng = Random(14)
    articles = [generate_text(rng, 40) for _ in range(12)]
    passage = generate_text(rng, 60)
    overlapping_articles = [
        f"{article} {passage}" if n < 6 else article
        for n, article in enumerate(articles)
    ]
    sites = {
        "copied": [
            (f"{BANNER}<p>{article}</p>", article)
            for article in articles[:1] + articles[:3]
        ],
        "quoting": [
            (
                f"<article><p>{text}</p>{FOOTER}</article><p>{generate_text(rng, 9)}</p>",
                text,
            )
            for text in overlapping_articles
        ],
        "reprinted": [(f"{BANNER}<article>{passage}</article>", passage)] * 12,
    }
    pages = [
        (f"http://{host}/", page) for host, site in sites.items() for page, _ in site
    ]
    assert extract_texts(spark, pages) == [
        text for site in sites.values() for _, text in site
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(Random(15), 150_000)
    rows = [
        (1, None, FOOTER),
        (2, "no url", FOOTER),
        (3, "http://a/", None),
        (4, "http://a/", ""),
        (None, "http://a/", "x"),
    ]
    df = spark.createDataFrame(
        rows + [(5, "http://a/", long_text)] * 2, SCHEMA
    ).selectExpr("*", "1 AS text", "1 AS host")
    footer_text = FOOTER[5:-6]
    assert collect_sorted_rows(extract_main_text(df), "page_id", "text") == [
        (1, footer_text),
        (2, footer_text),
        (3, ""),
        (4, ""),
        (5, long_text),
    ]
    assert collect_sorted_rows(extract_main_text(df.limit(0))) == []


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "a<b>b</b> \n c<br>d &amp;lt; &#233;&nbsp;1 < 2",
            [("ab c", UNMARKED), ("d &lt; é 1 < 2", UNMARKED)],
        ),
        (
            "<title>t</title><script>'</p>'</SCRIPT ><!-- <p>x --><style>p{}</style>y<script>z",
            [("y", UNMARKED)],
        ),
        (
            "<p title='a > b'>x<p class=ad>y<p>z",
            [("x", UNMARKED), ("y", FURNITURE), ("z", UNMARKED)],
        ),
        (
            "<li><a href=/>Home</a> | <a href=/b>More</a><li>See <a>this</a>",
            [("Home | More", FURNITURE), ("See this", UNMARKED)],
        ),
        (
            "<header>h</header><article><header>title</header>"
            "<div class='ad-slot'><div>a</div>b</div>c<footer>f</article>",
            [
                ("h", FURNITURE),
                ("title", ARTICLE),
                ("a", FURNITURE),
                ("b", FURNITURE),
                ("c", ARTICLE),
                ("f", FURNITURE),
            ],
        ),
        (
            "<div id=comments><article>me too</article></div><div hidden>x</div>",
            [("me too", FURNITURE), ("x", FURNITURE)],
        ),
        (
            "<p class=cookieBar>x<p id=ad2>y<p class='c7ad shadow'>z",
            [("x", FURNITURE), ("y", FURNITURE), ("z", UNMARKED)],
        ),
        (
            "<form><main><div class='has-sidebar'>x</div></main>y</form>",
            [("x", MAIN), ("y", FURNITURE)],
        ),
        (
            "<div>" * 50_000 + "</i>" * 50_000 + "x" + "<a b='" * 50_000,
            [("x", UNMARKED)],
        ),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parse_page_extracts_and_classifies_blocks(markup, blocks):
    assert parse_page(markup).blocks == blocks


def test_query_extracts_each_article_with_a_single_parse(spark, sample_dir):
    pages = collect_sorted_rows(
        read_table(spark, sample_dir, "pages"), "page_id", "url", "html"
    )
    articles = [
        " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )
        for *_, page in pages
    ]
    result = page_texts(spark, sample_dir)
    assert [row[:4] for row in collect_sorted_rows(result)] == [
        (*page[:2], text, len(text)) for page, text in zip(pages, articles)
    ]
    assert get_physical_plan(result).count("MapInArrow") == 1
