"""Tests for main text extraction. All pages, including their comments and notices, are synthetic."""

import html
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from lendscope.llm.compact import pack_numbers, unpack_numbers
from lendscope.llm.main_text import BoilerplateConfig, extract_main_text
from lendscope.llm.page_blocks import extract_blocks
from lendscope.llm.suffix_array import TokenStream
from tests.helpers import assert_same_rows, measure_shuffle_bytes
from tests.llm.corpus import generate_text

NOTICE = generate_text("notice", 15)
FOOTER = generate_text("footer", 12)


def pages(spark, rows):
    return spark.createDataFrame(
        list(rows), "page_id long, url string, html string"
    ).coalesce(3)


def extract_texts(spark, html_pages, **options):
    pages_df = pages(
        spark,
        (
            (i, f"https://site.example/{i}", page_html)
            for i, page_html in enumerate(html_pages)
        ),
    )
    return [
        row.text for row in sorted(extract_main_text(pages_df, **options).collect())
    ]


def generate_paragraphs(seed):
    return [generate_text(f"{seed} {i}", 30) for i in range(3)]


def to_html_paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.lists(st.sampled_from("abc"), min_size=1, max_size=8), max_size=3),
        min_size=1,
        max_size=6,
    ),
    st.integers(1, 7),
    st.integers(1, 3),
)
def test_suffix_array_page_counts_match_brute_force(rows, passage_length, min_pages):
    page_keys = [i % 5 for i in range(len(rows))]

    def tokenize_block(block):
        return [
            *block,
            *[tuple(sorted(block))] * (passage_length - 2 - len(block)),
            "|",
        ]

    streams = [
        ["|", *(token for block in row for token in tokenize_block(block))]
        for row in rows
    ]
    passage_page_pairs = {
        (tuple(s[i : i + passage_length]), key)
        for s, key in zip(streams, page_keys, strict=True)
        for i in range(len(s))
    }
    expected_counts = Counter(
        passage for passage, _ in passage_page_pairs if len(passage) == passage_length
    )

    blocks = pa.array([" ".join(block) for row in rows for block in row], pa.string())
    stream = TokenStream(
        blocks,
        np.array([len(row) for row in rows]),
        np.array(page_keys),
        passage_length,
    )
    passages, n_pages = stream.shared_passages(min_pages)
    assert sorted(n_pages) == sorted(
        n for n in expected_counts.values() if n >= min_pages
    )
    assert (
        len(set(passages)) == len(passages)
        and stream.pages_with(passages).tolist() == n_pages.tolist()
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<p>{notice}</p>{article}<p>{footer} page {i}</p>",
        "<div>{notice}</div><div>{article}</div><div><a href=/{i}>next {i}</a></div><div>{footer}</div>",
        "<table><tr><td>{notice}<td>{article}<tr><td>{footer}</table>",
        "<article>{article}<p>{notice}</p></article><div>seen {i} times</div>",
        "<article><p>Advertisement</p>{article}<p>Share this</p></article>",
        "<div class=a>{article}</div><h3>Responses</h3><div class=b><p>reader {i} liked number {i} a lot</div>",
    ],
)
def test_detects_unmarked_boilerplate_by_repetition(spark, layout):
    html_pages = [
        layout.format(
            notice=NOTICE,
            footer=FOOTER,
            article=to_html_paragraphs(generate_paragraphs(i)),
            i=i,
        )
        for i in range(8)
    ]
    assert extract_texts(spark, html_pages) == [
        "\n".join(generate_paragraphs(i)) for i in range(8)
    ]


def test_includes_headline_and_sibling_sections(spark):
    first_section = generate_paragraphs(1)
    second_section = [generate_text(2, 9)]
    ad_html = "<div class=ad>Buy</div>"
    page_html = f"<h1>One</h1><div class=s>{to_html_paragraphs(first_section)}</div>{ad_html}<div class=s>{to_html_paragraphs(second_section)}</div>"
    assert extract_texts(spark, [page_html]) == [
        "\n".join(["One", *first_section, *second_section])
    ]
    assert extract_texts(
        spark, [f"<p>Site</p><h1>Two</h1><article>{second_section[0]}</article>"]
    ) == [f"Two\n{second_section[0]}"]


def test_preserves_quoted_paragraphs_and_duplicate_articles(spark):
    articles = [
        [*generate_paragraphs(i), generate_text("quote", 40)] for i in range(3)
    ] + [generate_paragraphs("copied")] * 7
    html_pages = [
        f"<div>{NOTICE}</div><div>{to_html_paragraphs(article)}</div><div>{FOOTER}</div>"
        for article in articles
    ]
    assert extract_texts(spark, html_pages) == [
        "\n".join(article) for article in articles
    ]


def test_output_is_independent_of_shard_size(spark):
    rng = random.Random(1)
    teasers = [generate_text(f"teaser {n}", 10) for n in range(40)]
    pages_by_teaser = [set(rng.sample(range(200), n)) for n in range(40)]
    teasers_by_page = [
        [n for n in range(40) if i in pages_by_teaser[n]] for i in range(200)
    ]
    html_pages = [
        to_html_paragraphs(
            [*generate_paragraphs(i), *(teasers[n] for n in teasers_by_page[i])]
        )
        for i in range(200)
    ]
    expected = [
        "\n".join(
            [
                *generate_paragraphs(i),
                *(teasers[n] for n in teasers_by_page[i] if n < 20),
            ]
        )
        for i in range(200)
    ]
    for shard_bytes in (10**7, 70_000, 1000):
        assert (
            extract_texts(
                spark,
                html_pages,
                repetition=BoilerplateConfig(min_pages=20),
                shard_bytes=shard_bytes,
            )
            == expected
        )


@pytest.mark.parametrize(("host_pages", "section_pages"), [(200, 2), (100_000, 900)])
def test_removes_section_notice_regardless_of_host_size(
    spark, host_pages, section_pages
):
    articles = [
        " ".join(f"{letter}{i}" for letter in "abcdefghij") for i in range(host_pages)
    ]
    layouts = ["<p>{}</p><p>{}</p>", "<div>{}</div><div>{}</div>"]
    html_pages = [
        layouts[i % 2].format(NOTICE * (i < section_pages), article)
        for i, article in enumerate(articles)
    ]
    assert [
        text
        for text, article in zip(
            extract_texts(spark, html_pages), articles, strict=True
        )
        if text != article
    ] == []


def test_detects_passage_shared_by_two_pages_across_shards(spark):
    html_pages = [
        to_html_paragraphs(
            [generate_text(i, 30), generate_text(f"teaser {i // 2}", 10)]
        )
        for i in range(400)
    ]
    assert extract_texts(spark, html_pages, shard_pages=10) == [
        generate_text(i, 30) for i in range(400)
    ]


@pytest.mark.parametrize("shard_pages", [1000, 4])
def test_in_article_frequency_threshold_also_applies_per_layout(spark, shard_pages):
    quote = generate_text("quote", 20)
    sections = (
        [("sport", [NOTICE], [])] * 6 + [("sport", [], [])] * 4 + [("about", [], [])]
    )
    sections += (
        [("news", [], [quote])] * 8 + [("news", [], [NOTICE])] + [("news", [], [])] * 40
    )
    articles = [
        [*generate_paragraphs(i), *quotes] for i, (_, _, quotes) in enumerate(sections)
    ]
    html_pages = [
        f"<article class={css_class}>{to_html_paragraphs([*article, *notices, FOOTER])}</article>"
        for article, (css_class, notices, _) in zip(articles, sections, strict=True)
    ]
    assert extract_texts(spark, html_pages, shard_pages=shard_pages) == [
        "\n".join(article) for article in articles
    ]


def test_removes_marked_boilerplate_from_single_page(spark):
    page_html = """<html><head><title>x<y</title><style>p{}</style></head><body class=has-sidebar><form><header>Site</header>
        <nav><a>Home</a></nav><div class="cookieNotice">Cookies</div><main><article><header><h1>Tom &amp; Co</h1>
        <p>By someone</p></header><p> One\n\t<b>bo</b>ld&nbsp;&#x263A;<script>"</p>"</script> <!-- no -->line<br>Two
        <span class=ad>Buy</span> lines<div class=ad-slot>Buy</div><ul><li>Item<li>Item &lt;b&gt;</ul><p hidden>Unseen
        <form><label>Mail</label></form><section id=comments><article>Nice post</article></section></article></main>
        <aside>More</aside><footer>Legal</footer></form>"""
    assert extract_texts(spark, [page_html]) == [
        "Tom & Co\nOne bold ☺ line\nTwo lines\nItem\nItem <b>"
    ]


def test_handles_edge_case_rows(spark):
    notice_html = to_html_paragraphs([NOTICE])
    long_text = generate_text(1, 300_000)
    rows = [
        (1, "http://a.example", None, ""),
        (2, "http://a.example", "", ""),
        (3, "http://a.example", "<nav>menu</nav><p", ""),
        (4, "http://b.example", f"{notice_html}own", f"{NOTICE}\nown"),
        (4, "http://b.example", f"{notice_html}own", f"{NOTICE}\nown"),
        (5, None, f"{notice_html}five", f"{NOTICE}\nfive"),
        (None, "no url", f"{notice_html}six", f"{NOTICE}\nsix"),
        (7, "HTTP://user@C.example:80/x", f"{notice_html}seven", "seven"),
        (8, "https://c.example?x", f"{notice_html}{long_text}", long_text),
    ]
    pages_df = pages(spark, (row[:3] for row in rows)).withColumns(
        {"host": lit("own"), "text": lit("own")}
    )
    result_df = extract_main_text(pages_df).select("page_id", "url", "text")
    assert_same_rows(
        result_df.collect(), [(page_id, url, text) for page_id, url, _, text in rows]
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_heavily_duplicated_rows_count_once_and_spread_across_partitions(spark):
    articles = [generate_paragraphs(i) for i in range(4)]
    rows = [
        (i, f"https://site.example/{i}", to_html_paragraphs([NOTICE, *articles[i]]))
        for i in range(4)
    ]
    rows += [rows[0]] * 1000 + [rows[1]] + [(None, None, None)] * 33
    result = extract_main_text(pages(spark, rows), shard_pages=16)
    assert result.columns == [
        "page_id",
        "url",
        "text",
        "n_blocks",
        "n_repeated",
        "n_kept",
    ]
    result = result.select(
        "page_id", "text", spark_partition_id().alias("task")
    ).collect()
    assert Counter(row[:2] for row in result) == Counter(
        (i, "\n".join(articles[i]) if url else "") for i, url, _ in rows
    )
    assert max(Counter(row.task for row in result).values()) < len(rows) / 3


def test_handles_deeply_nested_html():
    assert [block.text for block in extract_blocks("<div><b>" * 100_000 + "deep")] == [
        "deep"
    ]


def test_sharded_host_shuffles_fewer_bytes_than_input_size(spark):
    html_pages = [
        to_html_paragraphs([NOTICE, generate_text(i, 600)]) for i in range(400)
    ]
    pages_df = pages(
        spark,
        (
            (i, f"https://site.example/{i}", page_html)
            for i, page_html in enumerate(html_pages)
        ),
    )
    assert (
        0
        < measure_shuffle_bytes(extract_main_text(pages_df, shard_pages=50))
        < 0.7 * sum(map(len, html_pages))
    )


@pytest.mark.parametrize("sizes", [[], [0], [1, 0, 3], [5000, 255, 256]])
def test_pack_numbers_round_trip(sizes):
    row_indices = np.repeat(np.arange(len(sizes)), sizes).astype(np.int64)
    first_column, second_column = np.random.default_rng(1).integers(
        2**32, size=(2, len(row_indices))
    )
    columns = [row_indices, np.sort(first_column), second_column]
    assert np.array_equal(
        unpack_numbers(pack_numbers(row_indices, len(sizes), *columns[1:]), 2), columns
    )
