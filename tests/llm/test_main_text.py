"""Tests for main text extraction. All pages here are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.support import to_sorted_tuples, generate_text, with_extra_columns
from tests.support import make_dataframe
from tickloom.llm.main_text import _ParsedPage, extract_main_text
from tickloom.llm.queries import page_texts


def extract_texts(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = make_dataframe(spark, rows, "page_id BIGINT, url STRING, html STRING")
    result_df = extract_main_text(
        with_extra_columns(pages_df, "text", "host", "template", "row")
    )
    assert result_df.columns == [
        "page_id",
        "url",
        "html",
        "text",
        "host",
        "template",
        "row",
    ]
    return [row.text for row in sorted(result_df.collect())]


def make_non_semantic_page(body):
    """Wrap `body` in a page with no semantic markup to distinguish content from boilerplate."""
    return f"<body><div><p>Welcome to our <b>site</b></div><div>{body}<div>Tell a friend</div></div><p>Since 1999"


@pytest.mark.parametrize("joined_as_at_scale", [False, True])
def test_removes_subtrees_only_on_hosts_where_they_recur(
    spark, request, joined_as_at_scale
):
    if joined_as_at_scale:
        request.getfixturevalue("as_at_scale")
    bodies = [generate_text(seed, 12) for seed in range(6)]
    urls = [
        "http://a.example/1",
        "https://A.example:8080/2?x=y",
        "//me@a.example#top",
        "a.example/4",
    ]
    urls += ["http://b.example", None]
    texts = extract_texts(
        spark,
        [
            (url, make_non_semantic_page(f"<p>{body}"))
            for url, body in zip(urls, bodies, strict=True)
        ],
    )
    assert texts == bodies[:4] + [
        f"Welcome to our site {body} Tell a friend Since 1999" for body in bodies[4:]
    ]


def test_duplicate_pages_and_quoted_lines_are_not_boilerplate(spark):
    duplicates = [("http://a.example", make_non_semantic_page("<p>Much copied"))] * 30
    duplicates += [
        ("http://a.example", make_non_semantic_page(f"<p>Story {i}")) for i in range(2)
    ]
    lines = [generate_text(i, 9) + "<p>Often quoted" * (i % 2) for i in range(12)]
    articles = [
        ("http://b.example", f"<article><p>{line}<p>Please subscribe</article>")
        for line in lines
    ]
    expected = (
        ["Much copied"] * 30
        + ["Story 0", "Story 1"]
        + [line.replace("<p>", " ") for line in lines]
    )
    near_duplicates = [
        ("http://c.example", f"<article><p>The same story<p>{i}</article>")
        for i in range(9)
    ]
    expected += [f"The same story {i}" for i in range(9)]
    assert extract_texts(spark, duplicates + articles + near_duplicates) == expected


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#x1F600;&eacute;&#0000000000065; &amp;amp; 1 < 2",
            "a&b <p> 😀éA &amp; 1 < 2",
        ),
        (
            "<h1> one\n\ttwo </h1><p>th<i>re</i>e<br>four<ul><li>five<li>six</ul>",
            "one two three four five six",
        ),
        (
            "<title>t</title><style>p{}</style><SCRIPT>'</p><p>x'</Script ><!-- <p>y --><p title='a>b'>z",
            "z",
        ),
        (
            "<header>h</header><nav>n</nav><p>text<aside>s</aside><form><input>f</form><footer>f</footer>",
            "text",
        ),
        (
            "<p>lost<article><p>kept <span class='ad-slot'>buy</span>on<div id=userComments>c</div></article>",
            "kept on",
        ),
        (
            "<main><p>text</p><section class=comments><article>reply</article></section></main><p>after",
            "text",
        ),
        (
            "<form><div class=sidebar-left><article><h1>head</h1><p>text</article><div class=sidebar>s",
            "head text",
        ),
        (
            "<article class='post has-comments tag-social'><p>text<div class=promo-box>p</div></article>",
            "text",
        ),
        (
            "<article><h2 id=social-history>one</h2><h3><span id=Related_work>two</span></h3><p id=promo>p",
            "one two",
        ),
        ("<p>shown<p style='DISPLAY: None'>hidden", "shown"),
        (
            "<article><p>text</p><section><article>reply</article></section></article>",
            "text",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>Blog</a></div><p>see <a href=x>this</a><p hidden>no",
            "see this",
        ),
        (
            "<article><p><b>open<br><p>next</p></b></i></article><footer>cut off <a href='",
            "open next",
        ),
        (
            "<div role=navigation>n</div><div class=shadow>loaded</div><svg/>text<script>never closed",
            "loaded text",
        ),
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert _ParsedPage(page).text() == text


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    url = "http://a.example"
    pages = [
        None,
        "",
        "<nav>only</nav>",
        "<div>" * 30_000 + "deep",
        "<a <!" * 30_000,
        f"<p>&#{'9' * 5000};",
        long_text,
    ]
    assert extract_texts(spark, [(url, page) for page in pages]) == [
        "",
        "",
        "",
        "deep",
        "",
        "�",
        long_text,
    ]
    assert extract_texts(spark, []) == []


def test_extracts_article_text_from_sample_pages(spark, large_market):
    expected = []
    for page in pq.read_table(f"{large_market}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(
        page_texts(spark, large_market).collect()
    ) == to_sorted_tuples(expected)
