"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, generate_text, stored
from tests.support import assert_same_rows
from wardline.llm.dom import parse_page
from wardline.llm.extraction import extract_main_text
from wardline.llm.pruning import select_main_text
from wardline.llm.reports import main_text_report

PAGE_SCHEMA = "page_id long, url string, html string"
STORY = "<h1>Title</h1><p>One.</p><p>Two.</p>"
STORY_TEXT = "Title\nOne.\nTwo."
LONG_COMMENT_HTML = f"<p>{generate_text(50, seed=0)}</p>"
HTML_FRAGMENTS = [
    *(
        "<p>",
        "</p>",
        "<div class=a>",
        "</div>",
        "<h1>",
        "</h1>",
        "<section>",
        "<article>",
        "<li>",
    ),
    *(
        "<main id=m>",
        "<nav>",
        "<td>",
        "<a href=x>",
        "<br>",
        "<script>",
        "</script>",
        "<svg/>",
    ),
    *(
        "<!--",
        "-->",
        "<![",
        "<?",
        "<",
        ">",
        '"',
        "&#xD800;",
        "&#0;",
        "&",
        "\x00",
        " ",
        "word",
    ),
]


def make_non_semantic_page(page_number):
    """Return HTML and article text for a page whose boilerplate is only detectable across pages."""
    lines = [
        generate_text(5 + page_number, seed=10 * page_number + line)
        for line in range(1 + page_number % 4)
    ]
    article = "".join(f"<p>{line}</p>" for line in lines)
    page = (
        f"<div><div>{generate_text(60, seed=-1)}</div><div>{article}<div>Tell your friends about us.</div>"
        f"</div><div><div>{generate_text(40, seed=-2)}</div><div>Visitor {page_number}</div></div></div>"
    )
    return page, "\n".join(lines)


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1000])
def test_detects_boilerplate_repeated_within_host(spark, max_broadcast_nodes):
    pages = [make_non_semantic_page(page_number) for page_number in range(12)]
    hosts = ["https://a.example", "http://WWW.A.example:80"]
    rows = [(n, f"{hosts[n % 2]}/{n}", page) for n, (page, _) in enumerate(pages)]
    rows.append((99, "https://b.example/", pages[0][0]))
    result_df = extract_main_text(
        create_documents_df(spark, rows, PAGE_SCHEMA), max_broadcast_nodes
    )
    *same_host_texts, other_host_text = (
        row.text for row in result_df.orderBy("page_id").collect()
    )
    assert same_host_texts == [text for _, text in pages]
    assert "Tell your friends" in other_host_text


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1, 1000])
def test_removes_boilerplate_from_small_section_of_large_host(
    spark, max_broadcast_nodes
):
    section = [make_non_semantic_page(page_number) for page_number in range(60, 259)]
    pages = [*section, *((f"<p>Note {n}", f"Note {n}") for n in range(20_000))]
    rows = [(n, f"https://a.example/{n}", page) for n, (page, _) in enumerate(pages)]
    result_df = extract_main_text(
        create_documents_df(spark, rows, PAGE_SCHEMA), max_broadcast_nodes
    )
    assert [row.text for row in sorted(result_df.collect())] == [
        text for _, text in pages
    ]


def test_join_and_broadcast_strategies_return_same_rows(spark):
    rows = [
        (n % 3 or None, "https://a.example", make_non_semantic_page(n % 10)[0])
        for n in range(12)
    ]
    rows += [(n, "https://b.example", make_non_semantic_page(n)[0]) for n in range(3)]
    rows += [(1, "https://a.example", None), (2, None, STORY), (None, None, None)]
    pages = create_documents_df(spark, rows, PAGE_SCHEMA)
    assert_same_rows(extract_main_text(pages, 10), extract_main_text(pages).collect())


def test_layout_variation_distinguishes_article_from_longer_comments(spark):
    rows, expected = [], []
    for n in range(12):
        title, *lines = (
            generate_text(4, seed=10 * n + line) for line in range(2 + n % 4)
        )
        article = f"<td class=c1><h1>{title}</h1><p>{'<p>'.join(lines)}"
        rows.append(
            (
                n,
                "http://a.example",
                f"<table><tr>{article}<td class=c2>{generate_text(80, n)}",
            )
        )
        expected.append((n, "\n".join([title, *lines])))
    assert_same_rows(
        extract_main_text(create_documents_df(spark, rows, PAGE_SCHEMA)).drop("url"),
        expected,
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> A&amp;B &#233;&euro;\n <b>bo</b>ld<br>next<li>x<li>y",
            "A&B é€ bold\nnext\nx\ny",
        ),
        (
            "<title>T</title><script>'</p>'</script><!-- c --><![x]>a<i hidden>b</i>c",
            "ac",
        ),
        (
            f"<header>Site</header><nav>Home</nav>{STORY}<aside>{LONG_COMMENT_HTML}</aside>",
            STORY_TEXT,
        ),
        (
            f"<article>{STORY}<form>Mail</form></article><div>{LONG_COMMENT_HTML}</div>",
            STORY_TEXT,
        ),
        (
            f"<main>{STORY}<div id=userComments><article>{LONG_COMMENT_HTML}</article></div>",
            STORY_TEXT,
        ),
        (
            f"<form><div class=has-sidebar>{STORY}<div class=sidebar>More</div></div>",
            STORY_TEXT,
        ),
        (
            "<article><header><h1>Title</h1></header><div><p>One.<p>Two.</div>",
            STORY_TEXT,
        ),
        (
            f"<div><a href=/>Home</a> <a href=/x>Us</a></div><section>{STORY}</section>",
            STORY_TEXT,
        ),
        (
            f"<article>{STORY}<table><tr><td>a<td>b</table></article>",
            f"{STORY_TEXT}\na\nb",
        ),
        (
            "<div><h1>Title</h1><div><p>One.<p>Two.</div></div><div><p>Hi</div>",
            STORY_TEXT,
        ),
        (
            "<div class=a><h1>Title</h1><p>One.</div><p>Hi<div class=a><p>Two.</div>",
            STORY_TEXT,
        ),
        (
            "<div class=entry-header><h1>Title</h1></div><div><p>One.<p>Two.</div>",
            STORY_TEXT,
        ),
        ("<nav>Home</nav><div class=ad>Buy</div><footer>Bye</footer>", ""),
        ("<h1>Title</h1><p>One.<p>Two.<script>cut(off", STORY_TEXT),
        pytest.param("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep", id="deep"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'1' * 5000};", "A\ufffd", id="long references"
        ),
    ],
)
def test_selects_main_text_using_only_markup(page, text):
    assert select_main_text(parse_page(page), {}) == text


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25))
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = select_main_text(parse_page("".join(fragments)), {})
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())
    assert text.encode().decode() == text


def test_handles_edge_cases(spark):
    long_text = generate_text(200_000, seed=0)
    cases = [
        *((1, "http://a.example", None, ""), (2, "http://a.example", "", "")),
        *((3, None, STORY, STORY_TEXT), (None, "no host", STORY, STORY_TEXT)),
        *[
            (
                4,
                "http://copies.example",
                f"<nav>Home</nav><div>{STORY}</div>",
                STORY_TEXT,
            )
        ]
        * 3,
        (5, "http://a.example", f"<p>{long_text}", long_text),
    ]
    result_df = extract_main_text(
        create_documents_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(create_documents_df(spark, [], PAGE_SCHEMA)).collect() == []
    )


def test_main_text_report_extracts_article_from_every_page(spark, larger_dir):
    expected = []
    for page_id, url, page in stored(larger_dir, "pages", "page_id", "url", "html"):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(main_text_report(spark, larger_dir), expected)
