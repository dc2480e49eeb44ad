"""Tests for main text extraction. All sites and pages are synthetic."""

import random
import re
from collections import Counter
from html import unescape

import pytest

from factorsieve.llm.main_text import extract_main_text, extract_page_text
from factorsieve.llm.page_outline import PageOutline
from factorsieve.llm.site_style import (
    _MAX_BRANCHES_PER_HOST_LIST,
    find_noisy_branches,
    build_style_tree,
)
from factorsieve.session import create_local_df
from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    with_colliding_columns,
)
from tests.support import make_large_scale_session, collect_by_key, rows

ARTICLE_HTML = "<h1>Title</h1><p>The story, told at some length.</p>"
ARTICLE_TEXT = "Title\nThe story, told at some length."
PAGE_CASES = {
    "references": (
        "<p>a &amp;lt; b&nbsp;&#233;&#x1F600; &copy; 1 < 2</p>",
        "a &lt; b é😀 © 1 < 2",
    ),
    "white space": (
        "<p>\n a<b>b</b> <i>c</i>\t\td<br>e </p><p> </p>tail",
        "ab c d e\ntail",
    ),
    "implied ends": (
        "<P><b>one<br><p>two<ul><li>x<li>y</ul></b></div>three",
        "one\ntwo\nx\ny\nthree",
    ),
    "raw text": (
        '<title>t</title><script>"</p><p>"</SCRIPT ><style>p{}</style><!-- <p>x --><p title="a>b">y',
        "y",
    ),
    "unfinished": ("<p>text<script>never closed <p>more", "text"),
    "hidden": (
        '<p>a<span class="ad">b<span>c</span>d</span>e<button>f</button><p hidden>g',
        "ae",
    ),
    "not displayed": ('<p>a<p style="display: none">b', "a"),
    "declared asides": (
        f'<header>Site</header><nav>Home</nav><div class="cookie-notice">Accept</div><div>{ARTICLE_HTML}<form>Name</form>'
        '<div id="comments"><p>A comment that is much longer than the story itself.</p></div></div>'
        '<aside>More</aside><div role="contentinfo">Legal</div>',
        ARTICLE_TEXT,
    ),
    "article": (
        f'Stray<article>{ARTICLE_HTML}<div class="ad-300">Buy</div></article><article>Teaser</article>',
        ARTICLE_TEXT,
    ),
    "article header": (
        "<article><header><h1>Title</h1></header><p>Text<footer>Tags</footer></article>",
        "Title\nText",
    ),
    "wrappers": (
        f'<form><div class="sidebar-layout"><main class="has-comments">{ARTICLE_HTML}</main></div></form>',
        ARTICLE_TEXT,
    ),
    "links": (
        f"<div><a>Home</a> | <a>About</a></div><div>{ARTICLE_HTML}<p><a>Source</a></div>",
        f"{ARTICLE_TEXT}\nSource",
    ),
    "no article": ("<nav>Home</nav><footer>Legal</footer>", ""),
    "deep nesting": ("<div>" * 20_000 + "text" + "</span>" * 20_000, "text"),
    "very long": (
        "<article>" + "<p>word word</p>" * 100_000,
        "\n".join(["word word"] * 100_000),
    ),
}


def make_pages_df(spark, pages):
    return create_local_df(spark, pages, "url string, html string").repartition(3)


def make_non_semantic_page(
    body: str, notice: str = "We are closed on Sundays. " * 30
) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return f"<div><p>Acme</p><p>Since 1901</p></div><div><h2>Report</h2><p>{body}</p></div><div>{notice}</div>"


@pytest.mark.parametrize("case", PAGE_CASES)
def test_extracts_text_from_single_page(case):
    html, expected = PAGE_CASES[case]
    assert extract_page_text(PageOutline(html)) == expected


def test_importance_equals_layout_and_text_entropy(spark):
    htmls = [
        f"<div>same</div><section>{'<p>' * (1 + i // 2)}{i}</section>" for i in range(4)
    ]
    tree_df = build_style_tree(
        create_local_df(
            spark,
            [(b"host", html.encode()) for html in htmls],
            "host binary, html binary",
        )
    )
    _, static_div, varying_section, paragraph = (
        element.node for element in PageOutline(htmls[0]).elements
    )
    nodes = collect_by_key(
        tree_df, "node", "pages", "layouts", "presentation", "content"
    )
    assert nodes[static_div] == pytest.approx((4, 1, 0, 0))
    assert nodes[varying_section][:3] == pytest.approx((4, 2, 0.5))
    assert nodes[paragraph] == pytest.approx((4, 1, 0, 1))


@pytest.mark.parametrize("trust_markup", [True, False])
def test_style_tree_removes_template_per_host_without_semantic_markup(
    spark, trust_markup
):
    pages = [
        (f"https://a.test/{i}", make_non_semantic_page(generate_text(20, i % 25)))
        for i in range(30)
    ]
    pages += [
        (
            f"https://b.test/{i}",
            make_non_semantic_page(generate_text(20, i), f"News {i}"),
        )
        for i in range(3)
    ]
    text_by_url = collect_by_key(
        extract_main_text(
            make_pages_df(make_large_scale_session(spark), pages),
            trust_markup=trust_markup,
        ),
        "url",
        "text",
    )
    assert text_by_url == {
        **{
            f"https://a.test/{i}": f"Report\n{generate_text(20, i % 25)}"
            for i in range(30)
        },
        **{
            f"https://b.test/{i}": f"Report\n{generate_text(20, i)}\nNews {i}"
            for i in range(3)
        },
    }


def test_removes_rare_template_on_large_host(spark):
    reports = {f"https://a.test/reports/{i}": generate_text(20, i) for i in range(30)}
    entries = {f"https://a.test/{i}": f"Entry {i}" for i in range(3000)}
    pages = [(url, make_non_semantic_page(body)) for url, body in reports.items()]
    pages += [(url, f"<section>{entry}</section>") for url, entry in entries.items()]
    text_by_url = collect_by_key(
        extract_main_text(make_pages_df(make_large_scale_session(spark), pages)),
        "url",
        "text",
    )
    assert text_by_url == entries | {
        url: f"Report\n{body}" for url, body in reports.items()
    }


def test_removes_all_templates_when_host_exceeds_branch_limit(spark):
    def make_page(section: int, entry: str) -> str:
        class_name = "".join(chr(ord("q") + int(digit)) for digit in str(section))
        return f'<div class="{class_name}">Acme</div><section>{entry}</section>'

    entries = {
        f"https://a.test/{i}": f"Entry {i}"
        for i in range(2 * (_MAX_BRANCHES_PER_HOST_LIST + 1))
    }
    pages = [
        (url, make_page(i // 2, entry))
        for i, (url, entry) in enumerate(entries.items())
    ]
    edge_cases = [
        (*pages[0], "Entry 0"),
        ("https://a.test/empty", None, ""),
        ("https://b.test/1", make_page(0, "One"), "One"),
        ("https://b.test/2", make_page(0, "Two"), "Two"),
        (None, pages[0][1], "Acme\nEntry 0"),
    ]
    extracted_df = extract_main_text(
        make_pages_df(
            make_large_scale_session(spark),
            pages + [(url, html) for url, html, _ in edge_cases],
        )
    )
    expected = [*entries.items(), *((url, text) for url, _, text in edge_cases)]
    assert Counter(rows(extracted_df, "url", "text")) == Counter(expected)


def test_removes_deeply_nested_template_only_on_its_own_host(spark):
    htmls = ["<div>" * 2000 + f"<div>Acme</div><div>Entry {i}</div>" for i in range(2)]
    pages = [
        ("https://a.test/0", htmls[0]),
        ("https://a.test/1", htmls[1]),
        ("https://b.test/0", htmls[0]),
    ]
    text_by_url = collect_by_key(
        extract_main_text(make_pages_df(spark, pages)), "url", "text"
    )
    assert [text_by_url[url] for url, _ in pages] == [
        "Entry 0",
        "Entry 1",
        "Acme\nEntry 0",
    ]


@pytest.mark.parametrize("threshold", [0.15, 0.4])
def test_noisy_branches_match_recursive_reference(spark, threshold):
    choose = random.Random(1).choice

    def generate_html(depth: int) -> str:
        tag = choose(["div", "section"])
        text = choose(["same"] * 6 + ["", str(choose(range(99)))])
        return f"<{tag}>{text}{''.join(generate_html(depth - 1) for _ in range(depth and choose([1, 1, 2])))}</{tag}>"

    pages = [(choose([b"a", b"b"]), generate_html(5).encode()) for _ in range(200)]
    tree_df = build_style_tree(
        create_local_df(spark, pages, "host binary, html binary")
    )
    nodes = [
        node for node in tree_df.collect() if node.chars and node.parent is not None
    ]

    def compute_importance_and_peak(node) -> tuple[float, float]:
        child_scores = {
            child: compute_importance_and_peak(child)
            for child in nodes
            if (child.host, child.parent) == (node.host, node.node)
        }
        unshared_chars = (
            node.chars - node.own_chars - sum(child.chars for child in child_scores)
        )
        text_score = (
            sum(child.chars * child_scores[child][0] for child in child_scores)
            + unshared_chars
            + node.own_chars * node.content
        )
        text_weight = 0.9**node.layouts if node.chars > node.own_chars else 1
        importance = (
            1 - text_weight
        ) * node.presentation + text_weight * text_score / node.chars
        child_peaks = [peak for _, peak in child_scores.values()]
        return importance, max(
            importance,
            node.own_chars and node.content,
            unshared_chars > 0,
            *child_peaks,
        )

    noisy_nodes = {
        (node.host, node.node): node.parent
        for node in nodes
        if compute_importance_and_peak(node)[1] < threshold
    }
    noisy_roots = [
        (host, node)
        for (host, node), parent in noisy_nodes.items()
        if (host, parent) not in noisy_nodes
    ]
    assert 0 < len(noisy_roots) < len(noisy_nodes) < len(nodes)
    assert sorted(
        rows(find_noisy_branches(tree_df, threshold), "host", "node")
    ) == sorted(noisy_roots)


def test_duplicate_article_is_not_treated_as_template(spark):
    pages = [("https://a.test/", f"<nav>Home</nav><div>{ARTICLE_HTML}</div>")] * 3
    pages += [
        ("https://b.test/", f"<div>Visitor {i}</div><article>{ARTICLE_HTML}</article>")
        for i in range(3)
    ]
    pages += [
        ("https://c.test/", f"<article>{ARTICLE_HTML}<div>{i}</div></article>")
        for i in range(3)
    ]
    actual = sorted(
        row.text for row in extract_main_text(make_pages_df(spark, pages)).collect()
    )
    assert actual == [ARTICLE_TEXT] * 6 + [f"{ARTICLE_TEXT}\n{i}" for i in range(3)]


def test_handles_edge_case_rows_and_empty_input(spark):
    pages = [(None, "<p>😀é"), ("no host", None), ("https://a.test/", "")]
    extracted_df = extract_main_text(
        with_colliding_columns(make_pages_df(spark, pages))
    )
    assert sorted(rows(extracted_df, "text", "n_chars")) == [
        ("", 0),
        ("", 0),
        ("😀é", 2),
    ]
    assert_columns_preserved(extracted_df, "n_chars")
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, samples):
    for page in extract_main_text(
        spark.read.parquet(f"{samples}/sf0.01/pages.parquet")
    ).collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert page.text == "\n".join(
            " ".join(unescape(part).split()) for part in parts if part.strip()
        )
