"""Main text extraction from web pages with a style tree per site."""

from collections import Counter
from collections.abc import Callable, Collection

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, xxhash64

from factorsieve.llm.frames import pack, materialise_with_cleanup, unpack, utf8_bytes
from factorsieve.llm.page_outline import PROSE_TAGS, TextBlock, Element, PageOutline
from factorsieve.llm.site_style import (
    find_noisy_branches,
    build_style_tree,
    with_noisy_nodes,
)
from factorsieve.llm.text import blockwise_udf
from factorsieve.llm.url_filter import url_host

_MENU_LINK_DENSITY = 0.7
_HEADLINE_TEXT_RATIO = 1 / 3


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    threshold: float = 0.4,
    trust_markup: bool = True,
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``.

    Low-importance branches of the host's style tree are removed (see ``site_style``). Entropy cannot
    detect adverts or comments that differ on every page, or any boilerplate on a single-page host.
    ``trust_markup`` therefore also removes elements marked up as navigation, adverts, forms, comments
    and similar, along with link lists and anything outside the article.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines in page order. Null or empty HTML yields empty text, and malformed markup is
    parsed leniently. Pages without a host are grouped as one site. Duplicate rows get identical results,
    and duplicating a page never causes its article to be removed.
    """
    url = col(url_col).cast("string")
    packed_df = pack(pages, host=url_host(url).cast("binary"), url_hash=xxhash64(url))
    html = utf8_bytes(f"row.{html_col}").alias("html")
    branches_df = materialise_with_cleanup(
        lambda: find_noisy_branches(
            build_style_tree(packed_df.select("host", html)), threshold
        )
    )

    def extract_batch(htmls: pa.Array, noisy_nodes: pa.Array) -> dict:
        outlines = (
            PageOutline(html.decode(errors="replace")) for html in htmls.to_pylist()
        )
        texts = [
            extract_page_text(page, set(nodes.as_py() or ()), trust_markup)
            for page, nodes in zip(outlines, noisy_nodes)
        ]
        return {"text": pa.array(texts, pa.string())}

    text = blockwise_udf(extract_batch, "text string")(html, "noisy")["text"]
    joined_df = with_noisy_nodes(packed_df, html, branches_df, spread="url_hash")
    return unpack(joined_df, text=text, n_chars=length(text).cast("long"))


def extract_page_text(
    outline: PageOutline, noisy_nodes: Collection[int] = (), trust_markup: bool = True
) -> str:
    """Extract a page's text, excluding the subtrees rooted at ``noisy_nodes``."""
    blocks = _remove_boilerplate_blocks(outline) if trust_markup else outline.blocks
    noise = _select_subtrees(outline, lambda element: element.node in noisy_nodes)
    # Low importance for a whole page or a marked-up article only means that the site has duplicates of it.
    if all(block.element in noise for block in blocks):
        noise = set()
    containers = _find_containers(outline)
    noise -= {
        el
        for el in noise
        if el.label in PROSE_TAGS and containers[el].tag in ("article", "main")
    }
    content_blocks = [block for block in blocks if block.element not in noise]
    if not content_blocks:
        return ""
    if trust_markup:
        article = _find_article_element(outline, content_blocks)
        in_article = _select_subtrees(outline, lambda element: element is article)
        blocks, content_blocks = (
            [block for block in group if block.element in in_article]
            for group in (blocks, content_blocks)
        )

    # Keep boilerplate headings and phrases within the article body, as they are still part of the article.
    body = _count_chars_by(content_blocks, containers.get).most_common(1)[0][0]
    noise -= {
        el
        for el in noise
        if el.label in PROSE_TAGS and containers[el] is body and body.parent
    }
    return "\n".join(block.text for block in blocks if block.element not in noise)


def _select_subtrees(
    outline: PageOutline, predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the elements that match ``predicate`` and all their descendants."""
    selected = set()
    for element in outline.elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _find_containers(outline: PageOutline) -> dict[Element, Element]:
    """Map each prose element to its nearest non-prose ancestor, and every other element to itself."""
    containers = {}
    for element in outline.elements:
        containers[element] = (
            containers[element.parent] if element.tag in PROSE_TAGS else element
        )
    return containers


def _count_chars_by(
    blocks: list[TextBlock], key_fn: Callable[[Element], Element]
) -> Counter:
    chars = Counter()
    for block in blocks:
        chars[key_fn(block.element)] += len(block.text)
    return chars


def _sum_over_subtrees(outline: PageOutline, counts: Counter) -> Counter:
    for element in reversed(outline.elements):
        counts[element.parent] += counts[element]
    return counts


def _remove_boilerplate_blocks(outline: PageOutline) -> list[TextBlock]:
    """The blocks outside declared asides and lists of links. What wraps the main part is never an aside."""
    in_article = _select_subtrees(outline, lambda element: element.tag == "article")
    main_elements = (
        el
        for el in outline.elements
        if el.tag == "main" or el.tag == "h1" and el in in_article
    )
    contains_main = _sum_over_subtrees(outline, Counter(main_elements))
    asides = _select_subtrees(
        outline, lambda element: element.declared_aside and not contains_main[element]
    )
    blocks = [block for block in outline.blocks if block.element not in asides]

    containers = _find_containers(outline)
    link_chars = Counter()
    for block in blocks:
        link_chars[containers[block.element]] += block.linked
    chars = _count_chars_by(blocks, containers.get)
    menus = {
        el
        for el in chars
        if link_chars[el] > _MENU_LINK_DENSITY * chars[el] and not contains_main[el]
    }
    return [block for block in blocks if containers[block.element] not in menus]


def _find_article_element(outline: PageOutline, blocks: list[TextBlock]) -> Element:
    """Return the best ``<article>`` or ``<main>`` element.

    Falls back to the smallest element with a headline and enough text, then to the page root.
    """
    chars = _sum_over_subtrees(
        outline, _count_chars_by(blocks, lambda element: element)
    )
    h1_chars = _sum_over_subtrees(
        outline,
        _count_chars_by(
            [block for block in blocks if block.element.tag == "h1"], lambda h1: h1
        ),
    )
    min_chars = _HEADLINE_TEXT_RATIO * chars[None]
    for tag in ("article", "main"):
        candidates = [
            el
            for el in outline.elements
            if el.tag == tag and (h1_chars[el] or chars[el] >= min_chars)
        ]
        if candidates:
            return max(
                candidates, key=lambda element: (h1_chars[element] > 0, chars[element])
            )
    fallbacks = (
        el
        for el in outline.elements
        if h1_chars[el] and chars[el] - h1_chars[el] >= min_chars
    )
    return min(fallbacks, key=chars.get, default=outline.elements[0])
