"""Parse a web page into its block elements and their text, tolerating malformed HTML as a browser would."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Tag categories from the HTML standard: inline tags, void tags (no end tag), tags that contain prose, and
# tags that are implicitly closed by one of the listed start tags.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}
# Controls and media, which can appear inside a paragraph but are not part of its text.
_EMBEDDED_TAGS = frozenset("audio button canvas object option select svg video".split())

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply search share sidebar social sponsor sponsored subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LETTERS_PATTERN = re.compile(r"[a-z]+")
# Modifier classes such as "has-sidebar" or "tag-cookies" describe an element without identifying its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. Elements with the same DOM path share a ``node`` hash across the pages of a site."""

    tag: str
    label: str
    node: int
    parent: "Element | None"
    declared_aside: bool = False
    child_labels: list[str] = field(default_factory=list)


@dataclass(slots=True)
class TextBlock:
    """Contiguous text directly inside an element. ``linked`` is the number of characters of link text."""

    element: Element
    text: str
    linked: int


class PageOutline:
    """A parsed page: its ``elements`` (parents first) and text ``blocks`` in document order. Accepts any string."""

    def __init__(self, html: str):
        self.elements = [Element("body", "body", 0, None)]
        self.blocks: list[TextBlock] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0
        self._muted: list[str] = []

        parts = _MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(text := unescape(text))
            self._linked += len(text.strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(self._open[-1], text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or tag == "svg"
            and attributes.endswith("/")
        ):
            if tag == "br":
                self._add_text(" ")
            elif tag == "hr":
                self._end_block()
            return
        keywords, is_boilerplate = _parse_attributes(attributes)
        if tag in INLINE_TAGS or tag in _EMBEDDED_TAGS or self._muted[-1:] == ["svg"]:
            self._in_link |= tag == "a"
            if (
                is_boilerplate
                or tag in _EMBEDDED_TAGS
                and tag != "option"
                or self._muted[-1:] == [tag]
            ):
                self._muted.append(tag)
            return

        self._end_block()
        while self._open[-1].tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
            self._open[-1].tag, ()
        ):
            self._close()
        parent = self._open[-1]
        label = ".".join((tag, *keywords))
        # Paragraphs, list items and rows vary in number between pages, so they share a node. Other siblings are numbered.
        if tag not in PROSE_TAGS and tag != "tr":
            self._siblings[parent, label] += 1
        node = (
            xxhash.xxh3_64_intdigest(
                f"{label} {self._siblings[parent, label]}", parent.node
            )
            >> 1
        )
        is_article_header = self._open_tags["article"] and "header" in (tag, *keywords)
        element = Element(
            tag,
            label,
            node,
            parent,
            (is_boilerplate or tag in _BOILERPLATE_TAGS) and not is_article_header,
        )
        parent.child_labels.append(label)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._muted[-1:] == [tag]:
            self._muted.pop()
        elif self._open_tags[tag]:
            self._end_block()
            while self._close() != tag:
                pass

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link, self._muted = False, []
        return tag


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the keywords in an element's id, class and role, and whether it is hidden or marked as boilerplate."""
    if not attributes:
        return [], False
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    keywords = _LETTERS_PATTERN.findall(
        _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(values.get(name, "") for name in ("id", "class", "role"))
        )
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return keywords, is_hidden or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
