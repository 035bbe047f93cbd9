"""Extract the visible lines of an HTML page and classify each one by its markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

# Line roles. PROSE is a paragraph, heading or similar element with no class inside an <article>.
# BANNER is an <h1> in a header, which may be a headline or the site name. FURNITURE is boilerplate.
PLAIN, PROSE, HEADLINE, BANNER, LINKS, FURNITURE = range(6)

# HTML tags grouped by how they are rendered.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_IGNORED_TAGS = {
    "audio",
    "button",
    "canvas",
    "datalist",
    "iframe",
    "noscript",
    "object",
    "script",
    "select",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
    "video",
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADING_TAGS | {
    "blockquote",
    "caption",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
    "td",
    "th",
}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | {
        "address",
        "article",
        "body",
        "center",
        "details",
        "div",
        "dl",
        "fieldset",
        "figure",
        "form",
        "header",
        "hgroup",
        "html",
        "legend",
        "main",
        "ol",
        "section",
        "summary",
        "table",
        "tbody",
        "tfoot",
        "thead",
        "tr",
        "ul",
    }
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# ARIA roles and class/id tokens that mark the boilerplate around an article.
_BOILERPLATE_ROLES = {
    "alert",
    "alertdialog",
    "complementary",
    "contentinfo",
    "dialog",
    "menu",
    "navigation",
    "search",
}
_HEADER_WORDS = {"header", "masthead"}
_BOILERPLATE_WORDS = {
    "ad",
    "ads",
    "advert",
    "advertisement",
    "adverts",
    "banner",
    "breadcrumb",
    "breadcrumbs",
    "comment",
    "comments",
    "consent",
    "cookie",
    "cookies",
    "copyright",
    "foot",
    "footer",
    "menu",
    "modal",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "notice",
    "pager",
    "pagination",
    "popup",
    "promo",
    "related",
    "replies",
    "reply",
    "share",
    "sidebar",
    "social",
    "sponsor",
    "sponsored",
    "subscribe",
    "toolbar",
    "topbar",
    "widget",
}
# Tokens that only describe an element's layout or position.
_LAYOUT_WORDS = {
    "area",
    "articles",
    "bar",
    "block",
    "body",
    "bottom",
    "box",
    "buttons",
    "container",
    "content",
    "icons",
    "inline",
    "item",
    "links",
    "list",
    "posts",
    "section",
    "signup",
    "slot",
    "stories",
    "thread",
    "tools",
    "top",
    "unit",
    "wrap",
    "wrapper",
}

# Some sites wrap the whole page in a <form>, which then has more text than a real form would.
_MAX_FORM_CHARS = 500

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_NAME = re.compile(r"\b(?:category|has|is|no|tag|with|without)[-_]\S*")
_GENERATED_NAME = re.compile(r"(?<![^\W_])[^\W_]*\d[A-Za-z][^\W_]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.DOTALL)
_TAG_START = re.compile(r"<[A-Za-z/!?][A-Za-z0-9]*")
_LONG_CHAR_REF = re.compile(r"&#([0-9]{8,})")


class Outline(NamedTuple):
    """A page's lines in reading order and the tree of block elements that contain them."""

    title: str
    lines: list[str]
    roles: list[int]
    """Role constant of each line."""
    holders: list[int]
    """Index of the element containing each line."""
    parents: list[int]
    """Parent index of each element. Element 0 is the document, and parents precede children."""
    shapes: list[int]
    """Hash of each element's tag and class."""
    articles: list[int]
    """Index of each element's enclosing main-content element, or 0 if there is none."""


@dataclass
class _Element:
    tag: str
    parent: int
    role: str = ""
    classes: str = ""
    names: tuple[frozenset[str], ...] = ()
    chars: int = 0
    has_headline: bool = False
    has_main: bool = False

    def is_named(self, words: set[str]) -> bool:
        """Return whether a class name or the id contains any of ``words``."""
        return any(tokens & words for tokens in self.names)

    def is_called(self, words: set[str]) -> bool:
        """Return whether a class name or the id consists only of ``words`` and optional layout tokens.

        For example, ``related-posts`` matches ``related``, but ``related-work`` does not.
        """
        return any(
            tokens & words and not tokens - words - _LAYOUT_WORDS
            for tokens in self.names
        )


class _OpenElement(NamedTuple):
    tag: str
    block: int
    unseen: bool
    linked: bool


class _OutlineParser(HTMLParser):
    """Parser that collects lines and block elements, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.title = ""
        self.elements = [_Element("", 0)]
        self.lines: list[tuple[str, int, bool]] = []
        self._stack = [_OpenElement("", 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._stack[-1].unseen:
                self.end_line()
            return
        if tag in _BLOCK_TAGS:
            while (open_tag := self.elements[self._stack[-1].block].tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(open_tag)
        _, block_idx, is_hidden, in_link = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = is_hidden or tag in _IGNORED_TAGS or _is_hidden(attributes)
        element = _Element(
            tag,
            block_idx,
            attributes.get("role", ""),
            attributes.get("class", ""),
            _tokenize_class_and_id(tag, attributes),
        )
        treat_as_block = (
            element.is_named(_BOILERPLATE_WORDS)
            and self.elements[block_idx].tag not in _PROSE_TAGS
        )
        if (
            tag in _BLOCK_TAGS
            or treat_as_block
            or (is_hidden and not self._stack[-1].unseen)
        ):
            if not is_hidden:
                self.end_line()
            self.elements.append(element)
            block_idx = len(self.elements) - 1
        self._stack.append(
            _OpenElement(
                tag,
                block_idx,
                is_hidden,
                in_link or (tag == "a" and "href" in attributes),
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            closing = self._stack[-1]
            if closing.block != self._stack[-2].block and not closing.unseen:
                self.end_line()
            self._open_tags[self._stack.pop().tag] -= 1
            if closing.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if current.tag == "title":
            self.title = self.title or data.strip()
        elif not current.unseen:
            self._pieces.append(data)
            if current.linked:
                self._linked_chars += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Skip a comment as browsers do: an unterminated comment consumes the rest of the page."""
        return _COMMENT.match(self.rawdata, i).end()

    def close(self) -> None:
        """Recover from an unterminated tag, which the base class would parse as text in quadratic time.

        The cause is either a truncated page or an unclosed quote. Only the last quote of each kind can
        be unclosed, so parsing resumes after the next ``>`` at most twice.
        """
        for should_resume in (True, True, False):
            if tag_match := _TAG_START.match(self.rawdata):
                remainder, self.rawdata = self.rawdata.partition(">")[2], ""
                self.feed(f"{tag_match[0]}>{remainder}" if should_resume else "")
        super().close()

    def end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            mostly_links = 3 * self._linked_chars > 2 * (len(text) - text.count(" "))
            self.lines.append((text, self._stack[-1].block, mostly_links))
        self._pieces, self._linked_chars = [], 0


def _shorten_char_refs(html: str) -> str:
    """Truncate decimal character references to eight significant digits.

    Python rejects integer strings with thousands of digits, and eight already exceed the Unicode range.
    """
    return _LONG_CHAR_REF.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], html)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _tokenize_class_and_id(
    tag: str, attributes: dict[str, str]
) -> tuple[frozenset[str], ...]:
    """Tokenize each class name and the id, ignoring state (``has-sidebar``) and generated (``x3ad9``) names.

    A heading's id is also ignored because it is only an anchor derived from the heading text.
    """
    element_id = "" if tag in _HEADING_TAGS else attributes.get("id", "")
    names = _STATE_NAME.sub("", f"{attributes.get('class', '')} {element_id}").split()
    return tuple(
        frozenset(map(str.lower, _NAME_WORD.findall(_GENERATED_NAME.sub("", name))))
        for name in names
    )


def _aggregate_subtree_stats(
    elements: list[_Element], lines: list[tuple[str, int, bool]]
) -> None:
    """Propagate character counts and the headline and main flags up the element tree, in place."""
    for text, element_idx, _ in lines:
        elements[element_idx].chars += len(text)
    for element in reversed(elements[1:]):
        element.has_headline |= element.tag == "h1"
        element.has_main |= "main" in (element.tag, element.role)
        parent = elements[element.parent]
        parent.chars += element.chars
        parent.has_headline |= element.has_headline
        parent.has_main |= element.has_main


def _is_boilerplate(element: _Element, within_article: bool, page_chars: int) -> bool:
    """Return whether an element's markup identifies it as boilerplate rather than an article wrapper."""
    if element.tag in _BOILERPLATE_TAGS or element.role in _BOILERPLATE_ROLES:
        return True
    wraps_article = element.has_main or (
        element.has_headline and 3 * element.chars > page_chars
    )
    if wraps_article or element.tag in ("html", "body"):
        return False
    if element.tag == "form":
        return element.chars < max(_MAX_FORM_CHARS, 0.9 * page_chars)
    if element.tag == "article":
        return within_article or element.is_called(_BOILERPLATE_WORDS)
    return (
        element.is_called(_BOILERPLATE_WORDS)
        if within_article
        else element.is_named(_BOILERPLATE_WORDS)
    )


def _classify_role(
    element: _Element, mostly_links: bool, in_header: bool, content_tag: str
) -> int:
    """Return a line's role. ``content_tag`` is the tag of the enclosing main-content element, if any."""
    in_article = bool(content_tag)
    if element.tag == "h1":
        return BANNER if in_header and not in_article else HEADLINE
    if in_header and not (in_article and element.tag in _HEADING_TAGS):
        return FURNITURE
    if mostly_links and not (
        in_article and (element.tag == "p" or element.tag in _HEADING_TAGS)
    ):
        return (
            PLAIN if content_tag == "article" and element.tag in _PROSE_TAGS else LINKS
        )
    return (
        PROSE
        if content_tag == "article"
        and element.tag in _PROSE_TAGS
        and not element.classes
        else PLAIN
    )


def parse_outline(html: str) -> Outline:
    """Parse a full page, decoding character references and collapsing whitespace within each line."""
    parser = _OutlineParser()
    parser.feed(_shorten_char_refs(html.removeprefix("\ufeff")))
    parser.close()
    parser.end_line()
    elements = parser.elements
    _aggregate_subtree_stats(elements, parser.lines)

    articles = [0]
    in_header = [False]
    in_boilerplate = [False]
    for element_idx, element in enumerate(elements[1:], 1):
        content_idx = articles[element.parent]
        within_article = elements[content_idx].tag == "article"
        is_content_root = not within_article and (
            element.tag in ("article", "main") or element.role == "main"
        )
        articles.append(element_idx if is_content_root else content_idx)
        named_header = (
            element.is_named(_HEADER_WORDS) and 2 * element.chars <= elements[0].chars
        )
        is_header = element.tag == "header" or element.role == "banner" or named_header
        in_header.append(in_header[element.parent] or is_header)
        in_boilerplate.append(
            in_boilerplate[element.parent]
            or _is_boilerplate(element, within_article, elements[0].chars)
        )

    return Outline(
        title=parser.title,
        lines=[text for text, _, _ in parser.lines],
        roles=[
            (
                FURNITURE
                if in_boilerplate[idx]
                else _classify_role(
                    elements[idx],
                    mostly_links,
                    in_header[idx],
                    elements[articles[idx]].tag,
                )
            )
            for _, idx, mostly_links in parser.lines
        ],
        holders=[idx for _, idx, _ in parser.lines],
        parents=[element.parent for element in elements],
        shapes=[
            crc32(f"{element.tag}.{element.classes}".encode()) >> 1
            for element in elements
        ],
        articles=articles,
    )
