"""Extract candidate main-content text blocks from an HTML page, each with its subtree hash."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

# Element names from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hr li main menu nav ol p pre section summary table td"
    " th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe menu nav noscript script select style svg"
    " template textarea title".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu navigation search".split()
)
# Maps a start tag to the open sibling elements that it implicitly closes.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
IMPLICITLY_CLOSED_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Class and id keywords that commonly identify boilerplate and main content.
BOILERPLATE_NAMES = (
    "ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright discussion footer header masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo recommended related replies reply share"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    rf"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)({'|'.join(BOILERPLATE_NAMES)})(?![a-z])"
)
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile("(?<=[a-z])(?=[A-Z])")
_MAIN_CONTENT_NAME_PATTERN = re.compile(
    r"(?<!\S)(article|content|main|(article|entry|post)[-_](body|content))(?!\S)"
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_TAG_START_PATTERN = re.compile("<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

ANYWHERE, IN_MAIN, IN_ARTICLE = range(3)


class Block(NamedTuple):
    """A block's text, its element's subtree hash, and whether it is inside an article."""

    text: str
    subtree: int
    in_article: bool


@dataclass(slots=True)
class _Element:
    tag: str
    zone: int = ANYWHERE
    furniture: str = ""
    block: _Element | None = None
    content: list[str] = field(default_factory=list)
    subtree: int = 0


def extract_blocks(html: str) -> list[Block]:
    """Return the page's text blocks in document order, excluding those marked up as boilerplate.

    If the page marks an article or main content area, only its blocks are returned. Outside an
    article, blocks that are mostly links are dropped as navigation. Malformed HTML is parsed on a
    best-effort basis.
    """
    parser = _BlockParser()
    parser.feed(_sanitize_html(html))
    parser.close()
    innermost_zone = max(
        (element.zone for _, element in parser.found), default=ANYWHERE
    )
    return [
        Block(text, element.subtree, element.zone == IN_ARTICLE)
        for text, element in parser.found
        if element.zone == innermost_zone
        or (element.tag == "h1" and element.zone == IN_MAIN)
    ]


def _sanitize_html(html: str) -> str:
    """Neutralize markup that would make the parser raise an exception or take quadratic time.

    This covers oversized numeric character references, marked sections and an unterminated
    trailing tag.
    """
    unterminated_tag = _TAG_START_PATTERN.search(html, html.rfind(">") + 1)
    trimmed = html[: unterminated_tag.start()] if unterminated_tag else html
    return _OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", trimmed).replace("<![", "<!_[")


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = _Element("")
        root.block = root
        self._open, self._n_open = [root], Counter()
        self._pieces: list[str] = []
        self._n_linked = 0
        self.found: list[tuple[str, _Element]] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close("p")
            while self._open[-1].block.tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close(self._open[-1].block.tag)
        if tag == "br":
            self._pieces.append(" ")
        if tag in VOID_TAGS:
            return
        parent = self._open[-1]
        element = _Element(
            tag, *_classify_element(tag, dict(attrs), parent), block=parent.block
        )
        if tag in BLOCK_TAGS:
            element.block = element
        self._open.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        # An inline element's end tag must not close a block that was opened after it.
        if (
            tag in BLOCK_TAGS
            or tag in BOILERPLATE_TAGS
            or self._open[-1].tag not in BLOCK_TAGS
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].furniture:
            self._pieces.append(data)
            self._n_linked += len(data.strip()) if self._n_open["a"] else 0

    def close(self) -> None:
        super().close()
        self._n_open[""] = 1
        self._close("")

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        while self._n_open[tag]:
            element = self._open[-1]
            if element.block is element:
                self._end_block()
                serialized = "\0".join(
                    [element.tag, str(element.zone), *element.content]
                )
                digest = blake2b(serialized.encode(), digest_size=8)
                element.subtree = int.from_bytes(digest.digest(), signed=True)
            self._open.pop()
            self._n_open[element.tag] -= 1
            if element.content and self._open:
                self._open[-1].block.content.append(str(element.subtree))
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        element = self._open[-1].block
        has_high_link_density = self._n_linked > len(text) / 2
        is_navigation = (
            has_high_link_density and element.zone != IN_ARTICLE and element.tag != "h1"
        )
        if text and not is_navigation:
            element.content.append(text)
            self.found.append((text, element))
        self._pieces, self._n_linked = [], 0


def _classify_element(tag: str, attrs: dict, parent: _Element) -> tuple[int, str]:
    """Return an element's zone and boilerplate reason, which is empty for regular content."""
    role = attrs.get("role")
    zone = parent.zone
    boilerplate_reason = parent.furniture
    class_and_id = _CAMEL_CASE_BOUNDARY_PATTERN.sub(
        "-", f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
    ).lower()
    if tag == "article" or attrs.get("itemprop") == "articleBody":
        zone = IN_ARTICLE
    elif (
        tag == "main"
        or role == "main"
        or _MAIN_CONTENT_NAME_PATTERN.search(class_and_id)
    ):
        zone = max(zone, IN_MAIN)

    # Wrappers around the main content are not boilerplate, and an article's header has its title.
    if (tag == "main" and boilerplate_reason != "template") or (
        tag == "article" and boilerplate_reason == "form"
    ):
        boilerplate_reason = ""
    elif boilerplate_reason == "header" and zone == IN_ARTICLE and tag in HEADING_TAGS:
        boilerplate_reason = ""
    if boilerplate_reason or tag in ("html", "body", "main"):
        return zone, boilerplate_reason
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return zone, tag
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""):
        return zone, "hidden"
    if tag == "article":
        # An article's classes often list its topics, which could match any boilerplate keyword.
        return zone, "comment" if "comment" in class_and_id.split() else ""
    keyword_match = _BOILERPLATE_NAME_PATTERN.search(class_and_id)
    return zone, keyword_match[1] if keyword_match else ""
