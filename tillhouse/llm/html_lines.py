"""Extraction of visible HTML text as one line per block, annotated with metadata from the markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Block elements start a new line, void elements have no content, and non-content elements are not rendered as text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)

# Elements that typically contain prose.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)

# Tags and class, id or role keywords that mark boilerplate. A header inside an article is its title, not boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sidebar social sponsor sponsored subscribe""".split()
)

# Modifier classes such as "has-sidebar", and classes that mark an article's title.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?:^|[-_])(?:category|has|no|tag|with)[-_]|^(?:article|entry|post|story)[-_]+header$"
)

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    text: str
    # ID of the innermost enclosing boilerplate element (menu, header, footer, sidebar, notice, ad, form, comment), or 0.
    frame: int
    # Whether the line is inside an <article> or <main>.
    in_article: bool
    # Whether the line is a prose element with no class, id or role keywords, inside an <article> or <main>.
    is_prose: bool
    is_headline: bool
    # Whether the line contains only links and separators.
    is_links: bool


def extract_lines(html: str | None) -> list[Line]:
    """Return a page's non-empty blocks in order, with character references decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated.
    """
    parser = _LineParser()
    # Some HTMLParser versions reject unknown marked sections. Treat them as comments, as browsers do.
    parser.feed((html or "").replace("<![", "<!_["))
    parser.close()
    parser.end_line()
    return parser.lines


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    unshown: bool = False
    frame: int = 0
    in_article: bool = False
    is_prose: bool = False


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._pieces: list[str] = []
        self._unlinked: list[str] = []
        self._in_link = False
        self._frames = count(1)
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_line()
        if tag in _VOID_TAGS:
            return
        if is_block:
            self.handle_endtag("p")
            if tag == self._open[-1].block and tag in ("li", "dd", "dt", "td", "th"):
                self.handle_endtag(tag)
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

        parent = self._open[-1]
        attr_words = _extract_attribute_words(attrs)
        is_main = tag == "main" or ("role", "main") in attrs
        in_article = parent.in_article or is_main or tag == "article"
        boilerplate_id = (
            0
            if is_main
            else (
                next(self._frames)
                if _is_boilerplate(tag, attr_words, in_article)
                else parent.frame
            )
        )
        if boilerplate_id != parent.frame and not is_block and self._pieces:
            # Hide inline boilerplate, such as an ad, so that it does not split the surrounding sentence.
            element = parent._replace(tag=tag, unshown=True)
        else:
            is_hidden = (
                parent.unshown or tag in _NON_CONTENT_TAGS or _is_hidden(tag, attrs)
            )
            is_prose = (
                in_article and tag in _PROSE_TAGS and not attr_words
                if is_block
                else parent.is_prose
            )
            element = _Element(
                tag,
                tag if is_block else parent.block,
                is_hidden,
                boilerplate_id,
                in_article,
                is_prose,
            )
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        while True:
            element, parent = self._open[-1], self._open[-2]
            if element.tag in _BLOCK_TAGS or element.frame != parent.frame:
                self.end_line()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unshown and (self._pieces or not data.isspace()):
            self._pieces.append(data)
            if not (self._in_link and self._open_tags["a"]):
                self._unlinked.append(data)

    def end_line(self) -> None:
        if self._pieces:
            element = self._open[-1]
            text = " ".join("".join(self._pieces).split())
            is_link_only = len(self._unlinked) < len(self._pieces) and not any(
                map(str.isalnum, "".join(self._unlinked))
            )
            self._pieces.clear()
            self._unlinked.clear()
            if text:
                is_headline = element.block == "h1"
                self.lines.append(
                    Line(
                        text,
                        element.frame,
                        element.in_article,
                        element.is_prose,
                        is_headline,
                        is_link_only,
                    )
                )


def _is_hidden(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    # A fully hidden page is only hidden until its scripts run, so treat it as visible.
    if tag in ("html", "body"):
        return False
    return any(
        name == "hidden"
        or name == "style"
        and _HIDDEN_STYLE_PATTERN.search(value or "")
        for name, value in attrs
    )


def _extract_attribute_words(attrs: list[tuple[str, str | None]]) -> set[str]:
    names = [
        name
        for key, value in attrs
        if value and key in ("class", "id", "role")
        for name in value.lower().split()
    ]
    return {
        word
        for name in names
        if not _IGNORED_NAME_PATTERN.search(name)
        for word in re.split(r"[-_]+|\d+$", name)
    }


def _is_boilerplate(tag: str, attr_words: set[str], in_article: bool) -> bool:
    if tag in ("html", "body"):
        return False
    is_header = tag == "header" or "header" in attr_words
    return (
        tag in _BOILERPLATE_TAGS
        or not attr_words.isdisjoint(_BOILERPLATE_KEYWORDS)
        or is_header
        and not in_article
    )
