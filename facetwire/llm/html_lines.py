"""Split HTML into text lines with per-line tag counts, using the standard library's event-based parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by purpose.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELL_TAGS = frozenset(("td", "th"))
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody tfoot thead tr ul".split()
)
BLOCK_TAGS = (
    PROSE_TAGS
    | CELL_TAGS
    | frozenset(
        "address article aside body center details dialog div fieldset footer form header hgroup html legend main menu "
        "nav section summary".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Maps a start tag to the open elements it implicitly closes, where HTML makes end tags optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": CELL_TAGS,
    "th": CELL_TAGS,
    "tr": {"tr", *CELL_TAGS},
}

# ARIA roles and class/id tokens that mark an element as boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe topbar widget".split()
)
# Classes that describe an element's state or topic rather than its role, e.g. `has-sidebar`, `tag-cookies`.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:\b(?:has|no|with|without)|(?<!\S)(?:tag|category))[-_]\S*"
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references that may exceed Python's int conversion limit. Eight digits are already outside Unicode.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{100,})")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning lines `[first, stop)`, with state inherited from its ancestors."""

    tag: str
    classes: str = ""
    parent: Element | None = None
    first: int = 0
    stop: int = 0
    block: Element | None = None
    article: Element | None = None
    # The nearest enclosing boilerplate element, such as a menu, ad or form.
    furniture: Element | None = None
    unseen: bool = False
    in_link: bool = False
    # Boilerplate detected only by name may turn out to be a wrapper around the whole page.
    may_wrap: bool = False


@dataclass(slots=True)
class Line:
    """The text between two block boundaries, with the number of tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    block: Element


def parse_html_lines(html: str) -> list[Line]:
    parser = _LineParser()
    parser.feed(
        OVERLONG_CHARREF_PATTERN.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", html
        )
    )
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    """Parser that tracks only open elements and completed lines. Tolerates missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.current = Element("")
        self.current.block = self.current
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = self.tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_line()
        if tag in BLOCK_TAGS:
            while not self.current.unseen and self.current.block.tag in {
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            }:
                self._close(self.current.block.tag)
        self.tags += 1
        if tag not in VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.open_tags[tag] and (
            tag in BLOCK_TAGS or self.current.unseen or self._is_open_in_block(tag)
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.current.unseen:
            self.pieces.append(data)
            self.link_chars += len(data.strip()) if self.current.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # If the page was truncated inside a tag or comment, don't flush the unparsed remainder as text.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._end_line()
        self._close("")

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self.current
        classes = attributes.get("class", "")
        element = Element(tag, classes, parent, len(self.lines))
        is_article = tag in ("article", "main") or attributes.get("role") == "main"
        class_and_id = MODIFIER_CLASS_PATTERN.sub(
            "", f"{classes} {'' if tag in HEADING_TAGS else attributes.get('id', '')}"
        )
        name_tokens = (
            {token.lower() for token in NAME_TOKEN_PATTERN.findall(class_and_id)}
            if tag not in ("html", "body", "main")
            else set()
        )

        # A header inside an article contains the headline, so it is not boilerplate.
        page_header = set() if parent.article else {"header"}
        is_explicit_boilerplate = (
            tag in BOILERPLATE_TAGS
            or tag in page_header
            or attributes.get("role") in BOILERPLATE_ROLES
        )
        is_inferred_boilerplate = tag == "form" or bool(
            name_tokens & BOILERPLATE_NAMES or name_tokens & page_header
        )
        is_hidden = (
            "hidden" in attributes
            or HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
        )
        is_inline_boilerplate = (
            (is_explicit_boilerplate or is_inferred_boilerplate)
            and tag not in BLOCK_TAGS
            and parent.block.tag != "pre"
        )

        element.block = element if tag in BLOCK_TAGS else parent.block
        element.article = element if is_article else parent.article
        element.furniture = (
            element
            if is_explicit_boilerplate or is_inferred_boilerplate
            else parent.furniture
        )
        element.may_wrap = not is_explicit_boilerplate
        element.unseen = (
            parent.unseen or tag in IGNORED_TAGS or is_hidden or is_inline_boilerplate
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self.current = element
        self.open_tags[tag] += 1

    def _is_open_in_block(self, tag: str) -> bool:
        element = self.current
        while element is not element.block and element.tag != tag:
            element = element.parent
        return element.tag == tag

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while True:
            element = self.current
            if element is element.block:
                self._end_line()
            element.stop = len(self.lines)
            self.open_tags[element.tag] -= 1
            self.current = element.parent or element
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.lines.append(
                Line(
                    text, min(self.link_chars, len(text)), self.tags, self.current.block
                )
            )
            self.tags = 0
        self.pieces, self.link_chars = [], 0
