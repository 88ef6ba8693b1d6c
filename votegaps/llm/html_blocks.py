"""Parse an HTML page into text blocks, each annotated with the context of its enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that do not end a block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label "
    "mark nobr noscript picture q rp rt ruby s samp script small source span strike strong style "
    "sub sup svg template time tt u var wbr".split()
)
# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable page text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_CONTAINER_TAGS = frozenset("article div main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, ARIA roles, and class or id keywords that indicate article content or boilerplate.
_ARTICLE_NAME_PATTERN = re.compile(
    r"\b(?:article|entry|post|story) (?:body|content|text)\b"
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<!has )(?<!with )(?<!no )\b(?:ad|advert|advertisement|advertising|banner|breadcrumb|comment"
    r"|consent|cookie|copyright|disclaimer|foot|footer|gdpr|masthead|menu|modal|nav|navbar"
    r"|navigation|newsletter|notice|pager|pagination|popup|promo|related|replies|reply|share"
    r"|sharing|side|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget)s?\b"
)
_NAME_SPLIT_PATTERN = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,}")


class ElementContext(NamedTuple):
    """Markup features that text inherits from its enclosing elements."""

    unread: bool = False
    furniture: bool = False
    # Index of the nearest element whose class or id suggests boilerplate.
    named: int = 0
    header: bool = False
    form: bool = False
    article: bool = False
    main: bool = False
    # Heading level (1-6), or 0 outside a heading.
    heading: int = 0
    link: bool = False
    # Indices of the nearest container element and of the container enclosing the current block.
    group: int = 0
    container: int = 0
    # Whether the nearest container element has neither a class nor an id.
    anonymous: bool = True


class Block(NamedTuple):
    """Whitespace-normalized text between two block-level tags, with its link character count."""

    text: str
    link_chars: int
    setting: ElementContext


def parse_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in document order, tolerating unclosed and unmatched tags."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but some HTMLParser versions reject them.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&#xFFFD", html).replace("<![", "<!-["))
    # Flush the trailing text and drop any unterminated tag, as browsers do. Calling close()
    # instead would take quadratic time on pages with such a tag.
    parser.feed("<br>")
    parser.end_page()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [("", ElementContext())]
        self._open_counts: Counter[str] = Counter()
        self._elements = 0
        self._groups: dict[tuple[int, str, str | None], int] = {}
        self._pieces: list[str] = []
        self._link_chars = 0
        self._setting: ElementContext | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _INLINE_TAGS:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if tag not in _INLINE_TAGS and not self._open[-1][1].unread:
            self.handle_endtag("p")
        while self._open[-1][0] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self.handle_endtag(self._open[-1][0])
        self._elements += 1
        parent = self._open[-1][1]
        attributes = dict(attrs)
        child = _build_child_context(parent, tag, attributes, self._elements)
        if tag in _CONTAINER_TAGS:
            # Sibling sections, and siblings with the same class, share a group.
            merge_siblings = tag == "section" or attributes.get("class")
            key = (
                parent.group if merge_siblings else -self._elements,
                tag,
                attributes.get("class"),
            )
            group = self._groups.setdefault(key, self._elements)
            child = child._replace(
                group=group, anonymous=not attributes.keys() & {"class", "id"}
            )
        self._open.append((tag, child))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_counts[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if closed_tag not in _INLINE_TAGS:
                self._end_block()

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if context.unread:
            return
        self._pieces.append(data)
        if context.link:
            self._link_chars += len(" ".join(data.split()))
        if self._setting is None and data.strip():
            self._setting = context

    def end_page(self) -> None:
        del self._open[1:]
        self._end_block()

    def _end_block(self) -> None:
        if self._open[-1][1].unread:
            return
        if self._setting is not None:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(Block(text, self._link_chars, self._setting))
        self._pieces, self._link_chars, self._setting = [], 0, None


def _build_child_context(
    parent: ElementContext,
    tag: str,
    attributes: dict[str, str | None],
    element_index: int,
) -> ElementContext:
    """Derive an element's context from its tag, attributes and ``parent`` context."""
    role, names, is_hidden = None, "", False
    if attributes and tag not in ("html", "body"):
        role = attributes.get("role")
        names = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "itemprop")
        )
        names = _NAME_SPLIT_PATTERN.sub(" ", names).lower()
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
    is_main = "main" in (tag, role)
    is_article = "article" in (tag, role) or bool(_ARTICLE_NAME_PATTERN.search(names))
    is_boilerplate = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
    has_boilerplate_name = bool(_BOILERPLATE_NAME_PATTERN.search(names))
    return ElementContext(
        unread=parent.unread
        or is_hidden
        or tag in _SKIPPED_TAGS
        or (has_boilerplate_name and tag in _INLINE_TAGS),
        furniture=(parent.furniture or is_boilerplate) and not is_main,
        named=0 if is_main else element_index if has_boilerplate_name else parent.named,
        header=(parent.header or tag == "header" or "header" in names.split())
        and not is_main,
        # Some sites wrap the whole page in a form.
        form=(parent.form or tag == "form") and not (is_main or is_article),
        article=parent.article or is_article,
        main=parent.main or is_main,
        heading=int(tag[1]) if tag in _HEADING_TAGS else parent.heading,
        link=parent.link or (tag == "a" and "href" in attributes),
        group=parent.group,
        anonymous=parent.anonymous,
        container=parent.container if tag in _INLINE_TAGS else parent.group,
    )
