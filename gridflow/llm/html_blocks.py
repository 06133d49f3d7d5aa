"""Split an HTML page into text blocks annotated with markup metadata. Blocks are classified elsewhere."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Tag names, grouped by how they affect the text they contain.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_HEADINGS = {f"h{rank}": rank for rank in range(1, 7)}

# Keywords in class, id and role attributes that commonly indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe tags toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# Modifier classes such as `has-sidebar` and `tag-cookies` do not identify an element's role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# A region counts as the article only if it holds more than this fraction of the non-link, non-boilerplate text.
_ARTICLE_SHARE = 0.25


class Block(NamedTuple):
    """Text between two block-level tags. `heading` is 1 to 6, or 0 for other text.

    On a page that marks its article, `zone` is `article` or `outside`; otherwise `open` or `furniture` (boilerplate).
    """

    text: str
    link_chars: int
    heading: int
    zone: str


class _Context(NamedTuple):
    """Parser state inside an open element. `content` ranks the main-content marker: keyword 1, main 2, article 3."""

    tag: str = ""
    unseen: bool = False
    furniture: bool = False
    header: bool = False
    link: bool = False
    heading: int = 0
    content: int = 0

    def is_furniture(self) -> bool:
        """Return whether this is boilerplate, which includes everything in a header except an article's headings."""
        return self.furniture or (self.header and not (self.heading and self.content))


def split_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections and overlong numeric references. Browsers read a comment and U+FFFD.
    parser.feed(re.sub(r"&#\d{100,};?", "\ufffd", html.replace("<![", "<! [")))
    parser.close()
    char_counts = Counter()
    for text, link_chars, context in parser.blocks:
        if not context.is_furniture():
            char_counts[context.content] += len(text) - link_chars
    levels = (
        n
        for n in (3, 2, 1)
        if sum(char_counts[i] for i in range(n, 4))
        > _ARTICLE_SHARE * char_counts.total()
    )
    min_level = next(levels, 0)
    inside, outside = ("article", "outside") if min_level else ("open", "furniture")
    return [
        Block(
            text,
            link_chars,
            context.heading,
            (
                outside
                if context.is_furniture() or context.content < min_level
                else inside
            ),
        )
        for text, link_chars, context in parser.blocks
    ]


def _build_child_context(
    parent: _Context, tag: str, attributes: dict[str, str]
) -> _Context:
    role = attributes.get("role")
    keywords = set()
    is_hidden = False
    if attributes and tag not in ("html", "body"):
        # Ignore heading ids, which are generated from the heading text.
        names = [
            attributes.get(name, "")
            for name in ("class", "role", "id")
            if name != "id" or tag not in _HEADINGS
        ]
        keywords = {
            part.lower()
            for part in _NAME_PART.findall(_MODIFIER_CLASS.sub("", " ".join(names)))
        }
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
    is_main = "main" in (tag, role)
    is_article = "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
    is_boilerplate = tag in _BOILERPLATE_TAGS or not keywords.isdisjoint(
        _BOILERPLATE_WORDS
    )
    content_level = (
        3
        if is_article
        else 2 if is_main else int(not keywords.isdisjoint(_CONTENT_WORDS))
    )
    return _Context(
        tag,
        parent.unseen or is_hidden or tag in _HIDDEN_TAGS,
        not is_main and (parent.furniture or is_boilerplate),
        parent.header or tag == "header" or "header" in keywords,
        parent.link or (tag == "a" and "href" in attributes),
        _HEADINGS.get(tag, parent.heading),
        max(parent.content, content_level),
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[str, int, _Context]] = []
        self._stack = [_Context()]
        self._open = Counter()
        self._pieces: list[tuple[str, _Context]] = []
        self._line_is_blank = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and (
            self._stack[-1].tag == "p" or not self._stack[-1].unseen
        ):
            self._end_block()
            self._close("p")
        if tag in ("a", "dd", "dt", "li", "td", "th") and tag == self._stack[-1].tag:
            self._close(tag)
        if tag == "br":
            self._break_line()
        if tag not in _VOID_TAGS:
            self._stack.append(
                _build_child_context(
                    self._stack[-1], tag, {name: value or "" for name, value in attrs}
                )
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if tag in _BLOCK_TAGS and not self._stack[-1].unseen:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append((data, self._stack[-1]))
            self._line_is_blank &= not data.strip()

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, discard the remainder so it is not emitted as text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _break_line(self) -> None:
        """Treat a line break as whitespace, or as a block boundary if it leaves a blank line."""
        if self._line_is_blank:
            self._end_block()
        self.handle_data(" ")
        self._line_is_blank = True

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, along with its unclosed descendants."""
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._open[self._stack.pop().tag] -= 1

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        non_blank = [(data, context) for data, context in fragments if data.strip()]
        if non_blank:
            link_text = "".join(data for data, context in fragments if context.link)
            _, dominant_context = max(non_blank, key=lambda fragment: len(fragment[0]))
            text = " ".join("".join(data for data, _ in fragments).split())
            self.blocks.append(
                (text, len(" ".join(link_text.split())), dominant_context)
            )
