"""Convert HTML to lines of text in a single pass that tolerates malformed or malicious markup.

A line is the text of one block element, regardless of source formatting. Anything the markup identifies
as non-content is removed with the tags: scripts, styles, hidden elements and named boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|title|textarea|noscript)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names that contain a boilerplate keyword but are not boilerplate, such as "has-sidebar" and "post-header".
_IGNORED_NAMES = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|\b(?:entry|post|article|story)[-_]+head\w*"
)
_INVISIBLE = re.compile(
    r"""(?:^|["'])\s+hidden\b|aria-hidden\s*=\s*["']?true|display\s*:\s*none""",
    re.IGNORECASE,
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

# HTML elements grouped by their role in the page layout.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address blockquote body br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hr li menu ol p pre summary table th tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav object select svg template video".split()
)
# Blocks with an optional end tag, and the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
# How strongly an element marks its text as main content.
_EMPHASIS = {"a": 0, "main": 1, "h1": 1, "article": 2}
# An h1 with more words than this is treated as a headline rather than the site name, and gets extra emphasis.
_NAME_WORDS = 3

# Keywords in an element's class, id or role that mark it as a page header or as other boilerplate.
_HEADER_WORDS = frozenset("banner header logo masthead topbar".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog discussion foot footer menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe
    widget""".split()
)
# Keywords for page wrappers, and the boilerplate keywords that can modify them, as in "layout sidebar-right".
_WRAPPER_WORDS = frozenset(
    "body container content layout main page site wrap wrapper".split()
)
_WRAPPER_MODIFIER_WORDS = frozenset("ad ads menu modal nav navbar sidebar".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Line(NamedTuple):
    """A block's text, its length excluding link text, and its location in the page.

    ``place`` is the path of enclosing containers, outermost first; similar containers share a name.
    ``box`` identifies the container uniquely. ``emphasis`` sums the main-content signals. A line is
    ``doubtful`` inside a container whose name could indicate either boilerplate or an article wrapper.
    """

    text: str
    plain_length: int
    place: tuple
    box: int
    emphasis: int
    headline: bool
    heading: bool
    doubtful: bool


class _Element(NamedTuple):
    """An open element and its inherited state. ``suspect`` means boilerplate unless it turns out to wrap the page."""

    tag: str = ""
    block: str = ""
    place: tuple = ()
    own_place: tuple = ()
    box: int = 0
    within: frozenset = frozenset()
    furniture: bool = False
    suspect: bool = False
    doubtful: bool = False


def extract_text_lines(page: str) -> list[Line]:
    """Return a page's lines in order, with character references decoded and whitespace collapsed."""
    parser = _PageParser()
    position = 0
    for match in _MARKUP.finditer(page):
        parser.add_text(page[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes, position)
    parser.add_text(page[position:])
    parser.end_line()
    return parser.lines


class _PageParser:
    _DEEPEST_PLACE = 64

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if text and not element.furniture and not element.suspect:
            self._pieces.append(html.unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text)))
            if "a" in element.within:
                self._link_length += len(self._pieces[-1].strip())

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            _, block, _, path, container_id, ancestor_tags, _, _, is_ambiguous = (
                self._open[-1]
            )
            is_headline = "h1" in ancestor_tags
            plain_length = len(text) - self._link_length
            emphasis = sum(_EMPHASIS[tag] for tag in ancestor_tags) + (
                is_headline and text.count(" ") >= _NAME_WORDS
            )
            self.lines.append(
                Line(
                    text,
                    plain_length,
                    path,
                    container_id,
                    emphasis,
                    is_headline,
                    block in _HEADINGS,
                    is_ambiguous,
                )
            )
        self._pieces, self._link_length = [], 0

    def open(self, tag: str, attributes: str, position: int) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            block = self._open[-1].block
            if tag in _IMPLICITLY_CLOSED_BY.get(block, ()):
                self.close(block)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        if tag in ("main", "h1") or (
            tag in ("article", "nav") and self._open_tags["form"]
        ):
            self._clear_suspicion()
        self._open.append(
            self._placed(self._judged(tag, attributes), attributes, position)
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def _clear_suspicion(self) -> None:
        for depth in reversed(range(len(self._open))):
            if not (self._open[depth].suspect or self._open[depth].doubtful):
                break
            self._open[depth] = self._open[depth]._replace(
                suspect=False, doubtful=False
            )

    def _judged(self, tag: str, attributes: str) -> _Element:
        (
            _,
            block,
            path,
            text_path,
            container_id,
            ancestor_tags,
            is_boilerplate,
            is_suspect,
            is_ambiguous,
        ) = self._open[-1]
        if not is_boilerplate and tag not in ("html", "body", "main"):
            words = _extract_name_words(attributes) if attributes else frozenset()
            # Keep a header inside an article, since it holds the headline. Treat a nested article as a comment.
            is_excluded = (
                tag == "article"
                if "article" in ancestor_tags
                else tag == "header" or bool(words & _HEADER_WORDS)
            )
            is_boilerplate = (
                is_excluded
                or tag in _BOILERPLATE_TAGS
                or bool(_INVISIBLE.search(attributes))
            )
            if (
                tag in _CONTAINER_TAGS
                and words & _WRAPPER_WORDS
                and words & _WRAPPER_MODIFIER_WORDS
            ):
                is_ambiguous = True
                words = words - _WRAPPER_MODIFIER_WORDS
            is_suspect = is_suspect or tag == "form" or bool(words & _BOILERPLATE_WORDS)
        if tag in _EMPHASIS:
            ancestor_tags = ancestor_tags | {tag}
        if tag in _BLOCK_TAGS:
            block, text_path = tag, path
        return _Element(
            tag,
            block,
            path,
            text_path,
            container_id,
            ancestor_tags,
            is_boilerplate,
            is_suspect,
            is_ambiguous,
        )

    def _placed(self, element: _Element, attributes: str, position: int) -> _Element:
        """Assign a container its path. Containers nested in an article share the article's path."""
        if (
            element.tag not in _CONTAINER_TAGS
            or "article" in self._open[-1].within
            or len(element.place) >= self._DEEPEST_PLACE
        ):
            return element
        name = (element.tag, *_NAME_WORD.findall(attributes))
        # Containers without attributes share a path only for their direct text; as wrappers, each gets a unique path.
        wrapper_key = name if len(name) > 1 or element.tag == "section" else position
        return element._replace(
            place=(*element.place, wrapper_key),
            own_place=(*element.place, name),
            box=position,
        )


def _extract_name_words(attributes: str) -> frozenset[str]:
    names = _IGNORED_NAMES.sub("", " ".join(_NAME_ATTRIBUTE.findall(attributes)))
    return frozenset(word.lower() for word in _NAME_WORD.findall(names))
