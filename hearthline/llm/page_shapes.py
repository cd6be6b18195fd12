"""Parse a web page into text blocks and a shape, the sequence of block-level tokens that describes its structure.

A shape is a string of space-separated tokens: ``<div.story:post`` opens an element with the class "story" and an id
such as "post-17", ``>`` closes it, ``>+`` closes one that occurred several times in a row, and ``#`` is a slot for
text. Pages generated from the same template share a small number of shapes.
"""

import html
import re
import string
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table td th tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that normally repeat, so one occurrence and many produce the same shape.
REPEATABLE_TAGS = frozenset("dd li p tr".split())
# Controls and media elements, whose text is never page content.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tag names and class, id and role keywords that indicate boilerplate around an article.
BOILERPLATE_WORDS = frozenset(
    "aside banner breadcrumb breadcrumbs complementary contentinfo dialog foot footer form header masthead menu "
    "menubar modal nav navbar navigation pager pagination popup rail search side sidebar toolbar topbar widget "
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored "
    "alert consent cookie cookies copyright disclaimer gdpr legal newsletter notice signup subscribe "
    "comment comments discussion disqus recommended related replies reply share sharing social".split()
)

# Elements nested deeper than this still separate blocks, but are omitted from the shape.
MAX_DEPTH = 64

_MARKUP_RE = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
        |[!?/][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """The text between block-level tags, with the approximate number of characters inside links."""

    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page: its blocks in document order, its shape, and the block indices for each slot of the shape."""

    blocks: list[Block]
    shape: str
    slots: list[list[int]]


def find_boilerplate_words(label: str) -> frozenset[str]:
    """Return the boilerplate keywords in an element's label."""
    return BOILERPLATE_WORDS.intersection(
        word.rstrip(string.digits) for word in re.split("[.:]", label)
    )


def parse_page(markup: str) -> Page:
    """Parse any string as HTML, tolerating unclosed and unmatched tags. Elements without text emit no tokens."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_RE.finditer(markup):
        if match.start() > position:
            parser.add_text(markup[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(markup[position:])
    return parser.finish()


@dataclass(slots=True)
class _ShapeFragment:
    """The shape of a closed element or a text slot. ``tokens`` excludes the trailing repeat marker."""

    tokens: str
    slots: list[list[int]]
    repeated: bool = False


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser stack. It emits no token if ``label`` is empty, and no text if ``silent`` is set."""

    tag: str
    label: str = ""
    silent: bool = False
    parts: list[_ShapeFragment] = field(default_factory=list)


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.stack = [_OpenElement("", "page")]
        self.open_tags: Counter = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False
        self.after_break = False

    def add_text(self, raw_text: str) -> None:
        if self.stack[-1].silent:
            return
        text = html.unescape(raw_text)
        self.pieces.append(text)
        self.link_chars += len(text) * self.in_link
        self.after_break = self.after_break and text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            self._break_line(tag)
            return
        label_suffix, hidden = (
            _parse_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else ("", False)
        )
        parent = self.stack[-1]
        if tag in BLOCK_TAGS:
            if self.open_tags["p"]:
                self.end("p")
            self._end_block()
            while self.stack[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            label = tag + label_suffix if len(self.stack) < MAX_DEPTH else ""
            self._open(tag, label, hidden or self.stack[-1].silent)
        elif not attributes.endswith("/"):
            self.in_link = self.in_link or (tag == "a" and "href" in attributes.lower())
            if (
                parent.silent
                or hidden
                or tag in NON_TEXT_TAGS
                or find_boilerplate_words(label_suffix)
            ):
                self._open(tag, "", True)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag in BLOCK_TAGS or tag == "a":
            self.in_link = False
        if self.open_tags[tag]:
            while self._close() != tag:
                continue

    def finish(self) -> Page:
        self._end_block()
        while len(self.stack) > 1:
            self._close()
        root = _element_to_fragment(self.stack[0])
        return Page(self.blocks, root.tokens, root.slots)

    def _break_line(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace, and end the block on a second consecutive one or an ``<hr>``."""
        if tag == "hr" or (tag == "br" and self.after_break):
            self._end_block()
        elif tag == "br":
            self.pieces.append(" ")
            self.after_break = True

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self._add(_ShapeFragment("#", [[len(self.blocks)]]), is_serial=True)
            self.blocks.append(Block(text, min(self.link_chars, len(text))))
        self.pieces, self.link_chars, self.after_break = [], 0, False

    def _open(self, tag: str, label: str, suppress_text: bool) -> None:
        self.stack.append(
            _OpenElement(
                tag, label, suppress_text, [] if label else self.stack[-1].parts
            )
        )
        self.open_tags[tag] += 1

    def _close(self) -> str:
        element = self.stack.pop()
        self.open_tags[element.tag] -= 1
        if element.label and element.parts:
            self._add(
                _element_to_fragment(element),
                element.tag in REPEATABLE_TAGS,
                is_named="." in element.label,
            )
        return element.tag

    def _add(
        self, fragment: _ShapeFragment, is_serial: bool, is_named: bool = False
    ) -> None:
        """Append a fragment, or merge it into an identical previous sibling if it is repeatable or has a class.

        Other identical siblings stay separate because they may serve different purposes.
        """
        siblings = self.stack[-1].parts
        if (
            siblings
            and (is_serial or is_named)
            and siblings[-1].tokens == fragment.tokens
        ):
            siblings[-1].repeated = not is_serial
            for existing_slot, new_slot in zip(siblings[-1].slots, fragment.slots):
                existing_slot += new_slot
        else:
            siblings.append(fragment)


def _element_to_fragment(element: _OpenElement) -> _ShapeFragment:
    child_tokens = [part.tokens + "+" * part.repeated for part in element.parts]
    return _ShapeFragment(
        " ".join([f"<{element.label}", *child_tokens, ">"]),
        [slot for part in element.parts for slot in part.slots],
    )


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the label suffix built from an element's class, id and role, and whether the element is hidden.

    Trailing digits in ids and long standalone numbers in classes are dropped, because they identify individual
    pages rather than page sections.
    """
    label_parts, hidden = set(), False
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name == "class":
            label_parts.update(
                f".{word}"
                for word in _NAME_WORD_RE.findall(value)
                if len(word) < 3 or not word.isdigit()
            )
        elif name in ("id", "role"):
            label_parts.update(
                f":{word.rstrip(string.digits)}"
                for word in _NAME_WORD_RE.findall(value)
            )
        elif name == "hidden" or (
            name == "style" and _INVISIBLE_STYLE_RE.search(value)
        ):
            hidden = True
    return "".join(sorted(label_parts)).lower(), hidden
