"""Parse HTML into text blocks and their enclosing elements. Accepts any string, including malformed HTML."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from ledgerlake.llm.html_names import (
    ADVERT_NAMES,
    BOILERPLATE_NAMES,
    HEADER_NAMES,
    extract_name_tokens,
)

# Block tags start a new block, void tags have no content, and raw text tags have content that isn't parsed as markup.
BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
CONTAINER_TAGS = frozenset("article body div main section td".split())
# Elements whose content isn't rendered as body text.
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes.
IMPLICIT_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLICIT_END_TAGS["tr"] = ("td", "th", "tr")

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({'|'.join(RAW_TEXT_TAGS)})(?![\w-]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate to eight digits: that already exceeds every code point, and Python rejects integers with thousands of digits.
_DECIMAL_REFERENCE_RE = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning block indices ``first`` (inclusive) to ``last`` (exclusive).

    ``landmark`` is "article" or "main" if the element has that tag or ARIA role.
    """

    tag: str
    names: tuple[str, ...]
    parent: "Element | None"
    first: int
    last: int = 0
    landmark: str | None = None


class Block(NamedTuple):
    text: str
    link_chars: int
    element: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the non-empty blocks in document order, and all block-level elements with parents before children."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP_RE.finditer(html):
        parser.text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, raw_attrs = match.groups()
        if tag and (tag := tag.lower()) not in ("html", "head", "body"):
            if closing_slash:
                parser.close(tag)
            else:
                parser.open(tag, raw_attrs)
    parser.text(html[position:])
    parser.finish()
    return parser.blocks, parser.elements


class _OpenElement(NamedTuple):
    """An entry in the parser's stack of open elements.

    ``marks`` holds the name tokens of enclosing inline boilerplate. Its inline text is skipped, and block-level
    elements nested in it inherit the tokens.
    """

    tag: str
    element: Element
    is_link: bool
    is_unread: bool
    marks: tuple[str, ...] = ()


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.elements = [Element("body", (), None, 0)]
        self._stack = [_OpenElement("body", self.elements[0], False, False)]
        self._open_tags = Counter(["body"])
        self._pieces: list[str] = []
        self._link_chars = 0

    def text(self, raw_text: str) -> None:
        current = self._stack[-1]
        if (
            raw_text
            and (self._pieces or not raw_text.isspace())
            and not current.is_unread
            and not current.marks
        ):
            self._pieces.append(
                unescape(_DECIMAL_REFERENCE_RE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            if current.is_link:
                self._link_chars += len(self._pieces[-1].strip())

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if (
            tag in VOID_TAGS
            or raw_attrs.endswith("/")
            and tag not in BLOCK_TAGS
            and tag != "a"
        ):
            return
        if tag in BLOCK_TAGS:
            while (parent_tag := self._stack[-1].element.tag) in (
                "p",
                *IMPLICIT_END_TAGS.get(tag, ()),
            ):
                self.close(parent_tag)
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_RE.findall(raw_attrs)
        }
        _, element, is_link, is_skipped, boilerplate_tokens = self._stack[-1]
        name_tokens = extract_name_tokens(tag, attrs)
        if tag in BLOCK_TAGS:
            landmark = next(
                (
                    role
                    for role in (tag, attrs.get("role"))
                    if role in ("article", "main")
                ),
                None,
            )
            element = Element(
                tag,
                name_tokens + boilerplate_tokens,
                element,
                len(self.blocks),
                landmark=landmark,
            )
            boilerplate_tokens = ()
            self.elements.append(element)
        elif name_tokens and self._is_inline_furniture(tag, name_tokens):
            boilerplate_tokens = name_tokens
        is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        is_skipped = (
            is_skipped
            or is_hidden
            or tag in SKIPPED_TAGS
            or bool(_HIDDEN_STYLE_RE.search(attrs.get("style", "")))
        )
        self._stack.append(
            _OpenElement(
                tag,
                element,
                is_link or tag == "a" and "href" in attrs,
                is_skipped,
                boilerplate_tokens,
            )
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close ``tag`` and its open descendants. Unmatched end tags are ignored; inline ones never close a block."""
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag] and (
            tag in BLOCK_TAGS or self._stack[-1].tag not in BLOCK_TAGS
        ):
            if self._pop() == tag:
                return

    def finish(self) -> None:
        self._end_block()
        while self._stack:
            self._pop()

    def _is_inline_furniture(self, tag: str, name_tokens: tuple[str, ...]) -> bool:
        """Return whether an inline element is boilerplate.

        Within body text only ads qualify: there, "comment" marks syntax-highlighted code and a "related" link is part
        of the sentence.
        """
        if (
            self._pieces
            or self._open_tags["code"]
            or self._stack[-1].element.tag not in CONTAINER_TAGS
        ):
            return not ADVERT_NAMES.isdisjoint(name_tokens)
        is_site_header = (
            "-" in tag
            and not self._open_tags["article"]
            and not HEADER_NAMES.isdisjoint(name_tokens)
        )
        return is_site_header or not BOILERPLATE_NAMES.isdisjoint(name_tokens)

    def _pop(self) -> str:
        tag, element, *_ = self._stack.pop()
        element.last = len(self.blocks)
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._stack[-1].element)
            )
        self._pieces, self._link_chars = [], 0
