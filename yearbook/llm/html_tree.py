"""Parse HTML into an element tree, inferring implied end tags and table structure.

The parser tolerates arbitrarily malformed markup and runs in linear time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

# Element categories, following the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote figure dl ul ol menu table hr".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """address article aside center dd details dialog div dt fieldset figcaption footer form
    header hgroup legend li main nav search section summary""".split()
)
CELL_TAGS = frozenset(["td", "th"])
ROW_GROUP_TAGS = frozenset(["thead", "tbody", "tfoot"])
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noscript noembed noframes xmp".split()
)
# Every valid child of <head> is already invisible, so the <head> tags themselves can be skipped.
_IGNORED_TAGS = frozenset(["head", "colgroup"])
_TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption"}
_SCOPE_TAGS = ("table", "td", "th", "caption", "template", "object", "button")
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (["li"], ("ul", "ol", "menu", *_SCOPE_TAGS)),
    **dict.fromkeys(["dt", "dd"], (["dt", "dd"], ("dl", *_SCOPE_TAGS))),
    **dict.fromkeys(["option", "optgroup"], (["option"], ("select", *_SCOPE_TAGS))),
    **dict.fromkeys(["rt", "rp"], (["rt", "rp"], ("ruby", *_SCOPE_TAGS))),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, ("table", "template"))),
    "tr": (["tr", "caption"], ("table", "template")),
    **dict.fromkeys(
        ROW_GROUP_TAGS, (ROW_GROUP_TAGS | {"caption"}, ("table", "template"))
    ),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+"""
)
_OVERLONG_ENTITY = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element with its tag name, attributes, and child elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse_html(html: str) -> Element:
    """Parse a page and return an unnamed root element containing its top-level nodes."""
    builder, position = _TreeBuilder(), 0
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while match := _MARKUP.search(html, position):
        builder.text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, raw_attributes = match.groups("")
        tag = tag.lower()
        if not tag or tag in _IGNORED_TAGS:
            continue
        if is_end_tag:
            builder.end(tag)
            continue
        is_empty = (
            tag in _VOID_TAGS
            or raw_attributes.endswith("/")
            and builder.is_foreign(tag)
        )
        builder.start(tag, _parse_attributes(raw_attributes), is_empty)
        if tag in _RAW_TEXT_TAGS and not is_empty:
            end_match = re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE).search(
                html, position
            )
            builder.text(html[position : end_match.start()])
            position = end_match.start()
    builder.text(html[position:])
    return builder.open[0]


class _TreeBuilder:
    """Builds the tree using a stack of open elements and a per-tag index of their depths."""

    def __init__(self) -> None:
        self.open = [Element("")]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.block_depths: list[int] = []

    def is_foreign(self, tag: str) -> bool:
        """Return whether the tag is SVG or MathML content, where ``/>`` self-closes an element."""
        return tag in ("svg", "math") or self._depth(("svg", "math")) > 0

    def start(self, tag: str, attributes: dict[str, str], is_empty: bool) -> None:
        if tag in _TABLE_PART_TAGS and not self.depths["table"]:
            return
        if tag in BLOCK_TAGS:
            self._close(["p"], _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self._close(HEADING_TAGS, ())
        if tag == "tr" and self._depth(ROW_GROUP_TAGS) < self._depth(["table"]):
            self.start("tbody", {}, is_empty=False)
        if tag in CELL_TAGS and self._depth(["tr"]) < self._depth(["table"]):
            self.start("tr", {}, is_empty=False)
        element = Element(tag, attributes)
        self.open[-1].children.append(element)
        if not is_empty:
            self.depths[tag].append(len(self.open))
            if tag in BLOCK_TAGS:
                self.block_depths.append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag in _TABLE_CONTAINER_TAGS or tag in _TABLE_PART_TAGS:
            self._close([tag], ["table"])
        elif tag in BLOCK_TAGS:
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else [tag], _SCOPE_TAGS
                )
                and tag == "p"
            ):
                self.start("p", {}, is_empty=True)
        elif tag == "br":
            self.start("br", {}, is_empty=True)
        elif tag in (
            "template",
            "object",
            "button",
            "svg",
            "video",
            "audio",
            "canvas",
            "select",
        ):
            self._close([tag], ())
        elif tag not in ("html", "body"):
            self._end_inline(tag)

    def text(self, raw_text: str) -> None:
        if raw_text:
            self.open[-1].children.append(_decode_entities(raw_text))

    def _end_inline(self, tag: str) -> None:
        """Close an inline element unless it contains an open block, as in ``<b><p>x</b>y``.

        An element with attributes is closed regardless: it may be hidden, and leaving it open would
        hide the rest of the page.
        """
        depth = self._depth([tag])
        contains_open_block = bool(self.block_depths) and self.block_depths[-1] > depth
        if not contains_open_block or self.open[depth].attributes:
            self._close([tag], _SCOPE_TAGS)

    def _depth(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is open."""
        return max(
            [depths[-1] for depths in map(self.depths.get, tags) if depths], default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        """Close the innermost open element in ``tags`` along with its descendants.

        Return False if there is none, or if an element in ``scope_tags`` is open inside it.
        """
        depth = self._depth(tags)
        if not depth or depth < len(self.open) - 1 and depth < self._depth(scope_tags):
            return False
        while len(self.open) > depth:
            tag = self.open.pop().tag
            self.depths[tag].pop()
            if tag in BLOCK_TAGS:
                self.block_depths.pop()
        return True


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {name.lower(): _decode_entities("".join(value)) for name, *value in matches}


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_ENTITY.sub("\ufffd", text)) if "&" in text else text
