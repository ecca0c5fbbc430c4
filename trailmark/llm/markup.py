"""Single-pass HTML parser that extracts leaf blocks without building a DOM tree. Runs on the executors.

A leaf block is a span of text with no block-level tag inside it. Malformed markup is handled much as
browsers handle it: omitted end tags are implied, and unmatched end tags are ignored.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard.
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base col embed frame hr input link meta param source track".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style template textarea title".split()
)
# Maps a start tag to the elements it implicitly closes when one of them is the innermost open element.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

_TOKEN_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+" | '[^']*+')?)*+) >?
         | !--(?:-?>|.*?(?:--!?>|\Z)) | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``attributes`` is the raw text of its start tag after the tag name."""

    tag: str
    attributes: str
    parent: "Element | None"
    depth: int


class Block(NamedTuple):
    text: str
    link_chars: int
    element: Element


@dataclass
class Page:
    """A parsed page. ``elements`` lists parents before children; ``tags`` holds every start tag with attributes."""

    title: str | None = None
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    tags: list[tuple[str, str]] = field(default_factory=list)


def parse_attributes(text: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name. For duplicate names, keep the first."""
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(text))
    }


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference exceeded Python's digit limit for integer conversion.
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))


def _normalize_whitespace(text: str) -> str:
    return (
        " ".join(text.split())
        if "  " in text or not text.isprintable()
        else text.strip()
    )


def parse_page(html: str) -> Page:
    """Extract the title, leaf blocks and tags of a page, decoding entities and collapsing whitespace."""
    current = Element("", "", None, 0)
    page = Page(elements=[current])
    open_tags = Counter()
    parts = []
    link_chars = 0
    in_link = False
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while True:
        token = _TOKEN_PATTERN.search(html, position)
        if text := html[position : token.start() if token else None]:
            parts.append(_decode_entities(text))
            link_chars += in_link and len(parts[-1].strip())
        closing, tag, attributes = token.groups() if token else ("/", "", "")
        position = token.end() if token else None
        if tag is None:
            continue
        tag = tag.lower()
        if attributes and not closing:
            page.tags.append((tag, attributes))

        if tag in INLINE_TAGS:
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
        elif tag == "br":
            parts.append(" ")
        elif tag in RAW_TEXT_TAGS:
            if not closing and not attributes.endswith("/"):
                start = position
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                if tag == "title" and page.title is None:
                    page.title = _normalize_whitespace(
                        _decode_entities(html[start:position])
                    )
        else:
            if parts and (text := _normalize_whitespace("".join(parts))):
                page.blocks.append(Block(text, min(link_chars, len(text)), current))
            parts, link_chars = [], 0
            if not token:
                return page
            if closing:
                in_link = in_link and not open_tags[tag]
                current = _close_element(current, tag, open_tags)
            elif tag not in VOID_TAGS and not attributes.endswith("/"):
                while current.tag in (
                    "p",
                    "head",
                ) or current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                    current = _close_element(current, current.tag, open_tags)
                    in_link = False
                current = Element(tag, attributes, current, current.depth + 1)
                page.elements.append(current)
                open_tags[tag] += 1


def _close_element(current: Element, tag: str, open_tags: Counter) -> Element:
    """Close the nearest open ``tag`` and its descendants, and return the new innermost open element."""
    while open_tags[tag]:
        closed, current = current, current.parent
        open_tags[closed.tag] -= 1
        if closed.tag == tag:
            break
    return current
