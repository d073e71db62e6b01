"""Parse HTML into blocks of visible text, each classified by its surrounding markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from clutchwork.llm.html_regions import Region, RegionRole, classify_regions

# Elements whose content is not rendered as text.
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that implicitly close an open sibling, and the containers that bound the search for that sibling.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
_CONTAINER_TAGS = frozenset("dl menu ol table ul".split())
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MAX_LINK_DENSITY = 0.7

# Fast path: most tags are simple enough to parse with a single regex match. All other tags, including raw text
# elements, fall back to the standard parser.
_SIMPLE_ATTRIBUTE_PATTERN = re.compile(r""" ([a-z-]+)=(?:"([^"&]*)"|'([^'&]*)')""")
_SIMPLE_START_TAG_PATTERN = re.compile(
    rf"<([a-z][a-z0-9]*)((?:{_SIMPLE_ATTRIBUTE_PATTERN.pattern})*)>"
)
_SIMPLE_END_TAG_PATTERN = re.compile(r"</([a-z][a-z0-9]*)>")
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)


class TextBlock(NamedTuple):
    """The text of a block-level element, such as a paragraph, heading or table cell, with whitespace collapsed."""

    tag: str
    text: str
    role: RegionRole


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return a page's text blocks in document order. Link-heavy blocks outside articles also count as boilerplate."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    roles = classify_regions(parser.regions)
    blocks = []
    for tag, text, link_chars, region in parser.blocks:
        is_menu = (
            region.role != RegionRole.ARTICLE
            and link_chars > _MAX_LINK_DENSITY * len(text)
        )
        blocks.append(
            TextBlock(tag, text, RegionRole.FURNITURE if is_menu else roles[region])
        )
    return blocks


class _Element(NamedTuple):
    tag: str
    block_tag: str
    region: Region
    visible: bool


class _BlockParser(HTMLParser):
    """HTML parser that tracks the stack of open elements like a browser, tolerating unclosed and unmatched tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[str, str, int, Region]] = []
        self.regions = [Region()]
        self._open = [_Element("", "body", self.regions[0], True)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
            return
        starts_block = tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS
        if starts_block:
            self._close_implied_by(tag)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        region = parent.region.enter(tag, attributes)
        if region != parent.region:
            self.regions.append(region)
        visible = (
            parent.visible and tag not in _INVISIBLE_TAGS and not _is_hidden(attributes)
        )
        if visible and (starts_block or region != parent.region):
            self.end_block()
        if tag not in _VOID_TAGS:
            self._open.append(
                _Element(
                    tag, tag if starts_block else parent.block_tag, region, visible
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("br", "p"):
                self.handle_data(" ")
            return
        while True:
            parent, current = self._open[-2:]
            if current.visible and (
                current.tag not in _INLINE_TAGS or current.region != parent.region
            ):
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if current.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1].visible:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_starttag(self, i: int) -> int:
        match = _SIMPLE_START_TAG_PATTERN.match(self.rawdata, i)
        if not match or match[1] in _RAW_TEXT_TAGS:
            return super().parse_starttag(i)
        attr_matches = _SIMPLE_ATTRIBUTE_PATTERN.findall(match[2]) if match[2] else ()
        self.handle_starttag(
            match[1],
            [
                (name, double_quoted or single_quoted)
                for name, double_quoted, single_quoted in attr_matches
            ],
        )
        return match.end()

    def parse_endtag(self, i: int) -> int:
        match = _SIMPLE_END_TAG_PATTERN.match(self.rawdata, i)
        if not match or self.cdata_elem:
            return super().parse_endtag(i)
        self.handle_endtag(match[1])
        return match.end()

    def updatepos(self, i: int, j: int) -> int:
        # Skip line number tracking, since positions are never used.
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Treat <![...]> as a comment, as browsers do. The standard parser may raise an error on it.
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        """Flush the buffered text into a new block."""
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            _, tag, region, _ = self._open[-1]
            region.add_block(tag, len(text), self._link_chars)
            self.blocks.append((tag, text, self._link_chars, region))
        self._parts, self._link_chars = [], 0

    def _close_implied_by(self, tag: str) -> None:
        if (
            self._open[-1].block_tag == "p"
            and not self._open_tags["svg"]
            and not self._open_tags["noscript"]
        ):
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS and any(
            self._open_tags[sibling] for sibling in _IMPLIED_END_TAGS[tag]
        ):
            ancestor_tags = (element.tag for element in reversed(self._open))
            nearest_tag = next(
                name
                for name in ancestor_tags
                if name in _IMPLIED_END_TAGS[tag] or name in _CONTAINER_TAGS
            )
            if nearest_tag in _IMPLIED_END_TAGS[tag]:
                self.handle_endtag(nearest_tag)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
