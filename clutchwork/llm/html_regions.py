"""Classify the regions of a page as content or boilerplate, based on markup and text distribution.

Names such as "sidebar" are only hints: themes also apply them to full-page wrappers, and an article may have a section
on social history. The region with the most non-link text, weighted by those hints, is therefore selected as the primary
region. The primary region and its ancestors are never discarded because of a hint.
"""

import re
from dataclasses import dataclass, field
from enum import IntEnum


class RegionRole(IntEnum):
    """The role of a region, inferred from its own page only. `FURNITURE` denotes boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class BoilerplateHint(IntEnum):
    """How strongly an element's markup indicates boilerplate."""

    NONE = 0
    # An id that mixes a boilerplate keyword with other words, as a heading anchor might.
    ANCHOR = 1
    # A class name that mixes a boilerplate keyword with other words.
    DOUBTFUL = 2
    # An unambiguous boilerplate class or id, a form, or a nested article.
    NAMED = 3
    # A dedicated boilerplate tag or ARIA role, or an unambiguous class or id for user comments.
    FIRM = 4


# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header label menu nav select textarea".split()
)
_BOILERPLATE_ARIA_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search".split()
)
_COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "share sharing sidebar social sponsor sponsored subscribe".split()
)
# Generic words for an element's type or position, which do not make a boilerplate name ambiguous.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content entry form global icons inner "
    "item left links list main page panel post posts primary reader right section signup site slot stories text thread "
    "top unit user widget wrap wrapper".split()
)
# Class names that describe a wrapper's layout or an article's topics, such as has-sidebar and tag-cookies.
_DESCRIPTIVE_NAME_PATTERN = re.compile(r"(?:category|has|no|tag|with)[-_]")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Weights applied to each character of prose when scoring candidates for the primary region.
_ROLE_WEIGHTS = {RegionRole.UNMARKED: 1, RegionRole.MAIN: 2, RegionRole.ARTICLE: 8}
_HINT_WEIGHTS = {
    BoilerplateHint.NONE: 1,
    BoilerplateHint.ANCHOR: 1,
    BoilerplateHint.DOUBTFUL: 1 / 2,
    BoilerplateHint.NAMED: 1 / 8,
    BoilerplateHint.FIRM: 1 / 16,
}
_HEADLINE_WEIGHT, _OUTSIDE_MAIN_WEIGHT = 4, 1 / 16
# Minimum text length for a region without content markup to qualify as a paragraph or as a full article.
_PARAGRAPH_CHARS, _ARTICLE_CHARS = 80, 200


@dataclass(eq=False, slots=True)
class Region:
    """The page root or an element with a `mark` or `hint`, with text statistics that exclude nested regions."""

    parent: "Region | None" = None
    mark: RegionRole = RegionRole.UNMARKED
    hint: BoilerplateHint = BoilerplateHint.NONE
    role: RegionRole = field(init=False)
    in_main: bool = field(init=False)
    suspicion: BoilerplateHint = field(init=False)
    prose_chars: int = 0
    link_chars: int = 0
    longest_block: int = 0
    has_headline: bool = False

    def __post_init__(self):
        parent = self.parent
        self.role = max(self.mark, parent.role) if parent else self.mark
        self.in_main = self.mark == RegionRole.MAIN or bool(parent and parent.in_main)
        self.suspicion = (
            max(self.hint, parent.suspicion)
            if parent and self.mark != RegionRole.MAIN
            else BoilerplateHint.NONE
        )

    def enter(self, tag: str, attributes: dict[str, str]) -> "Region":
        """Return a new region for a child element with content or boilerplate markup, or this region otherwise."""
        aria_role = attributes.get("role")
        if tag == "main" or aria_role == "main":
            return Region(self, RegionRole.MAIN)
        hint = (
            BoilerplateHint.NONE
            if tag in ("html", "body")
            else _get_boilerplate_hint(tag, attributes, self.role == RegionRole.ARTICLE)
        )
        if tag == "article" or aria_role == "article":
            return Region(
                self,
                RegionRole.ARTICLE,
                (
                    max(hint, BoilerplateHint.NAMED)
                    if self.role == RegionRole.ARTICLE
                    else hint
                ),
            )
        if attributes.get("itemprop") == "articleBody":
            return Region(self, RegionRole.ARTICLE, hint)
        return Region(self, hint=hint) if hint else self

    def add_block(self, tag: str, num_chars: int, link_chars: int) -> None:
        """Add a block to this region's text statistics."""
        self.prose_chars += (
            0 if tag in _HEADING_TAGS else max(num_chars - link_chars, 0)
        )
        self.link_chars += link_chars
        self.longest_block = max(self.longest_block, num_chars)
        self.has_headline |= tag == "h1"


def classify_regions(regions: list[Region]) -> dict[Region, RegionRole]:
    """Return the role of each of a page's `regions`, which must be in start tag order.

    If the primary region is within an article or main element, everything outside such elements is boilerplate.
    """
    has_main = any(
        region.in_main
        and region.longest_block
        and region.suspicion < BoilerplateHint.NAMED
        for region in regions
    )
    primary_region = max(regions, key=lambda region: _score_region(region, has_main))
    candidates, region = set(), primary_region
    while region:
        candidates.add(region)
        region = region.parent
    for region in regions:
        if (
            region.mark == RegionRole.MAIN
            or region.parent in candidates
            and _is_likely_content(region)
        ):
            candidates.add(region)
    content_regions = {
        region
        for region in candidates
        if region.role >= primary_region.role
        and region.in_main >= primary_region.in_main
    }
    return {
        region: region.role if region in content_regions else RegionRole.FURNITURE
        for region in regions
    }


def _score_region(region: Region, has_main: bool) -> float:
    is_marked = region.mark != RegionRole.UNMARKED
    is_short_boilerplate = (
        region.suspicion > BoilerplateHint.ANCHOR
        and not is_marked
        and region.prose_chars < _ARTICLE_CHARS
    )
    if (
        not region.longest_block
        or is_short_boilerplate
        or region.suspicion == BoilerplateHint.FIRM
        and not region.has_headline
    ):
        return 0
    score = (
        (region.prose_chars + 1)
        * _ROLE_WEIGHTS[region.mark]
        * _HINT_WEIGHTS[region.suspicion]
    )
    score *= _HEADLINE_WEIGHT if region.has_headline else 1
    if has_main and not region.in_main:
        return score * _OUTSIDE_MAIN_WEIGHT
    return score + _ARTICLE_CHARS * (is_marked and not region.suspicion)


def _is_likely_content(region: Region) -> bool:
    if region.hint == BoilerplateHint.NONE:
        return True
    is_paragraph = (
        region.role != RegionRole.UNMARKED and region.longest_block >= _PARAGRAPH_CHARS
    )
    can_ignore_hint = (
        region.hint == BoilerplateHint.ANCHOR
        or region.hint == BoilerplateHint.DOUBTFUL
        and is_paragraph
    )
    return can_ignore_hint and region.link_chars <= max(
        region.prose_chars, region.longest_block
    )


def _get_boilerplate_hint(
    tag: str, attributes: dict[str, str], in_article: bool
) -> BoilerplateHint:
    # A header inside an article contains the headline, so it is not boilerplate.
    exempt_words = {"header"} if in_article else set()
    if (
        tag in _BOILERPLATE_TAGS
        and tag not in exempt_words
        or attributes.get("role") in _BOILERPLATE_ARIA_ROLES
    ):
        return BoilerplateHint.FIRM
    hint = BoilerplateHint.NAMED if tag == "form" else BoilerplateHint.NONE
    for attribute, ambiguous_hint in (
        ("class", BoilerplateHint.DOUBTFUL),
        ("id", BoilerplateHint.ANCHOR),
    ):
        for name in attributes.get(attribute, "").split():
            words = {
                word.lower() for word in _NAME_WORD_PATTERN.findall(name)
            } - exempt_words
            if words & _BOILERPLATE_WORDS and not _DESCRIPTIVE_NAME_PATTERN.match(name):
                unambiguous_hint = (
                    BoilerplateHint.FIRM
                    if words & _COMMENT_WORDS
                    else BoilerplateHint.NAMED
                )
                hint = max(
                    hint,
                    (
                        ambiguous_hint
                        if words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
                        else unambiguous_hint
                    ),
                )
    return hint
