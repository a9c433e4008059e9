"""Heuristic content weights for HTML elements, based on tag, attributes, label and position.

Weights are bounded and never 0, so text with strong enough ratios can override any hint. No weight
depends on how often an element is repeated.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

from baitwise.llm.html_blocks import HEADING_TAGS, Block, Element

# Penalty factors for boilerplate and boost factors for article content, by confidence.
SURE, LIKELY, POSSIBLE = 0.05, 0.15, 0.3
ARTICLE_BOOST = 10
NAME_BOOST = 3
HEADLINE_BOOST = 2
MAX_LABEL_CHARS = 60
MAX_LINK_DENSITY = 0.7

# Penalty factors for boilerplate tags. Forms are penalized less because they can wrap whole pages.
BOILERPLATE_TAGS = {
    **dict.fromkeys("aside dialog footer header menu nav search".split(), 0.02),
    **dict.fromkeys(["fieldset", "form"], 0.08),
}
# Tags that are part of the surrounding text flow.
FLOW_TAGS = frozenset(HEADING_TAGS).union(
    "blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody "
    "td tfoot th thead tr ul".split()
)
# Class, id and role values that identify the article.
ARTICLE_NAMES = frozenset(
    "article article-body article-content entry-content main post post-body post-content "
    "story".split()
)
# Keywords in those attributes. BOILERPLATE_WORDS indicate boilerplate; TOPIC_WORDS are ambiguous
# because they may also describe the article's topic.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment commentlist "
    "comments complementary contentinfo disqus footer header masthead modal nav navbar newsletter "
    "pager pagination popup promo respond sidebar signup sponsored subscribe toolbar topbar "
    "widget".split()
)
TOPIC_WORDS = frozenset(
    "advertising alert alertdialog banner consent cookie cookies copyright dialog disclaimer "
    "discussion foot gdpr login menu navigation notice recommended related replies reply search "
    "share sharing side social sponsor tags".split()
)
HEADER_WORDS = frozenset(["banner", "header", "masthead"])
# Words that mark a header as part of the article, as in "post-header".
ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])
# Generic words ignored when scoring a name, such as "list" in "comment-list".
FILLER_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content cta form icons inline inner "
    "item label leaderboard left links list panel posts right section site slot stories text "
    "thread top unit wrap wrapper".split()
)
# Words that exempt a name from penalties: they describe a state or topic ("has-sidebar",
# "topic-social"), or come from a page builder that calls every container a widget.
STATE_WORDS = frozenset(
    "builder category closed disabled elementor enabled fixed free has layout no open sticky tag "
    "topic with without".split()
)

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A keyword concatenated with filler words, as in "cookiebar". "side" is excluded because names
# like "leftside" carry no signal.
COMPOUND_WORD_PATTERN = re.compile(
    "(?:{fillers})??({telling})(?:{fillers})?".format(
        fillers="|".join(sorted(FILLER_WORDS)),
        telling="|".join(
            sorted((BOILERPLATE_WORDS | TOPIC_WORDS) - {"side"}, reverse=True)
        ),
    )
)
# Labels that start a comment thread or an individual comment.
COMMENT_LABEL_PATTERN = re.compile(
    r"""(\d+\ )?(reader\ )?(comments?|replies|responses)[\W\d]* | leave\ a\ (comment|reply)\W*
      | (anonymous|commenter|guest|reader|user|visitor)[\W\d]* | .+\ (replied|says|wrote):""",
    re.IGNORECASE | re.VERBOSE,
)
# Headings and labels that never title article content, so they are as reliable as a class or id.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"""(\d+\ comments? | comments\ \(\d+\) | reader\ comments | leave\ a\ (comment|reply)
         | (more|related)\ (articles|posts|stories) | read\ next | recommended\ for\ you
         | you\ (may|might)\ also\ like)\W*
      | \d+\ (comments?|replies|responses|thoughts?)\ (on|to)\ [“"].+""",
    re.IGNORECASE | re.VERBOSE,
)
ADVERT_LABEL_PATTERN = re.compile(
    r"(advert|advertisement|sponsored( content)?)\W*", re.IGNORECASE
)
# Words that label article sections and should not be mistaken for a commenter's name.
LABEL_WORDS = frozenset(
    "answer caution chapter conclusion day example fact finally first hint method myth next note "
    "part problem question result second solution step summary then third tip update "
    "warning".split()
)
BARE_NAME_PATTERN = re.compile(r"[A-Z][^\W\d]+( [A-Z][^\W\d]*\.?)?")


class ElementHints(NamedTuple):
    """Penalty factors and structural flags for an element.

    ``doubt`` is based on markup and ``caution`` on label and position. 1.0 means no penalty.
    """

    doubt: float
    caution: float
    is_labelled: bool
    has_headline: bool
    in_article: bool


def is_link(block: Block) -> bool:
    """Return whether a block is mostly link text, like a menu entry."""
    return block.n_linked > MAX_LINK_DENSITY * len(block.text)


class PageHints:
    """Hints for one page. ``lead`` is the block index of the first candidate article paragraph."""

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self._blocks = blocks
        with_main, with_h1 = (
            _find_elements_containing_tag(elements, tag) for tag in ("main", "h1")
        )
        self._doubts, min_path_weights = {}, {None: 1.0}
        self._in_article, in_content = set(), set()
        for element in elements:
            parent = element.parent
            if parent in self._in_article or (parent and parent.tag == "article"):
                self._in_article.add(element)
            if (
                parent in in_content
                or element.tag == "article"
                or _is_named_article(element)
            ):
                in_content.add(element)
            is_content = parent in in_content or (
                element in with_h1 and _precedes_paragraph(element, blocks)
            )
            weight = _score_element_markup(element, blocks, with_headers=not is_content)
            # Cap the penalty for elements that contain or are named as the article: at worst they
            # are wrappers with a misleading name.
            is_wrapper = element in with_h1 and (
                element.tag == "form" or _is_generic_container(element)
            )
            if element.tag == "article" and element.start:
                is_wrapper |= blocks[element.start - 1].element.tag == "h1"
            if is_wrapper or element in with_main or _is_named_article(element):
                weight = max(weight, POSSIBLE)
            self._doubts[element], min_path_weights[element] = weight, min(
                weight, min_path_weights[parent]
            )

        candidates = [
            i
            for i, block in enumerate(blocks)
            if min_path_weights[block.element] >= POSSIBLE
        ]
        headlines = [i for i in candidates if blocks[i].element.tag == "h1"]
        self._with_headline = _find_elements_containing_tag(
            [blocks[i].element for i in headlines], "h1"
        )
        self._beside_headline = {blocks[i].element.parent for i in headlines}
        lead_candidates = (i for i in candidates if i >= min(headlines[:1], default=0))
        self.lead = next(
            (i for i in lead_candidates if _is_paragraph(blocks[i])), len(blocks)
        )
        self._after_text = _find_boilerplate_sections(elements, blocks, self.lead)

    def hints(self, element: Element) -> ElementHints:
        """Return the element's hints. Elements can share a path only if their hints are equal."""
        first_block = self._blocks[element.start]
        has_headline = element in self._with_headline
        in_article = element in self._in_article
        has_label = (
            element.stop - element.start > 1
            and len(first_block.text) <= MAX_LABEL_CHARS
        )
        is_container = element.tag not in FLOW_TAGS and not has_headline
        is_labelled = (
            is_container and has_label and first_block.element.tag not in FLOW_TAGS
        )
        markup_weight = self._doubts[element]
        context_weight = 1.0
        if element in self._after_text or self._is_advert(element, is_labelled):
            markup_weight = min(markup_weight, SURE)
        elif is_container and element.start > self.lead:
            # Per the HTML standard, nested articles listed after the article text are comments.
            is_nested_comment = (
                in_article
                and element.tag == "article"
                and element.parent.start > self.lead
            )
            if first_block.element.tag == "p":
                context_weight = SURE if is_nested_comment and not has_label else 1.0
            elif has_label and COMMENT_LABEL_PATTERN.fullmatch(first_block.text):
                context_weight = SURE
            elif is_labelled and self._opens_with_a_name(element):
                context_weight = LIKELY
        return ElementHints(
            markup_weight, context_weight, is_labelled, has_headline, in_article
        )

    def boosts(self, element: Element) -> tuple[float, float]:
        """Return the element's text multipliers: one for its tag or name, one for its headline."""
        boost = NAME_BOOST if _is_named_article(element) else 1
        first_block = self._blocks[element.start]
        if element.tag == "article":
            is_teaser = first_block.element.tag in HEADING_TAGS[1:] and is_link(
                first_block
            )
            is_main_candidate = (
                element.start <= self.lead < element.stop or not self._with_headline
            )
            if element in self._with_headline or (is_main_candidate and not is_teaser):
                boost = ARTICLE_BOOST
        return boost, HEADLINE_BOOST if element in self._beside_headline else 1

    def _is_advert(self, element: Element, is_labelled: bool) -> bool:
        """Return whether the element is a short, labelled advert.

        Longer containers are treated as article content that happens to start with an advert.
        """
        if element.stop - element.start == 1:
            is_short = element.tag in ("div", "p", "span")
        else:
            is_short = is_labelled and self.lead < element.start == element.stop - 2
        return (
            is_short
            and ADVERT_LABEL_PATTERN.fullmatch(self._blocks[element.start].text)
            is not None
        )

    def _opens_with_a_name(self, element: Element) -> bool:
        """Return whether the element's label looks like a commenter's name.

        Unlike other labels, a name does not recur in the next block or precede a code listing.
        """
        label = self._blocks[element.start].text
        next_block = self._blocks[element.start + 1]
        if not BARE_NAME_PATTERN.fullmatch(label) or not LABEL_WORDS.isdisjoint(
            label.lower().split()
        ):
            return False
        return (
            next_block.element.tag != "pre"
            and f" {label.lower()} " not in f" {next_block.text.lower()} "
        )


def _find_elements_containing_tag(elements: list[Element], tag: str) -> set[Element]:
    """Return the elements with the given tag and all their ancestors."""
    matches = set()
    for element in (element for element in elements if element.tag == tag):
        while element and element not in matches:
            matches.add(element)
            element = element.parent
    return matches


def _find_boilerplate_sections(
    elements: list[Element], blocks: list[Block], lead_index: int
) -> set[Element]:
    """Return the boilerplate headings after the lead paragraph and the siblings that follow them.

    A section ends at the next heading of the same or a higher rank.
    """
    boilerplate, open_headings = set(), {}
    for element in elements:
        parent, tag = element.parent, element.tag
        if (
            tag in HEADING_TAGS
            and element.start > lead_index
            and tag <= open_headings.get(parent, tag)
        ):
            open_headings.pop(parent, None)
            if BOILERPLATE_HEADING_PATTERN.fullmatch(blocks[element.start].text):
                open_headings[parent] = tag
        if parent in open_headings:
            boilerplate.add(element)
    return boilerplate


def _precedes_paragraph(element: Element, blocks: list[Block]) -> bool:
    """Return whether the next block is a sibling paragraph within a non-root parent."""
    if element.stop == len(blocks) or not element.parent.parent:
        return False
    next_element = blocks[element.stop].element
    return next_element.tag == "p" and next_element.parent is element.parent


def _is_paragraph(block: Block) -> bool:
    is_prose = block.element.tag == "p" or len(block.text) > MAX_LABEL_CHARS
    return is_prose and block.element.tag not in HEADING_TAGS and not is_link(block)


def _is_named_article(element: Element) -> bool:
    names = ("-".join(_words(name)) for name in element.classes + element.anchors)
    return element.tag == "main" or not ARTICLE_NAMES.isdisjoint(names)


def _is_generic_container(element: Element) -> bool:
    """Return whether an element has neither a boilerplate tag nor a header-like name.

    Those kinds of element have headings of their own, unrelated to the article.
    """
    words = (
        word for name in element.classes + element.anchors for word in _words(name)
    )
    return element.tag not in BOILERPLATE_TAGS and HEADER_WORDS.isdisjoint(words)


def _score_element_markup(
    element: Element, blocks: list[Block], with_headers: bool
) -> float:
    """Return the lowest weight implied by the element's tag, classes and anchors.

    Section and heading ids are link anchors named after the text, so they are discounted.
    """
    on_topics = POSSIBLE if element.tag == "section" else SURE
    weights = [_score_name(name, on_topics, with_headers) for name in element.classes]
    if element.anchors and element.tag not in HEADING_TAGS:
        is_text = element.tag == "section" or element.tag in FLOW_TAGS
        if is_text and not is_link(blocks[element.stop - 1]):
            on_topics = 1.0
        elif blocks[element.start].element.tag in HEADING_TAGS:
            on_topics = POSSIBLE
        weights += (
            _score_name(name, on_topics, with_headers) for name in element.anchors
        )
    if with_headers or element.tag != "header":
        weights.append(BOILERPLATE_TAGS.get(element.tag, 1.0))
    return min(weights, default=1.0)


@lru_cache(maxsize=4096)
def _score_name(name: str, on_topics: float, with_headers: bool) -> float:
    """Return the weight for a class, id or role value.

    Only the last non-filler word gets the full penalty: "google-ad" is an ad, "ad-hoc" is not.
    """
    words = [word for word in _words(name) if word not in FILLER_WORDS]
    weight = 1.0
    with_headers = with_headers and ARTICLE_WORDS.isdisjoint(words)
    for offset_from_end, word in enumerate(
        reversed(words) if STATE_WORDS.isdisjoint(words) else ()
    ):
        if with_headers or word != "header":
            word_weight = (
                SURE
                if word in BOILERPLATE_WORDS
                else on_topics if word in TOPIC_WORDS else 1.0
            )
            weight = min(
                weight, max(word_weight, POSSIBLE) if offset_from_end else word_weight
            )
    return weight


@lru_cache(maxsize=4096)
def _words(name: str) -> tuple[str, ...]:
    words = (word.lower() for word in NAME_WORD_PATTERN.findall(name) if len(word) > 1)
    return tuple(
        match[1] if (match := COMPOUND_WORD_PATTERN.fullmatch(word)) else word
        for word in words
    )
