"""Main text extraction from web pages using tag path ratios (based on Wu et al., CIKM 2013).

An article's paragraphs share a tag path that has more text and punctuation per node than the
paths of menus and notices. For each page:

1. Sum text length and punctuation per path, and normalize by its node and container counts.
2. Combine these ratios into one score, scaled by bounded factors derived from markup hints.
3. Smooth the scores over the DOM tree. Headings, lists and quotes inherit the score of the
   surrounding paragraphs, and a container inherits it in proportion to how similar its ratios are.
   Then smooth in document order to fill gaps between the article's first and last block.
4. Keep the blocks whose score, relative to the best path, exceeds a threshold.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from baitwise.llm.batches import Columns, add_columns, to_valid_utf8
from baitwise.llm.html_blocks import (
    HEADING_TAGS,
    WRAPPER_TAGS,
    Block,
    Element,
    parse_blocks,
)
from baitwise.llm.html_hints import (
    FLOW_TAGS,
    MAX_LINK_DENSITY,
    POSSIBLE,
    SURE,
    ElementHints,
    PageHints,
    is_link,
)

THRESHOLD = 0.45
# The score of a single plain character. A page where no path reaches it has no main text.
MIN_SCORE = 1.0
# Content clearly marked up as boilerplate must outscore a long notice to count as main text.
MIN_BOILERPLATE_SCORE = 5.0
# These elements naturally contain short blocks, so their own ratios are a weak signal.
STRUCTURAL_TAGS = frozenset("blockquote dl figure ol pre table ul".split())
PUNCTUATION = ".,;:!?。，、"
HEADING_WEIGHT = 0.1
# Fraction of a score propagated out of and into a container. Both are halved for page regions.
OUTWARD, INWARD = 0.5, 0.3
# Multiplier on inward propagation for a container whose block ratios match the best path's.
SIMILARITY_GAIN = 5
DIGITS = re.compile("[0-9]+")


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the article's blocks in document order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages yield an empty string. Pages are never truncated, and paths with tied
    scores are all kept. Duplicate rows are preserved. An existing ``text`` column is replaced, even
    if it is the ``html`` input column. Empty input returns no rows. Does not shuffle.
    """
    return add_columns(pages, to_valid_utf8(html), "text string", _extract_batch)


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    elements, blocks = parse_blocks(html)
    path_by_element = build_tag_paths(elements, blocks)
    paths = list(dict.fromkeys(path_by_element.values()))
    scores = _weighted_scores(paths)
    if not scores:
        return ""
    best_path = max(scores, key=scores.get)
    smoother = _ScoreSmoother(paths, best_path)
    path_scores = smoother.along_tree(
        {path: score / scores[best_path] for path, score in scores.items()}
    )
    block_paths = [(block, path_by_element[block.element]) for block in blocks]
    scored_blocks = zip(
        blocks,
        smoother.along_page(block_paths, path_scores),
        _flag_menu_blocks(block_paths),
    )
    return "\n\n".join(
        block.text
        for block, score, in_menu in scored_blocks
        if score > THRESHOLD and not in_menu
    )


@dataclass(eq=False)
class TagPath:
    """Elements reached through the same tags, names and hints, with statistics of their direct text.

    ``flows`` marks a path that is part of the surrounding text. ``is_small`` marks a wrapper around
    a single paragraph or labelled item. ``stands_apart`` marks a page region, such as a column.
    """

    parent: TagPath | None = field(repr=False)
    tag: str
    hints: ElementHints
    flows: bool
    is_small: bool
    stands_apart: bool
    follows_lead: bool
    boosts: tuple[float, ...] = (1, 1)
    n_elements: int = 0
    n_blocks: int = 0
    n_chars: int = 0
    n_linked: int = 0
    n_marks: int = 0

    @property
    def per_block(self) -> float:
        """The geometric mean of two ratios: non-link text per block and punctuation per block."""
        n_blocks = max(self.n_blocks, 1)
        text_ratio = max(self.n_chars - self.n_linked, 0) / n_blocks
        return math.sqrt(text_ratio * (1 + self.n_marks / n_blocks))

    @property
    def fused(self) -> float:
        """``per_block`` with text measured per container, so that sibling paragraphs accumulate."""
        return self.per_block * math.sqrt(
            self.n_blocks / (self.parent or self).n_elements
        )

    @property
    def outward_share(self) -> float:
        """The fraction of this path's score that propagates to its parent."""
        is_region = self.stands_apart or self.tag == "article"
        if self.flows or self.hints.in_article or (self.is_small and not is_region):
            return 1.0
        return OUTWARD / 2 if is_region else OUTWARD

    @property
    def inward_share(self) -> float:
        """The fraction of the parent's score that this path inherits, regardless of its ratios."""
        if self.flows or self.hints.in_article:
            return 1.0
        return INWARD / 2 if self.stands_apart else INWARD


def build_tag_paths(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, TagPath]:
    """Map each element to its tag path, with parents ordered before their children."""
    page_hints = PageHints(elements, blocks)
    path_by_key = {}
    path_by_element = {}
    for element in elements:
        parent = path_by_element.get(element.parent)
        hints = page_hints.hints(element)
        tag = element.tag
        is_top = not (parent and parent.parent)
        is_single = element.stop - element.start == 1
        is_section = tag == "section" and not element.classes and not is_top
        is_flow = (
            is_single
            if tag == "td"
            else tag in FLOW_TAGS or tag in WRAPPER_TAGS or is_section
        )
        # Digits are meaningful in class names ("col1" vs. "col2"), but only enumerate elements in IDs.
        anchor = (
            ""
            if is_flow or tag == "section"
            else DIGITS.sub("", " ".join(element.anchors))
        )
        is_layout = tag in ("div", "td") and not element.classes and not anchor
        layout_key = (
            _path_key(element, blocks[element.start], hints) if is_layout else None
        )
        key = (parent, tag, element.classes, anchor, hints, layout_key)
        if key not in path_by_key:
            is_small = hints.is_labelled or (is_layout and is_single)
            is_region = is_top or layout_key is element or tag == "td"
            flags = (is_flow, is_small, is_region, element.start > page_hints.lead)
            path_by_key[key] = TagPath(parent, tag, hints, *flags)
        path = path_by_element[element] = path_by_key[key]
        path.n_elements += 1
        path.boosts = tuple(map(max, path.boosts, page_hints.boosts(element)))
    for element, text, n_linked, _ in blocks:
        path = path_by_element[element]
        path.n_blocks += 1
        path.n_chars += len(text)
        path.n_linked += n_linked
        path.n_marks += sum(map(text.count, PUNCTUATION))
    return path_by_element


def _extract_batch(pages: pa.Array) -> Columns:
    return ([main_text(html) for html in pages.to_pylist()],)


def _path_key(element: Element, first_block: Block, hints: ElementHints) -> object:
    """Return the grouping key for a layout element that has no class or ID.

    Such elements can contain anything, so they share a path only if their structure matches.
    """
    if element.stop - element.start == 1:
        return None
    is_titled = hints.is_labelled or first_block.element.tag in HEADING_TAGS
    return first_block.element.tag if is_titled and element.tag == "div" else element


def _is_menu_entry(block: Block, path: TagPath) -> bool:
    """Check for a menu entry, which smoothing would otherwise merge into the surrounding text."""
    is_menu = (
        path.n_linked > MAX_LINK_DENSITY * path.n_chars and path.tag not in HEADING_TAGS
    )
    return (is_menu and is_link(block)) or (block.is_bar and path.tag in ("div", "p"))


def _flag_menu_blocks(block_paths: list[tuple[Block, TagPath]]) -> list[bool]:
    """Flag menu entries, and subheadings whose section contains only menu entries."""
    menu_flags = [_is_menu_entry(block, path) for block, path in block_paths]
    for idx, (block, path) in enumerate(block_paths):
        if path.tag in HEADING_TAGS[1:]:
            next_idx = idx + 1
            stop = block.element.parent.stop
            while next_idx < stop and menu_flags[next_idx]:
                next_idx += 1
            ends_section = (
                next_idx == stop
                or block_paths[next_idx][1].tag in HEADING_TAGS[: int(path.tag[1])]
            )
            menu_flags[idx] = next_idx > idx + 1 and ends_section
    return menu_flags


def _weighted_scores(paths: list[TagPath]) -> dict[TagPath, float]:
    """Weight each path's fused ratio by its own and inherited hints, dropping low-scoring paths.

    Only the strongest penalty between the root and the path applies, so deep nesting does not
    compound penalties. Boilerplate after the lead is scored on its per-block ratios alone, so a
    long comment thread cannot accumulate the score of an article.
    """
    penalties = {None: 1.0}
    boosts = {None: (1, 1)}
    min_scores = {None: MIN_SCORE}
    scores = {}
    trailing_boilerplate = set()
    for path in paths:
        hints = path.hints
        # Labelled containers after the lead may be article content, such as steps, or comments.
        position_penalty = POSSIBLE if hints.is_labelled and path.follows_lead else 1.0
        penalties[path] = min(
            penalties[path.parent], hints.doubt, hints.caution, position_penalty
        )
        boosts[path] = tuple(map(max, boosts[path.parent], path.boosts))
        if path.parent in trailing_boilerplate or (
            path.follows_lead and hints.doubt <= SURE
        ):
            trailing_boilerplate.add(path)
        ratio = (
            path.per_block
            if path in trailing_boilerplate
            else path.fused * math.prod(boosts[path])
        )
        score = ratio * penalties[path]
        min_scores[path] = (
            MIN_BOILERPLATE_SCORE if hints.doubt <= SURE else min_scores[path.parent]
        )
        if path.n_blocks and score >= min_scores[path]:
            scores[path] = score * (HEADING_WEIGHT if path.tag in HEADING_TAGS else 1)
    return scores


class _ScoreSmoother:
    """Propagates scores, normalized to that of ``best_path``, to nearby paths and blocks."""

    def __init__(self, paths: list[TagPath], best_path: TagPath):
        self._paths = paths
        ratios = {path: path.per_block for path in paths}
        structured = {path for path in paths if path.tag in STRUCTURAL_TAGS}
        for path in reversed(paths[1:]):
            ratios[path.parent] = max(ratios[path.parent], ratios[path])
            if path in structured:
                structured.add(path.parent)
        # Treat a wrapped table or list that is a sibling of the best paragraphs like an unwrapped one.
        container = best_path.parent if best_path.flows else best_path
        self._insets = {
            path for path in structured if path.parent is container and container.parent
        }
        self._gains = {
            path: 1
            + (SIMILARITY_GAIN - 1) * min(ratio / max(best_path.per_block, 1), 1)
            for path, ratio in ratios.items()
        }
        self._around_best = set()
        while best_path:
            self._around_best.add(best_path)
            best_path = best_path.parent

    def along_tree(self, scores: dict[TagPath, float]) -> dict[TagPath, float]:
        """Propagate scores up and then down the tree with decay, keeping each path's maximum."""
        smoothed = dict.fromkeys(self._paths, 0.0) | scores
        for path in reversed(self._paths[1:]):
            smoothed[path.parent] = max(
                smoothed[path.parent], smoothed[path] * path.outward_share
            )
        inheritors = set()
        for path in self._paths[1:]:
            # Nested containers were evaluated with their parent, so skip the structural decay.
            decay = (
                1.0
                if path.parent in inheritors or path in self._insets
                else path.inward_share
            )
            factor = min(path.hints.doubt, path.hints.caution, decay)
            if (
                inherited := smoothed[path.parent] * self._let_in(path, factor)
            ) > smoothed[path]:
                smoothed[path] = inherited
                inheritors.add(path)
        return smoothed

    def along_page(
        self,
        block_paths: list[tuple[Block, TagPath]],
        path_scores: dict[TagPath, float],
    ) -> list[float]:
        """Raise each block's score to the lower of the maximum scores before and after it.

        The raised score is discounted if the block's markup suggests boilerplate.
        """
        confidence = dict.fromkeys(self._around_best, 1.0)
        for path in self._paths:
            if path not in confidence:
                confidence[path] = confidence[path.parent] * self._let_in(
                    path, path.hints.doubt
                )
        scores = [
            0.0 if _is_menu_entry(block, path) else path_scores[path]
            for block, path in block_paths
        ]
        if (idx := self._headline(block_paths, scores)) is not None:
            scores[idx] = max(scores[idx], confidence[block_paths[idx][1]])
        prefix_max = accumulate(scores, max)
        suffix_max = reversed(list(accumulate(reversed(scores), max)))
        return [
            max(score, min(side_maxima) * confidence[path])
            for (_, path), score, *side_maxima in zip(
                block_paths, scores, prefix_max, suffix_max
            )
        ]

    def _headline(
        self, block_paths: list[tuple[Block, TagPath]], scores: list[float]
    ) -> int | None:
        """Return the index of an unselected headline that precedes the main text, if any.

        Headlines are often outside the article's container. An ``h1`` followed by a menu is likely
        the site name instead.
        """
        selected = [idx for idx, score in enumerate(scores) if score > THRESHOLD]
        if not selected or any(block_paths[idx][1].tag == "h1" for idx in selected):
            return None
        seen_menu = False
        for idx in reversed(range(selected[0])):
            block, path = block_paths[idx]
            if path.tag == "h1":
                is_near_article = (
                    path.parent in self._around_best and path.parent.parent
                )
                return idx if is_near_article or not seen_menu else None
            seen_menu |= path.tag in ("li", "nav") and _is_menu_entry(block, path)
        return None

    def _let_in(self, path: TagPath, factor: float) -> float:
        return min(factor * self._gains[path], 1.0)
