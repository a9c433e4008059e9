"""Minimum-cost derivations (Knuth, "A generalization of Dijkstra's algorithm", 1977).

A sequence of units drives an automaton from one state to another, and each unit has candidate
transitions called *spans*. An item states that a segment of units leads from one state to another.
The candidates are the axioms, and each deduction is a hyperedge that merges the two halves of a
longer segment:

    [left, p, q] : (c1, a1)    [right, q, r] : (c2, a2)
    ---------------------------------------------------
           [left + right, p, r] : (c1 + c2, a1 a2)

Items are popped from a priority queue by cost, then segment length (shortest first), then audit.
Under this ordering a conclusion never ranks before its premises, and better premises give a better
conclusion. The weight function is thus superior and monotone, so an item's weight is final the
first time it is popped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple


class Span(NamedTuple):
    """A path from state ``entry`` to state ``exit``, with its cost and audit trail."""

    entry: int
    exit: int
    cost: int
    audit: str


def find_min_cost_spans(units: Sequence[Iterable[Span]]) -> Iterator[Span]:
    """Yield the minimum-cost span over all units for each pair of states, as it is finalized.

    Cost ties are broken by the lexicographically smallest audit. This requires a unit's audits with
    the same entry state to be prefix-free. The search is lazy: no item ranked after the last
    yielded span has been expanded.
    """
    # The segment at (level, index) covers the units where ``position >> level == index``.
    heap = [
        (span.cost, 0, span.audit, index, span.entry, span.exit)
        for index, candidates in enumerate(units)
        for span in candidates
    ]
    heapify(heap)
    chart: dict[tuple[int, int], dict[tuple[int, int], Span]] = defaultdict(dict)
    while heap:
        cost, level, audit, index, *states = heappop(heap)
        span, finalized = Span(*states, cost, audit), chart[level, index]
        if finalized.setdefault(span[:2], span) is not span:
            continue
        last_index = (len(units) - 1) >> level
        if last_index == 0:
            yield span
            continue
        if index ^ 1 > last_index:
            parent_spans = [span]
        else:
            siblings = chart[level, index ^ 1].values()
            pairs = [
                (sibling, span) if index & 1 else (span, sibling)
                for sibling in siblings
            ]
            parent_spans = [
                _concat_spans(left, right)
                for left, right in pairs
                if left.exit == right.entry
            ]
        for parent in parent_spans:
            if parent[:2] not in chart[level + 1, index // 2]:
                heappush(
                    heap,
                    (parent.cost, level + 1, parent.audit, index // 2, *parent[:2]),
                )


def _concat_spans(left: Span, right: Span) -> Span:
    return Span(
        left.entry, right.exit, left.cost + right.cost, left.audit + right.audit
    )
