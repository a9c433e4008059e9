"""Top-k search over one shard's impact-ordered posting lists, without random access.

Implements NRA (Fagin, Lotem and Naor, PODS 2001), which only scans lists sequentially. A document's
lower bound is the sum of its score contributions read so far. Its upper bound adds the next
contribution of every list in which it has not been seen. Documents whose upper bound falls below
the k-th largest lower bound are pruned. The scan stops once all remaining bounds have converged.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from baitwise.llm.text import expand_ranges

IMPACT_BITS = 20


class TopKResult(NamedTuple):
    """Documents and their exact scores, highest score first, and the number of postings read."""

    documents: np.ndarray
    scores: np.ndarray
    n_read: int


@dataclass(frozen=True)
class ImpactLists:
    """Postings stored in flat arrays, sorted by term and then by descending impact.

    A posting contributes its impact times its term's weight to the score. ``places`` holds the sort
    keys, and ``least_impacts`` holds a lower bound on the impacts of each document's postings.
    """

    places: np.ndarray
    documents: np.ndarray
    impacts: np.ndarray
    least_impacts: np.ndarray

    @classmethod
    def of(
        cls,
        terms: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        min_impacts: np.ndarray,
    ) -> ImpactLists:
        """Build the lists from unsorted postings. Impacts must fit in ``IMPACT_BITS`` bits."""
        sort_keys = _posting_sort_key(terms, impacts)
        order = np.argsort(sort_keys)
        return cls(
            sort_keys[order],
            documents[order],
            np.append(impacts[order], 0),
            min_impacts,
        )

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int = 1
    ) -> TopKResult:
        """Return the top ``k`` documents scoring at least ``floor``, breaking ties by lowest id."""
        cursors = self._past(terms, 1 << IMPACT_BITS)
        ends = self._past(terms, 1)
        lower = np.zeros(len(self.least_impacts), np.int64)
        is_candidate = np.ones(len(lower), bool)
        n_read = 0
        seen_lists = seen_documents = np.zeros(0, np.int64)
        while True:
            next_impacts = np.where(cursors < ends, self.impacts[cursors], 0)
            next_scores = weights * next_impacts
            upper = lower + next_scores.sum()
            np.subtract.at(upper, seen_documents, next_scores[seen_lists])
            is_candidate &= upper >= _kth_largest_or_floor(
                floor, lower[is_candidate], k
            )
            if (upper[is_candidate] == lower[is_candidate]).all():
                break

            is_active = is_candidate[seen_documents] & (next_scores[seen_lists] > 0)
            seen_lists = seen_lists[is_active]
            seen_documents = seen_documents[is_active]
            # Stop scanning a list once every candidate has appeared in it or no longer can.
            is_needed = (
                np.bincount(seen_lists, minlength=len(terms)) < is_candidate.sum()
            )
            is_needed &= (next_impacts >= self.least_impacts[is_candidate].min()) & (
                next_scores > 0
            )
            ends = np.where(is_needed, ends, cursors)

            # Scan all lists down to half of the highest remaining score contribution.
            score_cutoff = next_scores.max(initial=0, where=is_needed) // 2
            impact_cutoffs = (score_cutoff // np.maximum(weights, 1)).clip(
                1, 1 << IMPACT_BITS
            )
            stops = self._past(terms, impact_cutoffs).clip(cursors, ends)
            list_ids, postings = expand_ranges(cursors, stops)
            cursors = stops
            n_read = n_read + len(postings)
            documents = self.documents[postings]
            np.add.at(lower, documents, weights[list_ids] * self.impacts[postings])
            is_candidate_posting = is_candidate[documents]
            seen_lists = np.concatenate([seen_lists, list_ids[is_candidate_posting]])
            seen_documents = np.concatenate(
                [seen_documents, documents[is_candidate_posting]]
            )
        candidates = np.flatnonzero(is_candidate)
        top_documents = candidates[np.argsort(-lower[candidates], kind="stable")[:k]]
        return TopKResult(top_documents, lower[top_documents], n_read)

    def _past(self, terms: np.ndarray, impacts: np.ndarray | int) -> np.ndarray:
        """Return the offset at which each term's list drops below the given impact."""
        return np.searchsorted(self.places, _posting_sort_key(terms, impacts), "right")


def _posting_sort_key(terms: np.ndarray, impacts: np.ndarray | int) -> np.ndarray:
    return (terms.astype(np.int64) << (IMPACT_BITS + 1)) - impacts


def _kth_largest_or_floor(floor: int, scores: np.ndarray, k: int) -> int:
    above_floor = scores[scores > floor]
    return np.partition(above_floor, -k)[-k] if len(above_floor) >= k else floor
