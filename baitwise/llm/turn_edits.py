"""Edits that repair a conversation's turn order, modeled as spans of a finite automaton over roles.

The role initials of a well-formed conversation match ``(s?(ua)+)?``. Validity depends only on the
conversation's *shape*, one letter per row: ``s``, ``u``, ``a`` or ``o`` (other) for the role,
uppercase if truncated; ``x`` for a row that must be deleted; and ``$`` for the end of conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache, lru_cache
from operator import attrgetter

from baitwise.llm.derivations import Span, find_min_cost_spans

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
# Transition table: state -> (initial of the expected role, next state).
NEXT_TURN = {
    START: ("u", AFTER_USER),
    AFTER_SYSTEM: ("u", AFTER_USER),
    AFTER_USER: ("a", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("u", AFTER_USER),
}
# Encodes a block's first span in a multi-block audit string; later spans use consecutive letters.
FIRST_CHOICE = ord("A")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated row. A keep edit costs 0."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "costs must not be negative, and inserting must not be free"
            )


@lru_cache(maxsize=4096)
def shape_spans(shape: str, costs: EditCosts, is_whole: bool) -> list[Span]:
    """Return the minimum-cost spans for a block of rows; each audit lists its edits' initials."""
    return _prune_spans([_candidate_spans(letter, costs) for letter in shape], is_whole)


def min_cost_block_spans(
    blocks: Iterable[Sequence[Span]], is_whole: bool
) -> list[Span]:
    """Return the minimum-cost spans across consecutive blocks; each audit encodes a span per block.

    A block's spans are sorted by audit, so these compact audits sort the same way as the full ones.
    """
    units = [
        [
            span._replace(audit=chr(code_point))
            for code_point, span in enumerate(spans, FIRST_CHOICE)
        ]
        for spans in blocks
    ]
    return _prune_spans(units, is_whole)


def _prune_spans(units: Sequence[Sequence[Span]], is_whole: bool) -> list[Span]:
    """Keep the best START-to-END span of a whole conversation, or all best spans of a partial one."""
    spans = find_min_cost_spans(units)
    if is_whole:
        return [next(span for span in spans if (span.entry, span.exit) == (START, END))]
    return sorted(spans, key=attrgetter("audit"))


@cache
def _candidate_spans(letter: str, costs: EditCosts) -> list[Span]:
    """Enumerate a row's edits after up to two insertions; a third would only revisit a state."""
    candidates = []
    for entry_state in NEXT_TURN:
        state = entry_state
        for n_inserted in range(3):
            for exit_state, cost, edit in _allowed_edits(letter, state, costs):
                candidates.append(
                    Span(
                        entry_state,
                        exit_state,
                        n_inserted * costs.insert + cost,
                        "I" * n_inserted + edit,
                    )
                )
            _, state = NEXT_TURN[state]
    return candidates


def _allowed_edits(
    letter: str, state: int, costs: EditCosts
) -> Iterator[tuple[int, int, str]]:
    if letter == "$":
        if state in (START, AFTER_ASSISTANT):
            yield END, 0, "$"
        return
    yield state, costs.delete, "D"
    if letter != "x":
        (expected_role, next_state), penalty = (
            NEXT_TURN[state],
            costs.truncated * letter.isupper(),
        )
        if letter.lower() == expected_role:
            yield next_state, penalty, "K"
        else:
            yield next_state, penalty + costs.rerole, "R"
        if letter.lower() == "s" and state == START:
            yield AFTER_SYSTEM, penalty, "K"
