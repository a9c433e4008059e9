"""Brute-force reference implementation of conversation repair that tries every edit sequence."""

import re
from itertools import pairwise

WHITE_SPACE = " \t\n\x0b\x0c\r"


def detect_message_errors(messages):
    for index, (role, text) in enumerate(messages):
        if not text.strip(WHITE_SPACE):
            yield "blank"
        elif (role, text) in messages[:index]:
            yield "duplicate"
        else:
            yield None if text.strip(WHITE_SPACE)[-1] in ".!?" else "truncated"


def find_min_cost_repair(messages, errors, costs):
    """Return the minimum (cost, audit, repaired messages), pruning only invalid or costlier prefixes."""
    best = (costs.delete * len(messages), "D" * len(messages), [])

    def search(index, cost, audit, repaired):
        nonlocal best
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", role_initials):
            return
        if index == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            best = min(best, (cost, audit, repaired))
        if index < len(messages):
            if errors[index] in (None, "truncated"):
                keep_cost = cost + costs.truncated * (errors[index] == "truncated")
                search(index + 1, keep_cost, audit + "K", [*repaired, messages[index]])
                for role in ("user", "assistant"):
                    with_new_role = [*repaired, (role, messages[index][1])]
                    search(
                        index + 1, keep_cost + costs.rerole, audit + "R", with_new_role
                    )
            search(index + 1, cost + costs.delete, audit + "D", repaired)
        for role in ("user", "assistant"):
            search(index, cost + costs.insert, audit + "I", [*repaired, (role, "")])

    search(0, 0, "", [])
    return best


def reference_repair(rows, costs):
    """Return report metrics and repaired messages for one conversation's (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    messages = [row[2:] for row in rows]
    turns = {row[1] for row in rows} - {None}
    errors = list(detect_message_errors(messages))
    missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    invalid_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(messages)
    )
    cost, audit, repaired = find_min_cost_repair(messages, errors, costs)
    error_counts = map(errors.count, ["blank", "duplicate", "truncated"])
    return (missing_turns, *error_counts, invalid_transitions, cost, audit), repaired
