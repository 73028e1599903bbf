"""Sequential pure-Python reference implementation of conversation repair, used to verify the parser."""

import hashlib
from collections import defaultdict
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
# Valid next roles for the start state ("") and for each role.
ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}


def find_faults(turns):
    faults, seen = [], set()
    for _, role, text in turns:
        truncated = (
            None if text.rstrip(WHITESPACE).endswith((".", "!", "?")) else "truncated"
        )
        faults.append(
            "blank"
            if not text.strip(WHITESPACE)
            else "duplicate" if (role, text) in seen else truncated
        )
        seen.add((role, text))
    return faults


def min_cost_repair(turns):
    """Return (cost, audit, lines) of the cheapest repair, tracking the best path to each role after every turn."""

    def extend_paths(best, options, next_best):
        for last_role, (cost, audit, lines) in best.items():
            for edit_cost, edit, role, text in options:
                if role and role[0] in ROLE_TRANSITIONS[last_role]:
                    candidate = (
                        cost + edit_cost,
                        audit + edit,
                        (*lines, f"{role}:{text}"),
                    )
                    next_best[role[0]] = min(
                        next_best.get(role[0], candidate), candidate
                    )
        return next_best

    def with_insertions(best):
        for _ in range(3):
            best = extend_paths(
                best, [(5, "I", role, "") for role in ROLES.values()], dict(best)
            )
        return best

    best = with_insertions({"": (0, "", ())})
    for (_, role, text), fault in zip(turns, find_faults(turns)):
        penalty = 5 * (fault == "truncated")
        options = [
            (penalty, "K", role, text),
            *((1 + penalty, "R", new_role, text) for new_role in ROLES.values()),
        ]
        deleted = {
            last_role: (cost + 2, f"{audit}D", lines)
            for last_role, (cost, audit, lines) in best.items()
        }
        best = with_insertions(
            extend_paths(
                best, [] if fault in ("blank", "duplicate") else options, deleted
            )
        )
    return min(best[""], best["a"])


def expected_repair_report(rows, expected_keys=()):
    """Compute the expected ``repair_report`` output from (key, turn, role, text) rows, sorted with null keys last."""
    conversations = defaultdict(list, {key: [] for key in expected_keys})
    for key, turn, role, text in rows:
        conversations[key].append((turn, role or "", text or ""))
    results = []
    for key in sorted(conversations, key=lambda key: (key is None, key)):
        turns = sorted(
            conversations[key],
            key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]),
        )
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        faults = find_faults(turns)
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_illegal = sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        cost, audit, lines = min_cost_repair(turns)
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        results.append((key, n_gaps, *fault_counts, n_illegal, cost, audit, digest))
    return results
