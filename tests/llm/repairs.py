"""Reference minimum-cost conversation repair, using uniform-cost search with ties broken on the full edit string."""

from __future__ import annotations

import hashlib
import heapq
import re
from itertools import pairwise


def find_violations(rows: list[tuple]) -> list[str | None]:
    violations, seen = [], set()
    for _, role, text in rows:
        last_char = "".join(re.findall(r"[^\x20\x09-\x0D]", text or ""))[-1:]
        flags = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next((name for name, applies in flags.items() if applies), None)
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(rows: list[tuple]) -> tuple[int, str, tuple]:
    """Return the cost, edit string and repaired turns for sorted ``(turn, role, text)`` rows."""
    violations = find_violations(rows)
    queue = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, edits, pos, role_codes, turns = heapq.heappop(queue)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (pos, role_codes[-1:]) in visited
        ):
            continue
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, edits, turns
        visited.add((pos, role_codes[-1:]))
        candidates = [(3, "I", role, "") for role in ("user", "assistant")]
        if pos < len(rows):
            heapq.heappush(queue, (cost + 4, edits + "D", pos + 1, role_codes, turns))
            if violations[pos] in (None, "truncated"):
                (_, original_role, text), penalty = rows[pos], 3 * (
                    violations[pos] == "truncated"
                )
                candidates += [(penalty, "K", original_role or " ", text)]
                candidates += [
                    (penalty + 3, "R", role, text) for role in ("user", "assistant")
                ]
        for edit_cost, edit, role, text in candidates:
            next_state = role_codes + role[0], (*turns, (role, text))
            heapq.heappush(
                queue,
                (cost + edit_cost, edits + edit, pos + (edit != "I"), *next_state),
            )


def get_sorted_turns(rows: list[tuple], conv_id: int | None) -> list[tuple]:
    turns = [row[1:] for row in rows if row[0] == conv_id]
    return sorted(turns, key=lambda row: [(value is not None, value) for value in row])


def build_expected_report(rows: list[tuple]) -> tuple:
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    n_missing = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    violation_counts = map(
        find_violations(rows).count, ("blank", "duplicate", "truncated")
    )
    n_illegal = sum(
        a + b not in ("su", "ua", "au")
        for a, b in pairwise((role or " ")[0] for _, role, _ in rows)
    )
    cost, edits, turns = find_min_cost_repair(rows)
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in turns).encode()
    ).hexdigest()
    return n_missing, *violation_counts, n_illegal, cost, edits, digest
