"""Brute-force reference for conversation repair: search all edit sequences by cost, then lexicographically."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

from doorstep.llm.trellis import EditCosts


def _find_turn_violations(rows):
    seen = set()
    for _, role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        if not stripped or (role, text) in seen:
            yield "duplicate" if stripped else "blank"
        else:
            yield None if stripped[-1] in ".!?" else "truncated"
        seen.add((role, text))


def _cheapest(rows, violations, costs):
    """Run Dijkstra over (row index, role initials) states, collapsing complete turn pairs into one."""
    heap, best = [(0, "", 0, "", ())], {}
    while True:
        cost, edits, pos, initials, lines = heappop(heap)
        initials = re.sub("^s?(ua)+", "ua", initials)
        best_cost, best_edits = best.setdefault((pos, initials), (cost, edits))
        if (
            cost > best_cost
            or not edits.startswith(best_edits)
            or not re.fullmatch("(s|ua)?u?", initials)
        ):
            continue
        if pos == len(rows) and initials in ("", "ua"):
            return cost, edits, sha256("\n".join(lines).encode()).hexdigest()
        transitions = [
            ("I", costs.insert, 0, role, "") for role in ("user", "assistant")
        ]
        if pos < len(rows):
            (_, role, text), penalty = rows[pos], costs.truncated * (
                violations[pos] == "truncated"
            )
            heappush(heap, (cost + costs.delete, edits + "D", pos + 1, initials, lines))
            if violations[pos] in (None, "truncated"):
                transitions += [
                    ("R", costs.rerole + penalty, 1, new_role, text)
                    for new_role in ("user", "assistant")
                ]
                transitions += [("K", penalty, 1, role, text)]
        for op, op_cost, consumed, role, text in transitions:
            entry = (
                cost + op_cost,
                edits + op,
                pos + consumed,
                initials + (role[:1] or "?"),
                (*lines, f"{role}:{text}"),
            )
            heappush(heap, entry)


def brute_force_summary(rows: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Compute the repair summary of one conversation from its (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        )
    )
    turns = {turn for turn, _, _ in rows} - {None}
    violations = list(_find_turn_violations(rows))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(rows)
    )
    counts = Counter(violations)
    return (
        gaps,
        counts["blank"],
        counts["duplicate"],
        counts["truncated"],
        invalid_transitions,
        *_cheapest(rows, violations, costs),
    )


def brute_force_summaries(turns: list[tuple], costs: EditCosts = EditCosts()) -> dict:
    conversations = defaultdict(list)
    for conv_id, *row in turns:
        conversations[conv_id].append(row)
    return {
        conv_id: brute_force_summary(rows, costs)
        for conv_id, rows in conversations.items()
    }
