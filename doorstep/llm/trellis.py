"""The Viterbi recurrence for the minimum-cost edits that make conversation roles alternate.

A well-formed conversation is empty, or an optional system turn followed by pairs of user and
assistant turns. A *cost vector* holds the cost of the remaining turns from each state of that
pattern. Vectors that differ only by a constant lead to the same edits, so each is normalized by
subtracting its minimum. Few normalized vectors are reachable, so the recurrence is precomputed as a
lookup table indexed by vector id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

USER, ASSISTANT = "user", "assistant"

# The initial state, and the states after a system, user and assistant turn, respectively.
STATES = EMPTY, PROMPTED, ASKED, ANSWERED = range(4)
_TRANSITIONS = {
    (EMPTY, "s"): PROMPTED,
    (EMPTY, "u"): ASKED,
    (PROMPTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
CLOSING_ROLES = {
    EMPTY: (),
    PROMPTED: (USER, ASSISTANT),
    ASKED: (ASSISTANT,),
    ANSWERED: (),
}
"""The turns to append to complete a conversation, keyed by its final state."""

# A turn's kind is twice the 1-based index of its role's initial (0 for unknown roles), plus 1 if
# it is truncated. Turns that must be deleted have ``INVALID_KIND``.
ROLE_INITIALS = "sua"
INVALID_KIND = 2 * (len(ROLE_INITIALS) + 1)
NUM_KINDS = INVALID_KIND + 1


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation. Keeping a turn is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1
    """The penalty for a truncated turn that is not deleted."""

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Edits must cost at least 1, and a truncated turn at least 0"
            )


class EditOperation(NamedTuple):
    """The edit applied to a single turn."""

    inserted: str | None
    """The role of the empty turn inserted before this one, if any."""
    edit: str
    given_role: str | None
    cost: int
    """Excludes the cost of the inserted turn."""
    next_state: int


def _get_expected_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after that turn."""
    role = ASSISTANT if state == ASKED else USER
    return role, _TRANSITIONS[state, role[0]]


def _iter_candidate_edits(
    kind: int, state: int, edit_costs: EditCosts
) -> Iterator[EditOperation]:
    """Yield candidate edits in order of their edit codes: D, IK, IR, K, R.

    Consecutive insertions reach no new state, and an insertion before a deletion is equivalent to
    one after it, so both are skipped.
    """
    yield EditOperation(None, "D", None, edit_costs.delete, state)
    if kind == INVALID_KIND:
        return
    role_initial = f"?{ROLE_INITIALS}"[kind // 2]
    penalty = kind % 2 * edit_costs.truncated
    for inserted_role, from_state in (_get_expected_turn(state), (None, state)):
        if (from_state, role_initial) in _TRANSITIONS:
            yield EditOperation(
                inserted_role,
                "K",
                None,
                penalty,
                _TRANSITIONS[from_state, role_initial],
            )
        role, next_state = _get_expected_turn(from_state)
        yield EditOperation(
            inserted_role, "R", role, edit_costs.rerole + penalty, next_state
        )


class Trellis:
    """Lookup tables for the recurrence. Vector 0 is the cost vector at the end of a conversation.

    A *context* is a turn's kind paired with the cost vector of the remaining turns, indexed as
    ``vector * NUM_KINDS + kind``.
    """

    def __init__(self, edit_costs: EditCosts) -> None:
        self._prices = edit_costs
        self._vectors = [
            tuple(edit_costs.insert * len(CLOSING_ROLES[state]) for state in STATES)
        ]
        self.backward: list[list[int]] = []
        """The vector id before a turn, indexed by the vector id after it and the turn's kind."""
        while len(self.backward) < len(self._vectors):
            next_costs = self._vectors[len(self.backward)]
            self.backward.append(
                [self._number_before(next_costs, kind) for kind in range(NUM_KINDS)]
            )

        contexts = list(product(self._vectors, range(NUM_KINDS)))
        self.moves = [
            [
                self._cheapest(next_costs, kind, state)[1]
                for next_costs, kind in contexts
            ]
            for state in STATES
        ]
        """The minimum-cost edit, indexed by state and context. Ties go to the first candidate."""
        self.forward = [[edit.next_state for edit in edits] for edits in self.moves]

    def _cheapest(
        self, next_costs: tuple[int, ...], kind: int, state: int
    ) -> tuple[int, EditOperation]:
        def total_cost(edit: EditOperation) -> int:
            return (
                bool(edit.inserted) * self._prices.insert
                + edit.cost
                + next_costs[edit.next_state]
            )

        best_edit = min(
            _iter_candidate_edits(kind, state, self._prices), key=total_cost
        )
        return total_cost(best_edit), best_edit

    def _number_before(self, next_costs: tuple[int, ...], kind: int) -> int:
        costs = [self._cheapest(next_costs, kind, state)[0] for state in STATES]
        normalized_costs = tuple(cost - min(costs) for cost in costs)
        if normalized_costs not in self._vectors:
            self._vectors.append(normalized_costs)
        return self._vectors.index(normalized_costs)
