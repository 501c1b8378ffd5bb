"""Minimum-cost repair of a chat's role sequence using generalised LR (GLR) parsing.

With ``s``, ``u`` and ``a`` for system, user and assistant, the grammar is::

    chat  -> (empty) | pairs | s pairs
    pairs -> u a | pairs u a

The parser tries every edit at every turn, using a graph-structured stack (Tomita, 1985). Stacks
with the same top state parse the remaining input identically, so they share a node and only the
script with the lowest ``(cost, audit)`` is kept. The work is therefore linear in the turn count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"

# Roles that an edit can assign to a turn.
NEW_ROLES = {"u": "user", "a": "assistant"}

# Condition codes that describe a turn's text to the parser.
SOUND, TRUNCATED, UNUSABLE = ".tx"

# The grammar's LR(0) automaton. States are named after the symbols consumed.
START, S, U, UA, PAIRS, S_PAIRS, PAIRS_U, PAIRS_UA, ACCEPTED = range(9)
SHIFTS = {
    (START, "s"): S,
    (START, "u"): U,
    (S, "u"): U,
    (U, "a"): UA,
    (PAIRS, "u"): PAIRS_U,
    (S_PAIRS, "u"): PAIRS_U,
    (PAIRS_U, "a"): PAIRS_UA,
}
REDUCED_SYMBOLS = {UA: 2, PAIRS_UA: 3}
AFTER_PAIRS = {START: PAIRS, S: S_PAIRS}
COMPLETE = {START, PAIRS, S_PAIRS}

# The initial stack for each possible entry state of a chat chunk.
ENTRY_STACKS = [
    [START],
    [START, S],
    [START, U],
    [START, PAIRS],
    [START, S, S_PAIRS],
    [START, PAIRS, PAIRS_U],
]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, and the penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError("An insertion must cost something, and no edit may pay.")


class EditScript(NamedTuple):
    """A sequence of one-letter edit codes and the role each produces (``-`` for a deletion)."""

    cost: int = 0
    audit: str = ""
    roles: str = ""

    def then(self, cost: int, edit: str, role: str) -> EditScript:
        return EditScript(self.cost + cost, self.audit + edit, self.roles + role)


class Transition(NamedTuple):
    """The minimum-cost edit script for a chat chunk between an entry state and an exit state."""

    audit: str
    roles: str
    cost: int
    entry: int
    exit: int


@dataclass
class _StackNode:
    """A parser state in the stack graph, with its parent node and edit script per entry state."""

    state: int
    links: dict[int, tuple[_StackNode | None, EditScript]] = field(default_factory=dict)


class _StackFrontier(dict[int, _StackNode]):
    """The top stack nodes at the current input position, keyed by state."""

    def stacks(self) -> list[tuple[_StackNode, int, EditScript]]:
        return [
            (top, entry, link[1])
            for top in self.values()
            for entry, link in top.links.items()
        ]

    def merge(
        self, state: int, parent: _StackNode | None, entry: int, script: EditScript
    ) -> bool:
        """Push a state unless an equal or better script already reaches it; return True if pushed."""
        links = self.setdefault(state, _StackNode(state)).links
        improved = entry not in links or script < links[entry][1]
        if improved:
            links[entry] = parent, script
        return improved

    def shift(self, top: _StackNode, entry: int, script: EditScript) -> bool:
        """Shift the script's last role onto a stack, and reduce if it completes a pair."""
        state = SHIFTS.get((top.state, script.roles[-1]))
        if state in REDUCED_SYMBOLS:
            for _ in range(REDUCED_SYMBOLS[state] - 1):
                top = top.links[entry][0]
            state = AFTER_PAIRS[top.state]
        return state is not None and self.merge(state, top, entry, script)

    def insert(self, cost: int) -> None:
        """Add all stacks reachable by inserting turns."""
        improved = True
        while improved:
            improved = False
            for top, entry, script in self.stacks():
                for role in NEW_ROLES:
                    improved |= self.shift(top, entry, script.then(cost, INSERT, role))

    def after(self, role_code: str, condition: str, costs: EditCosts) -> _StackFrontier:
        """Return the frontier after deleting a turn, keeping it or reassigning its role."""
        frontier = _StackFrontier()
        penalty = costs.truncated * (condition == TRUNCATED)
        for top, entry, script in self.stacks():
            delete_script = script.then(costs.delete, DELETE, "-")
            frontier.merge(top.state, top.links[entry][0], entry, delete_script)
            if condition != UNUSABLE:
                frontier.shift(top, entry, script.then(penalty, KEEP, role_code))
                for role in NEW_ROLES:
                    frontier.shift(
                        top, entry, script.then(costs.rerole + penalty, REROLE, role)
                    )
        return frontier


def passages(
    initials: str, conditions: str, opens: bool, ends: bool, costs: EditCosts
) -> list[Transition]:
    """Return a chat chunk's minimum-cost transition for each reachable (entry, exit) state pair.

    ``opens`` and ``ends`` mark the first and last chunk of the chat; a chunk can be both.
    """
    frontier = _StackFrontier()
    for *lower_states, entry in ENTRY_STACKS[:1] if opens else ENTRY_STACKS:
        parent = None
        for state in lower_states:
            parent = _StackNode(state, {entry: (parent, EditScript())})
        frontier.merge(entry, parent, entry, EditScript())
    for role_code, condition in zip(initials, conditions, strict=True):
        frontier.insert(costs.insert)
        frontier = frontier.after(role_code, condition, costs)
    if ends:
        frontier.insert(costs.insert)
        stacks, frontier = frontier.stacks(), _StackFrontier()
        for top, entry, script in stacks:
            if top.state in COMPLETE:
                frontier.merge(ACCEPTED, None, entry, script)
    return [
        Transition(script.audit, script.roles, script.cost, entry, top.state)
        for top, entry, script in frontier.stacks()
    ]


def find_min_cost_path(chunks: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Select one transition per chunk to minimise the overall ``(cost, audit)``.

    Insertions attach to the following turn, so none of a chunk's audit strings is a prefix of
    another. Ties are therefore broken by the first chunk in which two paths differ.
    """
    remaining_cost, best_by_chunk = {ACCEPTED: 0}, []
    for transitions in reversed(chunks):
        best: dict[int, tuple[float, Transition]] = {}
        for transition in transitions:
            candidate = (
                transition.cost + remaining_cost.get(transition.exit, math.inf),
                transition,
            )
            best[transition.entry] = min(
                best.get(transition.entry, candidate), candidate
            )
        remaining_cost = {entry: cost for entry, (cost, _) in best.items()}
        best_by_chunk.append(best)
    path, state = [], START
    for best in reversed(best_by_chunk):
        path.append(best[state][1])
        state = path[-1].exit
    return path
