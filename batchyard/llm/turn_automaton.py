"""Valid conversation role transitions, and minimum-cost repair of invalid role sequences."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START_STATE = "start"
# Allowed role transitions, and the roles that may end a conversation.
ROLE_TRANSITIONS = {
    START_STATE: ("user", "system"),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "system": ("user",),
    "tool": ("assistant",),
}
FINAL_ROLES = ("assistant",)


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation. The defaults favour those that best preserve meaning."""

    guess: float = 1
    """Inferring the role of a turn whose role is unknown."""
    merge: float = 2
    """Appending a turn to the previous message of the same role."""
    insertion: float = 4
    """Inserting an empty message."""
    relabel: float = 6
    """Changing a turn's role."""
    mixed_merge: float = 10
    """Appending a turn to the previous message although their roles differ."""


class RepairStep(NamedTuple):
    """Repair for one turn: empty messages to insert before it, its role, and whether to merge."""

    cost: float
    inserted: tuple[str, ...] = ()
    role: str = START_STATE
    merges: bool = False


class TurnAutomaton:
    """State machine over conversation turns, where the state is the last message's role."""

    def __init__(
        self,
        transitions: Mapping[str, Sequence[str]] = ROLE_TRANSITIONS,
        final_roles: Sequence[str] = FINAL_ROLES,
        costs: RepairCosts = RepairCosts(),
    ):
        self.states = list(transitions)
        self.roles = [state for state in self.states if state != START_STATE]
        self._costs = costs
        self._paths = {
            state: _find_shortest_paths(transitions, state) for state in self.states
        }
        self._endings: dict[str, tuple[str, ...]] = dict.fromkeys(final_roles, ())
        for state, paths in self._paths.items():
            candidates = [(*paths[role], role) for role in final_roles if role in paths]
            if (
                self._endings.setdefault(state, min(candidates, key=len, default=None))
                is None
            ):
                raise ValueError(f"no conversation can end after {state!r}")
        self._steps = {
            role: [
                [self._step(source, role, target) for source in self.states]
                for target in self.states
            ]
            for role in (*self.roles, None)
        }

    def ending(self, state: str) -> RepairStep:
        """Return the step that completes a conversation from ``state`` with empty messages."""
        inserted = self._endings[state]
        return RepairStep(self._costs.insertion * len(inserted), inserted)

    def cheapest_end(self, costs: Sequence[float]) -> int:
        """Return the index of the state with the lowest sum of path cost and completion cost."""
        totals = [
            cost + self.ending(state).cost for state, cost in zip(self.states, costs)
        ]
        return totals.index(min(totals))

    def costs_through(self, observed_roles: Sequence[str | None]) -> list[list[float]]:
        """Return the minimum repair cost of these turns for each pair of start and end states."""
        return [
            self._forward(observed_roles, start_state)[0] for start_state in self.states
        ]

    def repair(
        self,
        observed_roles: Sequence[str | None],
        start_state: str = START_STATE,
        end_state: str | None = None,
    ) -> list[RepairStep]:
        """Return the minimum-cost repair steps (Viterbi path). A role of None means unknown.

        The path ends in ``end_state`` if given, otherwise in the state with the lowest total cost
        including completion. Ties are broken in favour of the states listed first.
        """
        costs, backpointers = self._forward(observed_roles, start_state)
        state_idx = (
            self.cheapest_end(costs)
            if end_state is None
            else self.states.index(end_state)
        )
        steps = []
        for role, predecessors in zip(reversed(observed_roles), reversed(backpointers)):
            steps.append(self._steps[role][state_idx][predecessors[state_idx]])
            state_idx = predecessors[state_idx]
        return steps[::-1]

    def _forward(
        self, observed_roles: Sequence[str | None], start_state: str
    ) -> tuple[list[float], list[list]]:
        costs = [0.0 if state == start_state else math.inf for state in self.states]
        backpointers = []
        for role in observed_roles:
            candidate_costs = [
                [cost + step.cost for cost, step in zip(costs, incoming_steps)]
                for incoming_steps in self._steps[role]
            ]
            costs = list(map(min, candidate_costs))
            backpointers.append(list(map(list.index, candidate_costs, costs)))
        return costs, backpointers

    def _step(self, source: str, observed_role: str | None, target: str) -> RepairStep:
        costs = self._costs
        candidates = [RepairStep(math.inf)]
        if (inserted := self._paths[source].get(target)) is not None:
            label_cost = (
                0
                if observed_role == target
                else costs.guess if observed_role is None else costs.relabel
            )
            candidates.append(
                RepairStep(
                    label_cost + costs.insertion * len(inserted), inserted, target
                )
            )
        if source == target != START_STATE:
            candidates.append(
                RepairStep(
                    costs.merge if observed_role == target else costs.mixed_merge,
                    (),
                    target,
                    True,
                )
            )
        return min(candidates)


def _find_shortest_paths(
    transitions: Mapping[str, Sequence[str]], source: str
) -> dict[str, tuple]:
    """Map each role reachable from ``source`` to the intermediate roles on its shortest path."""
    paths: dict[str, tuple] = dict.fromkeys(transitions[source], ())
    queue = list(paths)
    for role in queue:
        for next_role in transitions[role]:
            if next_role not in paths:
                paths[next_role] = (*paths[role], role)
                queue.append(next_role)
    return paths
