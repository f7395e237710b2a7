"""Minimum-cost repair of chat role sequences, solved as a shortest path through a state machine.

The state is the role of the previous message. Each turn is a weighted transition, represented as a
small cost matrix, and a sequence of turns is the min-plus product of their matrices.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

START_STATE = 0


class Move(NamedTuple):
    """An edit that merges a turn into the last message, or appends it after any empty messages."""

    cost: float
    merges: bool
    inserted: tuple[str, ...]


_NO_MOVE = Move(math.inf, False, ())


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions (None is the start state), valid final roles, and edit costs.

    Every relabelled turn incurs the relabel cost, even if it is then merged. Only unknown roles are
    relabelled at no cost, since there is nothing to preserve.
    """

    follows: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=lambda: {
            None: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    ends: tuple[str, ...] = ("assistant",)
    merge_cost: int = 1
    insert_cost: int = 2
    relabel_cost: int = 4

    @cached_property
    def states(self) -> list[str | None]:
        """The start state, followed by the roles."""
        return [
            None,
            *dict.fromkeys(role for roles in self.follows.values() for role in roles),
        ]

    @cached_property
    def moves(self) -> list[list[Move]]:
        """The minimum-cost moves, indexed by previous state and assigned role."""
        return [
            [self._move(prev_role, role) for role in self.states]
            for prev_role in self.states
        ]

    @cached_property
    def endings(self) -> list[Move]:
        """The fewest empty messages to insert to reach a valid final role from each state."""
        return [
            self._inserting(
                [()] if state in self.ends else self._routes(state, self.ends)
            )
            for state in self.states
        ]

    @cached_property
    def ending_costs(self) -> np.ndarray:
        return np.array([ending.cost for ending in self.endings])

    def step_costs(self, role: str | None) -> np.ndarray:
        """Return the cost matrix for a turn with ``role``, indexed by previous and next state."""
        return self._step_costs.get(role, self._step_costs[None])

    def run_costs(self, roles: Sequence[str | None]) -> np.ndarray:
        """Return the minimum costs of a sequence of turns, indexed by start and end state."""
        cost_matrices = map(self.step_costs, roles)
        return reduce(
            lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), cost_matrices
        )

    @cached_property
    def _step_costs(self) -> dict[str | None, np.ndarray]:
        move_costs = np.array([[move.cost for move in row] for row in self.moves])
        return {
            role: move_costs
            + [
                self.relabel_cost * (role not in (None, target))
                for target in self.states
            ]
            for role in self.states
        }

    def _routes(
        self, prev_role: str | None, targets: Sequence[str | None]
    ) -> list[tuple[str, ...]]:
        """Return a shortest valid role sequence after ``prev_role`` for each reachable target."""
        paths = [(role,) for role in self.follows.get(prev_role, ())]
        for path in paths:
            visited = {known_path[-1] for known_path in paths}
            paths += [
                (*path, neighbor)
                for neighbor in self.follows.get(path[-1], ())
                if neighbor not in visited
            ]
        return [path for path in paths if path[-1] in targets]

    def _inserting(self, candidates: list[tuple[str, ...]]) -> Move:
        moves = (
            Move(self.insert_cost * len(roles), False, roles) for roles in candidates
        )
        return min(moves, default=_NO_MOVE)

    def _move(self, prev_role: str | None, role: str | None) -> Move:
        merge_move = (
            Move(self.merge_cost, True, ()) if role and role == prev_role else _NO_MOVE
        )
        return min(
            merge_move,
            self._inserting([path[:-1] for path in self._routes(prev_role, [role])]),
        )


def find_min_cost_path(
    cost_matrices: Sequence[np.ndarray], start_state: int, end_costs: np.ndarray
) -> list[int]:
    """Return the states on the minimum-cost path, including endpoints; ties go to lower states."""
    costs = np.where(np.arange(len(end_costs)) == start_state, 0, math.inf)
    backpointers = []
    for matrix in cost_matrices:
        candidate_costs = costs[:, None] + matrix
        backpointers.append(candidate_costs.argmin(axis=0))
        costs = candidate_costs.min(axis=0)
    states = [int((costs + end_costs).argmin())]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return states[::-1]
