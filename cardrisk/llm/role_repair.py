"""State machine of valid role transitions and minimum-cost repair of a conversation's roles.

The state is the role of the previous turn. Each turn transitions to its assigned role, at a cost
that depends only on the two states and the turn's original role. A turn can therefore be
represented as a small cost matrix, and a sequence of turns as the min-plus product of its matrices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np

START, SYSTEM, USER, ASSISTANT, TOOL = STATES = range(5)
ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant", TOOL: "tool"}
UNKNOWN = START

# Valid next roles for each state. A conversation must end with an assistant turn.
ALLOWED_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
FINAL_ROLE = ASSISTANT


@dataclass(frozen=True)
class RepairCosts:
    """Costs of merging a turn into the previous one, inserting an empty turn or changing a role.

    Assigning a role to a turn whose role is unknown costs ``assign``. Turns can only be relabelled
    as user or assistant.
    """

    merge: int = 2
    insert: int = 3
    relabel: int = 5
    assign: int = 1

    @cached_property
    def matrices(self) -> np.ndarray:
        """Transition costs, indexed by original role, previous state and assigned role."""
        costs = np.full((len(STATES),) * 3, np.inf)
        for original in STATES:
            for assigned in {USER, ASSISTANT, original} - {UNKNOWN}:
                label_cost = (
                    0
                    if assigned == original
                    else self.assign if original == UNKNOWN else self.relabel
                )
                costs[original, :, assigned] = [
                    label_cost + self._step(state, assigned) for state in STATES
                ]
        return costs

    def merges(self, state: int, role: int) -> bool:
        """Return whether a turn with this role is merged into the previous turn."""
        return state == role and self.merge <= self._insertions(state, role)

    def _step(self, state: int, role: int) -> float:
        return self.merge if self.merges(state, role) else self._insertions(state, role)

    def _insertions(self, state: int, role: int) -> float:
        return (
            self.insert * len(FILLER_TURNS[state, role])
            if (state, role) in FILLER_TURNS
            else np.inf
        )


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum cost of consecutive transitions, indexed by entry and exit state."""
    return reduce(lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), matrices)


def find_min_cost_path(
    matrices: Sequence[np.ndarray], entry_state: int, exit_costs: np.ndarray
) -> list[int]:
    """Return the minimum-cost state sequence, including the entry state. Lower states win ties."""
    min_costs = np.where(np.array(STATES) == entry_state, 0, np.inf)
    backpointers = []
    for matrix in matrices:
        path_costs = min_costs[:, None] + matrix
        backpointers.append(path_costs.argmin(axis=0))
        min_costs = path_costs.min(axis=0)
    states = [int((min_costs + exit_costs).argmin())]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return states[::-1]


def exit_costs(required_state: int | None, costs: RepairCosts) -> np.ndarray:
    """Return each state's exit cost, given a required state or ``None`` to end the conversation."""
    if required_state is None:
        return np.array(
            [costs.insert * len(get_closing_turns(state)) for state in STATES]
        )
    return np.where(np.array(STATES) == required_state, 0, np.inf)


def get_closing_turns(state: int) -> tuple[int, ...]:
    """Return the roles of the empty turns needed to end a conversation in a valid state."""
    return () if state == FINAL_ROLE else (*FILLER_TURNS[state, FINAL_ROLE], FINAL_ROLE)


def _compute_filler_turns() -> dict[tuple[int, int], tuple[int, ...]]:
    """Find the fewest filler turns between each state and role, using breadth-first search."""
    filler_turns = {}
    for state in STATES:
        paths = [(role,) for role in ALLOWED_TRANSITIONS[state]]
        for *fillers, role in paths:
            if (state, role) not in filler_turns:
                filler_turns[state, role] = tuple(fillers)
                paths += [
                    (*fillers, role, next_role)
                    for next_role in ALLOWED_TRANSITIONS[role]
                ]
    return filler_turns


FILLER_TURNS = _compute_filler_turns()
