"""Find the minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``, using the Four Russians method.

Each row has a cost vector: the minimum cost of finishing from each of the grammar's four states before that row. After
subtracting the vector's minimum, only a few dozen distinct vectors are possible. The transition for each vector is
therefore precomputed for every possible block of rows, and a conversation is processed backward with one lookup per
block (Arlazarov et al., 1970; Masek and Paterson, 1980). Block lookups cannot break ties, so the traceback expands each
block backward into per-row vectors and, at each step, picks the alphabetically first edit code that is still optimal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

# A row's symbol is the index of its role's initial in this string, or OTHER. Truncated rows add TRUNCATED to it.
ROLE_INITIALS = "sua"
OTHER, TRUNCATED, MUST_GO = 3, 4, 8
_SYMBOLS = range(MUST_GO + 1)

START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
# The expected role and next state for each state. Only START also accepts a system turn.
EXPECTED_ROLES = ("user", "user", "assistant", "user")
_NEXT_STATE = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)
_INSERTS_TO_FINISH = (0, 2, 1, 0)
# Id of the cost vector after a conversation's last row.
END = 0

CostVector = tuple[int, ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free, but a truncated row incurs a penalty unless it is deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost at least 1, and a truncated row at least 0."
            )


class BlockTables:
    """Lookup tables from a block of ``length`` symbols and its exit vector to its entry vector and added cost."""

    def __init__(self, costs: EditCosts = EditCosts(), length: int = 4):
        self.costs, self.length = costs, length
        self.vectors: list[CostVector] = [
            tuple(costs.insert * n_inserts for n_inserts in _INSERTS_TO_FINISH)
        ]
        vector_ids = {self.vectors[END]: END}
        transitions = []
        for exit_costs in self.vectors:
            for symbol in _SYMBOLS:
                totals = self._costs_before(symbol, exit_costs)
                entry_costs = tuple(total - min(totals) for total in totals)
                if entry_costs not in vector_ids:
                    vector_ids[entry_costs] = len(self.vectors)
                    self.vectors.append(entry_costs)
                transitions.append((vector_ids[entry_costs], min(totals)))
        self._row_vector, row_cost = (
            np.array(transitions, np.int32).reshape(len(self.vectors), -1, 2).T
        )

        self._block_vector = self._row_vector
        self._block_cost = row_cost
        for _ in range(length - 1):
            self._block_cost = (
                row_cost[:, self._block_vector] + self._block_cost
            ).reshape(-1, len(self.vectors))
            self._block_vector = self._row_vector[:, self._block_vector].reshape(
                -1, len(self.vectors)
            )
        self._numbers = {
            block: block_id
            for block_id, block in enumerate(product(_SYMBOLS, repeat=length))
        }
        self._expanded: dict[tuple, tuple[str, str, int]] = {}

    def trace(
        self, symbols: Sequence[int], vector: int, state: int, is_last: bool
    ) -> tuple[int, str, str]:
        """Return the cost and edit codes for rows that start in ``state`` and are followed by ``vector``.

        The third return value holds, for each edit, the initial of the role that a rerole or insertion would assign.
        """
        blocks = self._blocks(symbols)
        vector_stack = [vector]
        cost = 0
        for block in reversed(blocks):
            cost += self._block_cost.item(self._numbers[block], vector_stack[-1])
            vector_stack.append(
                self._block_vector.item(self._numbers[block], vector_stack[-1])
            )
        cost += self.vectors[vector_stack.pop()][state]

        edits, roles = [], []
        for block in blocks:
            block_edits, block_roles, state = self._expand(
                block, vector_stack.pop(), state
            )
            edits.append(block_edits)
            roles.append(block_roles)
        if is_last:
            edits.append("I" * _INSERTS_TO_FINISH[state])
            roles.append("ua"[2 - _INSERTS_TO_FINISH[state] :])
        else:
            cost -= self.vectors[vector][state]
        padding = -len(symbols) % self.length
        return (
            cost - padding * self.costs.delete,
            "".join(edits)[padding:],
            "".join(roles)[padding:],
        )

    def effect(self, symbols: Sequence[int]) -> np.ndarray:
        """Build the rows' transition table, mapping every (exit vector, entry state) to (entry vector, exit state).

        Both pairs are encoded as ``4 * vector + state``. Vectors converge quickly, and then need one lookup per block.
        """
        vector_ids = np.arange(len(self.vectors))
        exit_states = np.tile(np.array(_STATES), (len(vector_ids), 1))
        for block in reversed(self._blocks(symbols)):
            unique_ids, inverse = np.unique(vector_ids, return_inverse=True)
            next_states = [
                [self._expand(block, vector, state)[2] for state in _STATES]
                for vector in unique_ids.tolist()
            ]
            exit_states = np.take_along_axis(
                exit_states, np.array(next_states)[inverse], axis=1
            )
            vector_ids = self._block_vector[self._numbers[block], vector_ids]
        return (len(_STATES) * vector_ids[:, None] + exit_states).ravel()

    def _blocks(self, symbols: Sequence[int]) -> list[tuple[int, ...]]:
        # Pad the first block with forced deletions, which change neither the vector nor the state.
        padded = (MUST_GO,) * (-len(symbols) % self.length) + tuple(symbols)
        return [
            padded[start : start + self.length]
            for start in range(0, len(padded), self.length)
        ]

    def _moves(
        self, symbol: int, state: int, exit_costs: CostVector
    ) -> Iterator[tuple[int, str, int]]:
        """Yield (minimum remaining cost, edit code, next state) for each edit that consumes the row."""
        yield self.costs.delete + exit_costs[state], "D", state
        if symbol != MUST_GO:
            is_truncated, role = divmod(symbol, TRUNCATED)
            penalty = is_truncated * self.costs.truncated
            initial = ROLE_INITIALS[role : role + 1]
            yield penalty + self.costs.rerole + exit_costs[
                _NEXT_STATE[state]
            ], "R", _NEXT_STATE[state]
            if initial == EXPECTED_ROLES[state][0]:
                yield penalty + exit_costs[_NEXT_STATE[state]], "K", _NEXT_STATE[state]
            elif initial == "s" and state == START:
                yield penalty + exit_costs[_AFTER_SYSTEM], "K", _AFTER_SYSTEM

    def _costs_before(self, symbol: int, exit_costs: CostVector) -> list[int]:
        totals = [min(self._moves(symbol, state, exit_costs))[0] for state in _STATES]
        # Two passes suffice: a third consecutive insertion would return to the state reached by the first.
        for _ in range(2):
            totals = [
                min(totals[state], self.costs.insert + totals[_NEXT_STATE[state]])
                for state in _STATES
            ]
        return totals

    def _expand(
        self, block: tuple[int, ...], vector: int, state: int
    ) -> tuple[str, str, int]:
        """Return a block's edit codes, the expected role at each edit, and the exit state. Results are cached."""
        if (key := (block, vector, state)) not in self._expanded:
            vector_stack, edits, roles = [vector], "", ""
            for symbol in block[:0:-1]:
                vector_stack.append(self._row_vector.item(symbol, vector_stack[-1]))
            for symbol in block:
                exit_costs = self.vectors[vector_stack.pop()]
                edit = "I"
                entry_costs = self._costs_before(symbol, exit_costs)
                while edit == "I":
                    roles += EXPECTED_ROLES[state][0]
                    insertion = (
                        self.costs.insert + entry_costs[_NEXT_STATE[state]],
                        "I",
                        _NEXT_STATE[state],
                    )
                    _, edit, state = min(
                        insertion, *self._moves(symbol, state, exit_costs)
                    )
                    edits += edit
            self._expanded[key] = edits, roles, state
        return self._expanded[key]


def chain_effects(effects: Sequence[Sequence[int]]) -> np.ndarray:
    """Compose the ``BlockTables.effect`` tables of consecutive row segments into a single table."""
    *preceding, combined = np.array(effects)
    for effect in reversed(preceding):
        boundary_vectors, exit_states = np.divmod(
            combined.reshape(-1, len(_STATES)), len(_STATES)
        )
        vectors, states = np.divmod(
            effect.reshape(-1, len(_STATES))[boundary_vectors[:, 0]], len(_STATES)
        )
        combined = (
            len(_STATES) * vectors + np.take_along_axis(exit_states, states, axis=1)
        ).ravel()
    return combined


def surroundings(
    effects: Sequence[Sequence[int]], vector: int, state: int
) -> list[tuple[int, int]]:
    """Return the (exit vector, entry state) of each consecutive row segment, given those of the whole sequence."""
    vector_stack, boundaries = [vector], []
    for effect in effects[:0:-1]:
        vector_stack.append(effect[len(_STATES) * vector_stack[-1]] // len(_STATES))
    for effect in effects:
        boundaries.append((vector_stack[-1], state))
        state = effect[len(_STATES) * vector_stack.pop() + state] % len(_STATES)
    return boundaries
