"""Compile regular expressions to minimal byte-level DFAs stored as transition tables.

Patterns must be ASCII and may use literals, character classes, alternation, groups, greedy quantifiers and the (?i)
flag. Anchors, lookarounds, lazy quantifiers and backreferences are rejected.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from re import _parser as syntax

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it prevents matches from spanning adjacent texts.
SEPARATOR = 0xFF

_TEXT_BYTES = frozenset(range(SEPARATOR))
_ESCAPES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}
_MAX_STATES = 2**16
_LANE_BYTES = 1000


@dataclass(frozen=True)
class Automaton:
    """A DFA where `moves[state, byte]` is the next state and `accepts[state, pattern]` flags the matched patterns."""

    moves: np.ndarray
    accepts: np.ndarray
    start: int

    def match_ends(self, data: bytes, position: int) -> Iterator[int]:
        """Yield the end of each match starting at `position`, shortest first. Needs an anchored single-pattern DFA."""
        transitions = self.moves.data
        accepts = self.accepts.data
        state = self.start
        dead_state = transitions[self.start, SEPARATOR]
        while state != dead_state:
            if accepts[state, 0]:
                yield position
            state = (
                transitions[state, data[position]]
                if position < len(data)
                else dead_state
            )
            position += 1

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes that run speculatively in lockstep, each from the start state. Each lane is then
        rescanned from the previous lane's actual final state until it converges with the speculative run.
        """
        padded = np.pad(data, (0, -len(data) % _LANE_BYTES), constant_values=SEPARATOR)
        bytes_by_step = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        states = np.empty(bytes_by_step.shape, np.uint16)
        lane_states = np.full(bytes_by_step.shape[1], self.start, np.uint16)
        for step, step_bytes in enumerate(bytes_by_step):
            lane_states = states[step] = self.moves.take(
                (lane_states.astype(np.intp) << 8) | step_bytes
            )
        states = np.ascontiguousarray(states.T).reshape(-1)

        transitions = self.moves.data
        state_view = states.data
        byte_view = padded.data
        size = len(data)
        for pos in range(_LANE_BYTES, size, _LANE_BYTES):
            while (
                pos < size
                and (state := transitions[state_view[pos - 1], byte_view[pos]])
                != state_view[pos]
            ):
                state_view[pos] = state
                pos += 1
        return states[:size]


def anchored(pattern: str) -> Automaton:
    """Compile a DFA that accepts exactly the matches of `pattern`, anchored at the first input byte."""
    return _minimise(*_determinise(_Nfa([pattern], backwards=False), anywhere=False))


def compile_reverse_dfa(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that, run over reversed text, accepts a pattern at every byte where one of its matches starts."""
    return _minimise(*_determinise(_Nfa(patterns, backwards=True), anywhere=True))


class _Nfa:
    """An NFA built with Thompson's construction. State 0 is the start state for all patterns."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self._backwards = backwards
        self.free_moves: list[list[int]] = [[]]
        self.byte_moves: dict[int, tuple[frozenset[int], int]] = {}
        trees = [syntax.parse(pattern.encode("ascii")) for pattern in patterns]
        self.finals = [
            self._sequence(tree, self._state(0), tree.state.flags) for tree in trees
        ]

    def closure(self, *states: int) -> frozenset[int]:
        """Return the epsilon closure of `states`."""
        visited, stack = set(states), list(states)
        while stack:
            unvisited = set(self.free_moves[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return frozenset(visited)

    def _state(self, *sources: int) -> int:
        for source in sources:
            self.free_moves[source].append(len(self.free_moves))
        self.free_moves.append([])
        return len(self.free_moves) - 1

    def _sequence(self, nodes, state: int, flags: int) -> int:
        for opcode, operand in list(nodes)[:: -1 if self._backwards else 1]:
            state = self._item(opcode, operand, state, flags)
        return state

    def _item(self, opcode, operand, state: int, flags: int) -> int:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, nodes = operand
            return self._sequence(nodes, state, (flags | add_flags) & ~del_flags)
        if opcode is syntax.BRANCH:
            return self._state(
                *[self._sequence(nodes, state, flags) for nodes in operand[1]]
            )
        if opcode is syntax.MAX_REPEAT:
            return self._repeat(*operand, state, flags)
        source, target = self._state(state), self._state()
        self.byte_moves[source] = _matched_bytes(opcode, operand, flags), target
        return target

    def _repeat(
        self, min_count: int, max_count: int, nodes, state: int, flags: int
    ) -> int:
        for _ in range(min_count):
            state = self._sequence(nodes, state, flags)
        if max_count is syntax.MAXREPEAT:
            loop_state = self._state(state)
            self.free_moves[self._sequence(nodes, loop_state, flags)].append(loop_state)
            return self._state(loop_state)
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self._sequence(nodes, exit_states[-1], flags))
        return self._state(*exit_states)


def _matched_bytes(opcode, operand, flags: int) -> frozenset[int]:
    if opcode is syntax.ANY:
        return _TEXT_BYTES if flags & re.DOTALL else _TEXT_BYTES - {ord("\n")}
    if opcode is syntax.NOT_LITERAL:
        return _TEXT_BYTES - _matched_bytes(syntax.LITERAL, operand, flags)
    if opcode is syntax.IN and operand[0][0] is syntax.NEGATE:
        return _TEXT_BYTES - _matched_bytes(opcode, operand[1:], flags)
    if opcode is syntax.IN:
        return frozenset().union(
            *(_matched_bytes(*member, flags) for member in operand)
        )
    if opcode is syntax.CATEGORY:
        charset = b"".join(re.findall(_ESCAPES[operand], bytes(range(SEPARATOR))))
    elif opcode is syntax.RANGE:
        charset = bytes(range(operand[0], operand[1] + 1))
    elif opcode is syntax.LITERAL:
        charset = bytes([operand])
    else:
        raise ValueError(f"a finite automaton cannot express {opcode}")
    return _TEXT_BYTES.intersection(
        charset + charset.swapcase() if flags & re.IGNORECASE else charset
    )


def _determinise(
    nfa: _Nfa, anywhere: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the subset construction over byte equivalence classes and return (transitions, accepts, byte_classes)."""
    byte_signatures = [
        [byte in charset for charset, _ in nfa.byte_moves.values()]
        for byte in range(256)
    ]
    representatives, byte_classes = _group_equal_rows(np.array(byte_signatures))
    closure = cache(nfa.closure)
    subsets = [closure(0)]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        edges = [nfa.byte_moves[state] for state in subset if state in nfa.byte_moves]
        transitions.append([])
        for byte in representatives.tolist():
            next_subset = closure(
                *[target for charset, target in edges if byte in charset],
                *[0] * anywhere,
            )
            if next_subset not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            transitions[-1].append(state_ids[next_subset])
        if len(subsets) > _MAX_STATES:
            raise ValueError(
                f"the patterns need over {_MAX_STATES} states; use fewer counted repeats"
            )
    accepts = [[final in subset for final in nfa.finals] for subset in subsets]
    return np.array(transitions), np.array(accepts, bool), byte_classes


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray, byte_classes: np.ndarray
) -> Automaton:
    """Minimise a DFA with Moore's algorithm, splitting state groups until each agrees on acceptance and transitions."""
    groups = np.zeros(len(transitions), np.int64)
    n_groups = 0
    while True:
        representatives, groups = _group_equal_rows(
            np.column_stack([groups, accepts, groups[transitions]])
        )
        if len(representatives) == n_groups:
            table = np.ascontiguousarray(
                groups[transitions[representatives]][:, byte_classes], np.uint16
            )
            return Automaton(table, accepts[representatives], int(groups[0]))
        n_groups = len(representatives)


def _group_equal_rows(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group identical rows and return the index of each group's first row and the group id of each row."""
    first_index_by_row: dict[bytes, int] = {}
    first_indices = [
        first_index_by_row.setdefault(row.tobytes(), index)
        for index, row in enumerate(table)
    ]
    return np.unique(first_indices, return_inverse=True)
