"""Regex-free pre-tokenisation: split texts into the pieces that byte-level BPE encodes independently.

A piece is a contraction ('s 't 'm 'd 're 've 'll); a run of letters, numbers or other symbols, with an optional leading
space; or a run of whitespace, excluding its last character if a word follows.

Each code point is assigned a character class, and each class defines a transition function of a finite-state machine.
Function composition is associative, so a parallel prefix scan computes the state at every position at once.
"""

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfleet.llm.arrays import Ragged

# The last four classes use lookahead: whitespace just before a word, and an apostrophe that may start a contraction.
Char = IntEnum(
    "Char",
    "SIGN LETTER NUMBER WHITE LAST_WHITE LAST_BLANK SHORT_QUOTE LONG_QUOTE",
    start=0,
)
State = IntEnum(
    "State",
    "CLOSED SIGNS LETTERS NUMBERS WHITES AFTER_BLANK ONE_MORE TWO_MORE",
    start=0,
)

_CONTRACTIONS = {
    Char.SHORT_QUOTE: ("s", "t", "m", "d"),
    Char.LONG_QUOTE: ("re", "ve", "ll"),
}
_INITIAL_STATE_BY_CHAR = {
    Char.SIGN: State.SIGNS,
    Char.LETTER: State.LETTERS,
    Char.NUMBER: State.NUMBERS,
    Char.WHITE: State.WHITES,
    Char.LAST_WHITE: State.CLOSED,
    Char.LAST_BLANK: State.AFTER_BLANK,
    Char.SHORT_QUOTE: State.ONE_MORE,
    Char.LONG_QUOTE: State.TWO_MORE,
}


def decode_code_points(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode UTF-8 texts into code points, their byte offsets, and a mask of text starts with an end sentinel."""
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_offsets = np.flatnonzero((texts.values & 0xC0) != 0x80)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(byte_offsets, texts.offsets)] = True
    return code_points, byte_offsets, is_text_start


@cache
def code_point_classes() -> np.ndarray:
    """Return a lookup table that classifies every code point as a symbol (SIGN), letter, number or whitespace."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    utf8 = np.frombuffer(
        code_points.tobytes().decode("utf-32-le", "replace").encode(), np.uint8
    )
    offsets = np.append(np.flatnonzero((utf8 & 0xC0) != 0x80), len(utf8))
    characters = Ragged(utf8, offsets).to_binary().cast(pa.string())
    predicates = {
        Char.LETTER: pc.utf8_is_alpha,
        Char.NUMBER: pc.utf8_is_numeric,
        Char.WHITE: pc.utf8_is_space,
    }
    classes = np.full(len(code_points), Char.SIGN, np.uint8)
    for char, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char
    # Arrow treats the four ASCII separator characters as whitespace, but Unicode does not.
    classes[0x1C:0x20] = Char.SIGN
    return classes


def find_piece_starts(texts: Ragged) -> np.ndarray:
    """Return the starting byte offset of each piece in the UTF-8 texts."""
    code_points, byte_offsets, is_text_start = decode_code_points(texts)
    symbols = _classify_code_points(code_points, is_text_start) + is_text_start[
        :-1
    ] * np.uint8(len(Char))

    function_by_symbol, composition_table, boundary_table = _build_transition_tables()
    prefixes = _scan(function_by_symbol.take(symbols), composition_table)
    is_piece_start = np.ones(len(code_points), bool)
    is_piece_start[1:] = _lookup(boundary_table, prefixes[:-1], symbols[1:])
    return byte_offsets[is_piece_start]


def _classify_code_points(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    classes = code_point_classes().take(code_points)
    is_whitespace = classes == np.uint8(Char.WHITE)
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    classes[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "), Char.LAST_BLANK, Char.LAST_WHITE
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for char, suffixes in _CONTRACTIONS.items():
        for suffix in suffixes:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = char
    return classes


def _transition(state: State, char: Char) -> tuple[State, bool]:
    """Return the next state and whether the character starts a new piece."""
    if state in (State.ONE_MORE, State.TWO_MORE) and char == Char.LETTER:
        return (State.CLOSED if state == State.ONE_MORE else State.ONE_MORE), False
    if char in _CONTRACTIONS and state in (State.SIGNS, State.AFTER_BLANK):
        return State.SIGNS, False
    next_state = _INITIAL_STATE_BY_CHAR[char]
    if char in (Char.SIGN, Char.LETTER, Char.NUMBER):
        return next_state, state not in (next_state, State.AFTER_BLANK)
    return next_state, (state, char) != (State.WHITES, Char.WHITE)


@cache
def _build_transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Enumerate all compositions of the input symbols' transition functions and build their lookup tables.

    An input symbol is a character class, either within a text or at its start. The three tables map a symbol to its
    function id, two function ids to their composition (applied in order), and a (prefix function id, symbol) pair to
    whether that symbol starts a piece.
    """
    transitions = [[_transition(state, char) for state in State] for char in Char]
    transitions += [[_transition(State.CLOSED, char)] * len(State) for char in Char]
    symbol_functions = [tuple(state for state, _ in row) for row in transitions]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    functions = list(dict.fromkeys(symbol_functions))
    for function in functions:
        functions += sorted(
            {compose(function, step) for step in symbol_functions}.difference(functions)
        )
    composition_table = np.zeros((256, 256), np.uint8)
    boundary_table = np.zeros((256, 256), bool)
    for function_id, function in enumerate(functions):
        composition_table[function_id, : len(functions)] = [
            functions.index(compose(function, second)) for second in functions
        ]
        boundary_table[function_id, : len(transitions)] = [
            row[function[State.CLOSED]][1] for row in transitions
        ]
    return (
        np.array(
            [functions.index(function) for function in symbol_functions], np.uint8
        ),
        composition_table,
        boundary_table,
    )


def _scan(functions: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan: compose adjacent pairs, recurse on them, then fill in the even positions."""
    if len(functions) < 2:
        return functions
    prefixes = functions.copy()
    prefixes[1::2] = _scan(
        _lookup(composition_table, functions[:-1:2], functions[1::2]), composition_table
    )
    prefixes[2::2] = _lookup(composition_table, prefixes[1:-1:2], functions[2::2])
    return prefixes


def _lookup(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take((rows.astype(np.uint16) << 8) | columns)
