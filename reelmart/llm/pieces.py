r"""Pre-tokenization: split texts into the pieces that byte-pair encoding merges independently.

The pieces are the matches of the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but no regex is run. Each code point maps to a symbol, and each symbol to a transition function of a
small finite automaton. Function composition is associative, so a single vectorized prefix scan
gives the state before every code point in a batch of texts.
"""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pyarrow as pa

from reelmart.llm.batches import get_bytes_and_offsets

# Input symbols. The last four need lookahead: a space or other whitespace before non-whitespace,
# and an apostrophe before a one- or two-letter contraction suffix.
SYMBOLS = range(8)
LETTER, NUMBER, OTHER, BLANK, LEADING_SPACE, LAST_BLANK, SHORT_QUOTE, LONG_QUOTE = (
    SYMBOLS
)
# States track the type of the current piece. The first four are runs of the corresponding symbol.
STATES = range(8)
LETTERS, NUMBERS, OTHERS, BLANKS, AFTER_SPACE, CLOSED, ONE_TO_GO, TWO_TO_GO = STATES

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# Letter and number ranges added in Unicode 16, which are missing from Python 3.13's unicodedata.
NEW_LETTERS = (
    (0x1C89, 0x1C8A),
    (0xA7CB, 0xA7CD),
    (0xA7DA, 0xA7DC),
    (0x105C0, 0x105F3),
    (0x10D4A, 0x10D65),
    (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4),
    (0x11380, 0x11389),
    (0x1138B, 0x1138B),
    (0x1138E, 0x1138E),
    (0x11390, 0x113B5),
    (0x113B7, 0x113B7),
    (0x113D1, 0x113D1),
    (0x113D3, 0x113D3),
    (0x11BC0, 0x11BE0),
    (0x13460, 0x143FA),
    (0x16100, 0x1611D),
    (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF),
    (0x1E5D0, 0x1E5ED),
    (0x1E5F0, 0x1E5F0),
)
NEW_NUMBERS = (
    (0x10D40, 0x10D49),
    (0x116D0, 0x116E3),
    (0x11BF0, 0x11BF9),
    (0x16130, 0x16139),
    (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA),
)


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the symbol starts a new piece."""
    if state == TWO_TO_GO:
        return ONE_TO_GO, False
    if state == ONE_TO_GO:
        return CLOSED, False
    if symbol in (SHORT_QUOTE, LONG_QUOTE):
        if state in (OTHERS, AFTER_SPACE):
            return OTHERS, False
        return (ONE_TO_GO if symbol == SHORT_QUOTE else TWO_TO_GO), True
    if symbol in (LEADING_SPACE, LAST_BLANK):
        return (AFTER_SPACE if symbol == LEADING_SPACE else CLOSED), True
    run_state = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, BLANK: BLANKS}[symbol]
    return run_state, state not in (run_state, AFTER_SPACE)


def _code_point_classes() -> np.ndarray:
    categories = "".join(
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    category_codes = np.frombuffer(categories.encode(), "S1")
    classes = np.select(
        [category_codes == b"L", category_codes == b"N"], [LETTER, NUMBER], OTHER
    )
    for symbol, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in ranges:
            classes[first : last + 1] = symbol
    classes[list(WHITE_SPACE)] = BLANK
    return classes.astype(np.uint8)


class PreTokenizer:
    """Automaton-based pre-tokenizer whose lookup tables are built once and sent to every task."""

    def __init__(self) -> None:
        self._classes = _code_point_classes()
        # A text's first symbol always transitions from CLOSED; these variants fill the second half.
        transitions = [
            [_transition(state, symbol) for state in STATES] for symbol in SYMBOLS
        ]
        transitions += [
            [_transition(CLOSED, symbol)] * len(STATES) for symbol in SYMBOLS
        ]
        self._starts = np.array(
            [[starts_piece for _, starts_piece in row] for row in transitions]
        ).ravel()
        symbol_functions = [tuple(state for state, _ in row) for row in transitions]
        functions = list(dict.fromkeys(symbol_functions))
        for first in functions:
            functions += {
                tuple(second[state] for state in first) for second in symbol_functions
            } - set(functions)
        function_ids = {function: index for index, function in enumerate(functions)}
        self._function_of = np.array(
            [function_ids[function] for function in symbol_functions], np.uint16
        )
        self._composed = np.array(
            [
                [function_ids[tuple(second[s] for s in first)] for second in functions]
                for first in functions
            ],
            np.uint16,
        )
        self._outcome = np.array([function[CLOSED] for function in functions], np.uint8)

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into pieces, returning the concatenated bytes, text offsets and piece offsets."""
        data, offsets = get_bytes_and_offsets(texts)
        if not len(data):
            return data, offsets, offsets[:1]
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[np.searchsorted(char_offsets, offsets)] = True
        symbols = self._symbols(code_points, is_text_start)
        symbols[is_text_start[:-1]] += len(SYMBOLS)
        states = self._outcome.take(self._scan(self._function_of.take(symbols)))
        is_piece_start = self._starts.take(
            symbols * np.uint8(len(STATES)) + np.roll(states, 1)
        )
        return data, offsets, np.append(char_offsets[is_piece_start], len(data))

    def _symbols(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        symbols = self._classes.take(code_points)
        is_blank = symbols == BLANK
        last_blanks = np.flatnonzero(
            is_blank[:-1] & ~is_blank[1:] & ~is_text_start[1:-1]
        )
        symbols[last_blanks] = np.where(
            code_points[last_blanks] == ord(" "), LEADING_SPACE, LAST_BLANK
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + lookahead]]
                matches = matches[code_points[matches + lookahead] == ord(letter)]
            symbols[matches] = SHORT_QUOTE if len(suffix) == 1 else LONG_QUOTE
        return symbols

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * np.uint16(len(self._composed)) + second)

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, recurse, then fill even indices."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self._scan(self._compose(functions[:-1:2], functions[1::2]))
        prefixes[2::2] = self._compose(prefixes[1:-1:2], functions[2::2])
        return prefixes
