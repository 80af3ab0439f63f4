r"""Vectorised GPT-2 pre-tokenizer, which uses array operations to split texts into the same pieces as this regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, refined with two characters of lookahead. The pattern then reduces to an
eight-state DFA in which each class is a state transition function. Function composition is associative, so a doubling
prefix scan computes the state at every position. The scan stops once every prefix is a constant function.
"""

import functools
import itertools
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lumenfold.llm.text import SPACE_BYTE, from_byte_buffer

# LAST_SPACE and LAST_WHITE directly precede a non-whitespace character. QUOTE_1 and QUOTE_2 are apostrophes that start
# a one- or two-letter contraction. The class of a text's first character is offset by N_CHAR_CLASSES.
N_CHAR_CLASSES = 8
LETTER, NUMBER, MARK, WHITE, LAST_SPACE, LAST_WHITE, QUOTE_1, QUOTE_2 = range(
    N_CHAR_CLASSES
)
STATES = range(8)
CLOSED, IN_LETTERS, IN_NUMBERS, IN_MARKS, IN_WHITE, AFTER_SPACE, NEEDS_1, NEEDS_2 = (
    STATES
)

# Arrow treats these four separators as whitespace, but Unicode does not.
INFORMATION_SEPARATORS = slice(0x1C, 0x20)


def step(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a code point of the given class, and whether that code point starts a new piece."""
    if char_class >= N_CHAR_CLASSES:
        return step(CLOSED, char_class - N_CHAR_CLASSES)
    if char_class == LETTER and state in (NEEDS_1, NEEDS_2):
        return (NEEDS_1 if state == NEEDS_2 else CLOSED), False
    if char_class in (QUOTE_1, QUOTE_2) and state not in (IN_MARKS, AFTER_SPACE):
        return (NEEDS_1 if char_class == QUOTE_1 else NEEDS_2), True
    if char_class == WHITE:
        return IN_WHITE, state != IN_WHITE
    if char_class in (LAST_SPACE, LAST_WHITE):
        return (AFTER_SPACE if char_class == LAST_SPACE else CLOSED), True
    next_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(char_class, IN_MARKS)
    return next_state, state not in (next_state, AFTER_SPACE)


def find_piece_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each piece in the UTF-8 texts, plus the end offset. Invalid bytes are not dropped."""
    if not len(data):
        return np.zeros(1, np.int64)
    text_starts = offsets[offsets < len(data)]
    is_lead_byte = (data & 0xC0) != 0x80
    is_lead_byte[text_starts] = True
    positions = np.flatnonzero(is_lead_byte)
    char_classes = _classify_characters(
        data, positions, np.searchsorted(positions, text_starts)
    )
    return np.append(
        positions[np.flatnonzero(_is_piece_start(char_classes))], len(data)
    )


def _classify_characters(
    data: np.ndarray, positions: np.ndarray, first_char_indices: np.ndarray
) -> np.ndarray:
    class_table = _build_code_point_classes()
    lead_bytes = data[positions]
    char_classes = _translate(lead_bytes, class_table[:256])
    multibyte = np.flatnonzero(lead_bytes >= 0x80)
    char_classes[multibyte] = class_table.take(
        _decode_code_points(data, positions[multibyte]), mode="clip"
    )

    # Look ahead one code point within each text, treating the end of a text as a space.
    next_lead = np.roll(lead_bytes, -1)
    next_class = np.roll(char_classes, -1)
    next_lead[first_char_indices - 1], next_class[first_char_indices - 1] = (
        SPACE_BYTE,
        WHITE,
    )
    last_whitespace = np.flatnonzero((char_classes == WHITE) & (next_class != WHITE))
    char_classes[last_whitespace] = np.where(
        lead_bytes[last_whitespace] == SPACE_BYTE, LAST_SPACE, LAST_WHITE
    )

    quotes = np.flatnonzero(lead_bytes == ord("'"))
    lookahead = np.column_stack(
        [next_lead[quotes], next_lead.take(quotes + 1, mode="clip")]
    )
    char_classes[quotes[np.isin(lookahead[:, 0], list(b"stmd"))]] = QUOTE_1
    char_classes[quotes[np.isin(lookahead.view("S2")[:, 0], [b"re", b"ve", b"ll"])]] = (
        QUOTE_2
    )
    char_classes[first_char_indices] += N_CHAR_CLASSES
    return char_classes


def _decode_code_points(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Decode the two- to four-byte UTF-8 sequences that start at ``positions``."""
    lead_bytes = data[positions].astype(np.int32)
    n_continuation = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x3F >> n_continuation)
    for offset in (1, 2, 3):
        code_points = np.where(
            offset <= n_continuation,
            (code_points << 6) | (data.take(positions + offset, mode="clip") & 0x3F),
            code_points,
        )
    return code_points


def _is_piece_start(char_classes: np.ndarray) -> np.ndarray:
    transition_table, composition_table, start_table = _build_automaton()
    prefixes = _translate(char_classes, transition_table)
    stride = 1
    while (is_unresolved := prefixes >= len(STATES)).any():
        # Most positions are resolved after two iterations; from then on, update only the unresolved ones.
        if np.count_nonzero(is_unresolved) > len(prefixes) // 4:
            left = slice(None, -stride)
            right = slice(stride, None)
        else:
            right = np.flatnonzero(is_unresolved)
            left = right - stride
        prefixes[right] = composition_table.take(
            prefixes[left].astype(np.uint16) * len(composition_table) + prefixes[right]
        )
        stride *= 2
    previous_states = np.append(np.uint8(CLOSED), prefixes[:-1])
    return _translate(
        previous_states * (2 * N_CHAR_CLASSES) + char_classes, start_table
    ).view(bool)


def _translate(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return np.frombuffer(
        bytearray(codes).translate(table.tobytes().ljust(256, b"\0")), np.uint8
    )


@functools.cache
def _build_automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each class's transition function id, the composition table, and piece-start flags per state and class.

    Constant functions are numbered first, so the id of a constant function equals the state it returns.
    """
    char_classes = range(2 * N_CHAR_CLASSES)
    transitions = [
        tuple(step(state, char_class)[0] for state in STATES)
        for char_class in char_classes
    ]
    functions = list(
        dict.fromkeys([*((state,) * len(STATES) for state in STATES), *transitions])
    )
    for function in functions:
        successors = {
            tuple(transition[state] for state in function) for transition in transitions
        }
        functions.extend(sorted(successors.difference(functions)))
    function_ids = {function: index for index, function in enumerate(functions)}
    composition_table = [
        [function_ids[tuple(second[state] for state in first)] for second in functions]
        for first in functions
    ]
    start_table = [
        step(state, char_class)[1]
        for state, char_class in itertools.product(STATES, char_classes)
    ]
    return tuple(
        np.array(table, np.uint8)
        for table in (
            [function_ids[function] for function in transitions],
            composition_table,
            start_table,
        )
    )


@functools.cache
def _build_code_point_classes() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = from_byte_buffer(
        data, np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data)), pa.string()
    )
    class_table = np.full(len(code_points), MARK, np.uint8)
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
        (WHITE, pc.utf8_is_space),
    ):
        class_table[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    class_table[INFORMATION_SEPARATORS] = MARK
    return class_table
