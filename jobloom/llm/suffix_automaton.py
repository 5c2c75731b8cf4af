"""The suffix automaton of a byte string (Blumer et al., 1985), and greedy parsing of many strings against it."""

from typing import NamedTuple

import numpy as np

from jobloom.llm.words import classify_bytes

# Byte used to pad short strings. It must not occur in a reference.
PADDING = 0

# Greedy parses that start at different offsets almost always converge within this many bytes.
_WARMUP_BYTES = 128


class Automaton(NamedTuple):
    """The transitions of an automaton that accepts every substring of its reference, starting from state 0."""

    sources: np.ndarray
    letters: np.ndarray
    targets: np.ndarray


def build_automaton(reference: bytes) -> Automaton:
    """Build the suffix automaton in linear time, with at most two states and three transitions per byte."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    edge_list = [
        (source, *edge)
        for source, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return Automaton(*np.array(edge_list, np.int32).reshape(-1, 3).T.copy())


def count_phrases(
    automaton: Automaton, strings: np.ndarray, is_continuation: np.ndarray
) -> np.ndarray:
    """Count the longest matches starting in each column of a byte matrix. A byte not in the reference is one phrase.

    A column flagged in ``is_continuation`` starts from the previous column's end state. To vectorise across columns,
    that state is predicted from a short warm-up, and the few mispredicted columns are then reparsed sequentially.
    """
    table, byte_classes, initial_state = _build_transition_table(automaton)
    symbols = classify_bytes(strings, byte_classes)
    start_states = np.full(len(is_continuation), initial_state)
    predicted_states, _ = _advance(table, start_states, symbols[-_WARMUP_BYTES:])
    start_states = np.where(is_continuation, np.roll(predicted_states, 1), start_states)
    end_states, phrase_counts = _advance(table, start_states, symbols)

    table_view = memoryview(table)
    for column in np.flatnonzero(
        is_continuation & (start_states != np.roll(end_states, 1))
    ):
        while (
            column < len(is_continuation)
            and is_continuation[column]
            and start_states[column] != end_states[column - 1]
        ):
            start_states[column] = state = int(end_states[column - 1])
            num_phrases = 0
            for symbol in symbols[:, column].tobytes():
                state = table_view[(state >> 1) + symbol]
                num_phrases += state & 1
            end_states[column], phrase_counts[column] = state, num_phrases
            column += 1
    return phrase_counts


def _build_transition_table(automaton: Automaton) -> tuple[np.ndarray, bytes, np.int32]:
    """Return a dense transition table, the mapping from byte to table column, and the initial state.

    Each entry is the next state's row offset shifted left by one, with the low bit set if a new phrase starts.
    """
    alphabet = np.unique(automaton.letters)
    byte_classes = np.ones(256, np.uint8)
    byte_classes[PADDING], byte_classes[alphabet] = 0, np.arange(2, len(alphabet) + 2)
    width = len(alphabet) + 2
    no_match_state = int(automaton.targets.max(initial=0)) + 1
    indices = automaton.sources * width + byte_classes[automaton.letters]
    entries = 2 * width * automaton.targets
    restart_row = np.full(width, 2 * width * no_match_state + 1, np.int32)
    restart_row[indices[indices < width]] = entries[indices < width] + 1
    restart_row[0] -= 1
    table = np.tile(restart_row, no_match_state + 1)
    table[indices] = entries
    return table, byte_classes.tobytes(), restart_row[0]


def _advance(
    table: np.ndarray, states: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    phrase_counts = np.zeros(len(states), np.int32)
    for row in symbols:
        states = table.take((states >> 1) + row)
        phrase_counts += states & 1
    return states, phrase_counts
