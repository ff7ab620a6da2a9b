"""Word-level suffix automaton (Blumer et al., 1985) for computing matching statistics."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from tallybox.llm.words import Words

# Sentinel code for out-of-vocabulary words and for the separator between query texts.
_NO_MATCH = -1


class Matches(NamedTuple):
    """Length of the longest match ending at each word, and the reference word index where that match ends."""

    lengths: np.ndarray
    ends: np.ndarray


class SuffixAutomaton:
    """Recognises every contiguous word sequence within a single ``reference`` text. Built in linear time.

    ``repeats`` holds the matches of the reference against earlier positions in itself.
    """

    def __init__(self, reference: Words):
        self._vocabulary, codes = reference.encoded()
        # Append a unique separator to each text so that matches cannot cross text boundaries.
        separators = len(self._vocabulary) + np.arange(len(reference.counts))
        symbols = np.insert(codes.astype(np.int64), reference.offsets[1:], separators)
        is_word = symbols < len(self._vocabulary)

        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        first_ends, repeated_states = self._build(symbols.tolist())
        self._first_ends = (np.concatenate([[0], np.cumsum(is_word)]) - 1)[first_ends]
        states = np.array(repeated_states, np.int64)[is_word]
        self.repeats = Matches(
            np.array(self._lengths)[states], self._first_ends[states]
        )

    def _build(self, symbols: Iterable[int]) -> tuple[list[int], list[int]]:
        """Return each state's first end position (1-based) and the state of each prefix's longest repeated suffix."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        first_ends, repeated_states = [0], []
        last = 0
        for position, symbol in enumerate(symbols, start=1):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(position)
            first_ends.append(position)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, last)) == last
            ):
                state = links[state]
            if state >= 0 and lengths[target] == lengths[state] + 1:
                links[last] = target
            elif state >= 0:
                # Only the target state's shorter strings recur here, so split them off into a clone.
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                first_ends.append(first_ends[target])
                links[last] = links[target] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = links[state]
            repeated_states.append(links[last])
        return first_ends, repeated_states

    def match(self, texts: Words) -> Matches:
        """Match ``texts`` against the reference in time linear in their length."""
        codes = (
            pc.index_in(texts.flat, value_set=self._vocabulary)
            .fill_null(_NO_MATCH)
            .to_numpy()
        )
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        states, match_lengths = [], []
        state = length = 0
        for symbol in np.insert(codes, texts.offsets[1:], _NO_MATCH).tolist():
            while state and symbol not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(symbol, 0)
            length = length + 1 if state else 0
            states.append(state)
            match_lengths.append(length)
        separator_indices = texts.offsets[1:] + np.arange(len(texts.counts))
        states, match_lengths = np.delete(
            np.array([states, match_lengths], np.int64), separator_indices, axis=1
        )
        return Matches(match_lengths, self._first_ends[states])
