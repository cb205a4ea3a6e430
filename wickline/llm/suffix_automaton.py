"""A generalised suffix automaton for matching substrings of multiple token sequences."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

ROOT_STATE = 0


class FlatAutomaton(NamedTuple):
    """An array-backed automaton that is cheap to serialize. Transitions are sorted by their (state, token) key."""

    lengths: np.ndarray
    links: np.ndarray
    keys: np.ndarray
    targets: np.ndarray

    def longest_matches(
        self, tokens: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield rows of positions, states and lengths for the longest match ending at each token within its range.

        Ranges advance in lockstep, each consuming a token or following a suffix link. All tokens must be in the automaton.
        """
        positions, states, match_lengths = (
            starts,
            np.full(len(starts), ROOT_STATE),
            np.zeros(len(starts), np.int64),
        )
        while len(positions):
            keys = states << 32 | tokens[positions]
            transition_indices = np.searchsorted(self.keys[:-1], keys)
            found = self.keys[transition_indices] == keys
            states = np.where(
                found, self.targets[transition_indices], self.links[states]
            ).astype(np.int64)
            match_lengths = np.where(found, match_lengths + 1, self.lengths[states])
            yield np.stack([positions, states, match_lengths])[:, found]
            active = positions + found < stops
            positions, states, match_lengths, stops = (
                values[active]
                for values in (positions + found, states, match_lengths, stops)
            )


class SuffixAutomaton:
    """A suffix automaton built in linear time (Blumer et al., 1987).

    Each state represents substrings with the same end positions: the longest one, of ``lengths[state]`` tokens,
    and those of its suffixes that are longer than the longest substring of the suffix link ``links[state]``.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.lengths = [0]
        self.links = [-1]
        self.moves = [{}]
        for sequence in sequences:
            state = ROOT_STATE
            for token in sequence:
                state = self._extend(state, token)

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.moves.append(transitions)
        return len(self.lengths) - 1

    def _extend(self, state: int, token: int) -> int:
        """Get or create the state whose longest substring is that of ``state`` followed by ``token``."""
        if token in self.moves[state]:
            return self._split(state, token)
        new_state = self._add_state(self.lengths[state] + 1, ROOT_STATE, {})
        while state >= ROOT_STATE and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= ROOT_STATE:
            self.links[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Extend along an existing transition, cloning its target if that also represents longer substrings."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= ROOT_STATE and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def flat(self) -> FlatAutomaton:
        """Convert to a ``FlatAutomaton`` for searching. Tokens must be integers from 0 to 2^32 - 1."""
        keys = np.fromiter(
            (
                state << 32 | token
                for state, transitions in enumerate(self.moves)
                for token in transitions
            ),
            np.int64,
        )
        targets = np.fromiter(
            (target for transitions in self.moves for target in transitions.values()),
            np.int32,
        )
        order = np.argsort(keys)
        return FlatAutomaton(
            *np.array([self.lengths, self.links], np.int32), keys[order], targets[order]
        )

    def window_states(self, sequence: Sequence[int], size: int) -> Iterator[int]:
        """Yield the state for each sliding window of ``size`` tokens in a sequence the automaton was built from."""
        state = ROOT_STATE
        for count, token in enumerate(sequence, start=1):
            state = self.moves[state][token]
            while self.lengths[self.links[state]] >= size:
                state = self.links[state]
            if count >= size:
                yield state
