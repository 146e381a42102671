"""A generalised suffix automaton that recognises every substring of a set of token sequences."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

ROOT_STATE = 0
# Sentinel for a token that appears in no indexed sequence. Also used as a separator between texts.
UNKNOWN_TOKEN = -1


class SuffixAutomaton:
    """Matches a token stream against the windows (n-grams) of the indexed sequences.

    A window is `window_size` consecutive tokens of a sequence, or the entire sequence if it is shorter and non-empty.
    Each state represents the substrings that share the same end positions. The longest has `_length[state]` tokens,
    and the suffix link `_link[state]` points to the state of the next shorter suffixes. There are at most two states
    per token.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], window_size: int):
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        for sequence in sequences:
            state = ROOT_STATE
            for token in sequence:
                state = self._extend(state, token)
        states_by_length = sorted(
            range(1, len(self._length)), key=self._length.__getitem__
        )
        self._owners = self._mark_windows(sequences, window_size, states_by_length)
        # For each state, the nearest window state on its suffix link path, including the state itself.
        self._nearest = [ROOT_STATE] * len(self._length)
        for state in states_by_length:
            self._nearest[state] = (
                state if state in self._owners else self._nearest[self._link[state]]
            )
        self._window = window_size

    def owners(self, window_state: int) -> set[int]:
        """Return the indices of the sequences that contain the window."""
        return self._owners[window_state]

    def occurrences(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, window state) for every window occurrence by tracking the longest match at each token."""
        transitions = self._next
        link = self._link
        length = self._length
        nearest = self._nearest
        state = match_length = 0
        for end, token in enumerate(tokens, 1):
            if token == UNKNOWN_TOKEN:
                state = match_length = 0
                continue
            while token not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state][token]
            match_length += 1
            window_state = nearest[state]
            while window_state:
                if (size := min(length[window_state], self._window)) <= match_length:
                    yield end - size, end, window_state
                window_state = nearest[link[window_state]]

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self._next.append(transitions)
        self._link.append(link)
        self._length.append(length)
        return len(self._length) - 1

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._next[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state(self._length[last_state] + 1, ROOT_STATE, {})
        state = last_state
        while state >= 0 and token not in self._next[state]:
            self._next[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest string is that of `state` plus `token`, cloning the target if needed."""
        target = self._next[state][token]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            self._length[state] + 1, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(token) == target:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def _mark_windows(
        self,
        sequences: Sequence[Sequence[int]],
        window_size: int,
        states_by_length: list[int],
    ) -> dict[int, set]:
        """Map each window state to the indices of the sequences that contain its window.

        A state's strings all differ in length, so each state represents at most one window.
        """
        suffix_window_state = list(range(len(self._length)))
        for state in states_by_length:
            if self._length[self._link[state]] >= window_size:
                suffix_window_state[state] = suffix_window_state[self._link[state]]
        owners = defaultdict(set)
        for sequence_idx, sequence in enumerate(sequences):
            state = ROOT_STATE
            for prefix_length, token in enumerate(sequence, 1):
                state = self._next[state][token]
                if prefix_length >= min(window_size, len(sequence)):
                    owners[suffix_window_state[state]].add(sequence_idx)
        return dict(owners)
