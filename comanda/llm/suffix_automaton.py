"""A generalised suffix automaton over the words of benchmark items."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every token substring of any item, using at most two states per token.

    Each item has a label and a window size, the minimum length of a match. A state represents
    substrings with the same end positions; `longest` is their maximum length, `link` is the suffix
    link, and `moves` holds the transitions. See Blumer et al., "Complete Inverted Files for
    Efficient Text Retrieval and Analysis" (1987).
    """

    def __init__(self, items: Sequence[tuple[str | None, Sequence[int], int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for _, tokens, _ in items:
            state = 0
            for token in tokens:
                state = self._extend(state, token)

        # Maps state -> window size -> labels of the items that contain that window.
        self.windows: dict[int, dict[int, list[str | None]]] = {}
        for label, tokens, window in items:
            for state in set(self._window_states(tokens, window)):
                self.windows.setdefault(state, {}).setdefault(window, []).append(label)
        self.shortest_window = min((window for _, _, window in items), default=1)

        # Output links: the nearest state with windows on each suffix path (inclusive), or 0.
        self._marked = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self._marked[state] = (
                state if state in self.windows else self._marked[self.link[state]]
            )

    def occurrences(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Scan tokens and yield the end (exclusive), state and length of each matching window."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        output_links = self._marked
        state = match_length = 0
        for end, token in enumerate(tokens, start=1):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state].get(token, 0)
            match_length = match_length + 1 if state else 0
            output_state = output_links[state]
            while output_state:
                yield from [
                    (end, output_state, n)
                    for n in self.windows[output_state]
                    if n <= match_length
                ]
                output_state = output_links[suffix_links[output_state]]

    def _window_states(self, tokens: Sequence[int], window: int) -> Iterator[int]:
        state = 0
        for end, token in enumerate(tokens, start=1):
            state = self.moves[state][token]
            while self.longest[self.link[state]] >= window:
                state = self.link[state]
            if end >= window:
                yield state

    def _extend(self, last: int, token: int) -> int:
        """Return the state for the longest substring of `last` plus `token`, adding it if new."""
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state(self.longest[last] + 1, 0, {})
        state = last
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor exactly one token longer, cloning a longer state if necessary."""
        target = self.moves[state][token]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(length, self.link[target], dict(self.moves[target]))
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.longest.append(max_length)
        self.link.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1
