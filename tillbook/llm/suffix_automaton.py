"""A word-level generalised suffix automaton over benchmark items (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

ROOT = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts every word n-gram of any item. Each state represents the n-grams with the same set of end positions.

    A *window* is an n-gram of a fixed size, or the whole item if it is shorter. Each state has at most one window.
    """

    edges: dict[int, int]
    """Transition table mapping `word * num_states + state` to the next state."""
    lengths: list[int]
    """Length of each state's longest n-gram."""
    links: list[int]
    """Suffix links: for each state, the state of its longest suffix that belongs to a different state."""
    windows: dict[int, tuple[int, list[str]]]
    """For each state with a window, the window length and the IDs of the items that contain it."""
    shorter_windows: list[int]
    """Nearest suffix-link ancestor that has a window, or the root if there is none."""

    @staticmethod
    def of(
        items: Sequence[tuple[str, Sequence[int]]], window_size: int
    ) -> SuffixAutomaton:
        """Build the automaton in linear time from (item ID, word IDs) pairs."""
        builder = _AutomatonBuilder()
        for _, words in items:
            state = ROOT
            for word in words:
                state = builder.extend(state, word)
        windows = {}
        for item_id, words in items:
            size = min(window_size, len(words))
            for state in set(builder.states_of_runs(words, size)):
                windows.setdefault(state, (size, []))[1].append(item_id)
        num_states = len(builder.lengths)
        shorter_windows = [ROOT] * num_states
        for state in sorted(range(1, num_states), key=builder.lengths.__getitem__):
            link = builder.links[state]
            shorter_windows[state] = link if link in windows else shorter_windows[link]
        edges = {
            word * num_states + state: target
            for state, outgoing in enumerate(builder.edges)
            for word, target in outgoing.items()
        }
        return SuffixAutomaton(
            edges, builder.lengths, builder.links, windows, shorter_windows
        )

    def find_windows(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Scan `words` for matching windows in amortised constant time per word.

        At each position where a window ends, yields the start, end and state of the longest such window, and the
        length of the longest n-gram ending there that occurs in an item.
        """
        edges, num_states = self.edges, len(self.lengths)
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state != ROOT and word * num_states + state not in edges:
                state = self.links[state]
                match_length = self.lengths[state]
            state = edges.get(word * num_states + state, ROOT)
            match_length = 0 if state == ROOT else match_length + 1
            covers_window = (
                state in self.windows and match_length >= self.windows[state][0]
            )
            window_state = state if covers_window else self.shorter_windows[state]
            if window_state != ROOT:
                yield end - self.windows[window_state][
                    0
                ], end, window_state, match_length

    def items_at(self, states: Iterable[int]) -> set[str]:
        """Return the IDs of items that contain a window of these `states`, or a window that is a suffix of one."""
        visited = set()
        for state in states:
            while state != ROOT and state not in visited:
                visited.add(state)
                state = self.shorter_windows[state]
        return {item_id for state in visited for item_id in self.windows[state][1]}


class _AutomatonBuilder:
    """Mutable state for building a suffix automaton incrementally."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.lengths = [0]
        self.links = [-1]

    def extend(self, state: int, word: int) -> int:
        """Append `word` to the longest n-gram of `state` and return the resulting state."""
        if word in self.edges[state]:
            return self._isolate(state, word)
        new_state = self._add(self.lengths[state] + 1, ROOT, {})
        while state >= 0 and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._isolate(state, word)
        return new_state

    def states_of_runs(self, words: Sequence[int], size: int) -> Iterator[int]:
        """Yield the state of each n-gram of length `size` in an item."""
        state = ROOT
        for end, word in enumerate(words, 1):
            state = self.edges[state][word]
            while self.lengths[self.links[state]] >= size:
                state = self.links[state]
            if end >= size:
                yield state

    def _isolate(self, state: int, word: int) -> int:
        """Return the target of the transition on `word`, cloning it if it also represents longer n-grams."""
        target = self.edges[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            self.lengths[state] + 1, self.links[target], dict(self.edges[target])
        )
        self.links[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def _add(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.edges.append(edges)
        self.lengths.append(length)
        self.links.append(link)
        return len(self.lengths) - 1
