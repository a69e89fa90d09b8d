"""A word-level generalised suffix automaton over benchmark items (Blumer et al., 1985 and 1987).

The automaton accepts any contiguous word sequence from any item. While scanning a text, it tracks
the longest suffix that occurs in an item, in amortised constant time per word.
"""

from collections.abc import Sequence
from typing import NamedTuple

Item = tuple[str, Sequence[bytes]]


class Matches(NamedTuple):
    """The matching word ranges in a text and the ids of the matched items."""

    spans: list[tuple[int, int]]
    items: set[str]


class SuffixAutomaton:
    """Matches item windows: ``window`` consecutive words, or the whole item if it is shorter."""

    def __init__(self, items: Sequence[Item], window: int):
        self.moves: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        # Each state represents at most one window, stored as (length, ids of items containing it).
        self.windows: dict[int, tuple[int, set[str]]] = {}
        for item_id, words in items:
            self._mark_windows(item_id, words, min(window, len(words)))
        self.shortest = min(
            (length for length, _ in self.windows.values()), default=window
        )

        # The nearest state with a window on each state's suffix-link chain, or the root if none.
        self.nearest = [0] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.longest.__getitem__):
            self.nearest[state] = (
                state if state in self.windows else self.nearest[self.link[state]]
            )

    def find(self, words: Sequence[bytes]) -> Matches:
        """Return the longest matching window ending at each word, and all matched item ids."""
        transitions = self.moves
        link = self.link
        longest = self.longest
        shortest = self.shortest
        spans, visited, state, length = [], set(), 0, 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = link[state]
                length = longest[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            if length >= shortest:
                match_state = self.nearest[state]
                if match_state and self.windows[match_state][0] > length:
                    match_state = self.nearest[link[match_state]]
                if match_state:
                    spans.append((end - self.windows[match_state][0], end))
                while match_state and match_state not in visited:
                    visited.add(match_state)
                    match_state = self.nearest[link[match_state]]
        return Matches(
            spans,
            {
                item_id
                for match_state in visited
                for item_id in self.windows[match_state][1]
            },
        )

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:
            return self._successor(last, word)
        state = self._add_state({}, 0, self.longest[last] + 1)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._successor(last, word)
        return state

    def _successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is ``state``'s plus ``word``; clone if needed."""
        target = self.moves[state][word]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.link[target], length)
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _mark_windows(self, item_id: str, words: Sequence[bytes], length: int) -> None:
        state = 0
        for end, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.longest[self.link[state]] >= length:
                state = self.link[state]
            if end >= length:
                self.windows.setdefault(state, (length, set()))[1].add(item_id)
