"""A generalised suffix automaton over the words of benchmark items."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Matches every contiguous word sequence that occurs in any item, using space linear in the total item length.

    A window is an n-gram of ``window`` words from an item, or the whole item if it is shorter. States where windows
    end are marked with the window lengths and item ids.
    """

    def __init__(
        self, items: Iterable[tuple[Hashable, Sequence[bytes]]], window: int
    ) -> None:
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        items = [(item_id, words) for item_id, words in items if words]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        self._windows: dict[int, dict[int, set]] = {}
        for item_id, words in items:
            self._mark_windows(item_id, words, min(window, len(words)))
        self._shortest = min([window, *(len(words) for _, words in items)])
        self._nearest_marked = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            self._nearest_marked[state] = (
                state
                if state in self._windows
                else self._nearest_marked[self._link[state]]
            )

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[bytes, int]
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._length.append(length)
        return len(self._link) - 1

    def _solid_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._moves[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            self._length[state] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._solid_target(state, word)
        new_state = self._add_state(self._length[state] + 1, _ROOT, {})
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, word)
        return new_state

    def _mark_windows(
        self, item_id: Hashable, words: Sequence[bytes], size: int
    ) -> None:
        state = _ROOT
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._length[self._link[state]] >= size:
                state = self._link[state]
            if end >= size:
                self._windows.setdefault(state, {}).setdefault(size, set()).add(item_id)

    def scan(self, words: Iterable[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Return the word ranges that match a window, and the ids of the items containing those windows.

        Makes a single pass, with ``match_length`` tracking the longest suffix so far that occurs in an item.
        """
        transitions = self._moves
        suffix_links = self._link
        lengths = self._length
        min_window = self._shortest
        ranges, matches = [], set()
        state = match_length = _ROOT
        for end, word in enumerate(words, 1):
            while (next_state := transitions[state].get(word)) is None and state:
                state = suffix_links[state]
                match_length = lengths[state]
            if next_state is None:
                continue
            state = next_state
            match_length += 1
            if match_length >= min_window:
                marked_state = self._nearest_marked[state]
                while marked_state:
                    for size in self._windows[marked_state]:
                        if size <= match_length:
                            ranges.append((end - size, end))
                            matches.add((marked_state, size))
                    marked_state = self._nearest_marked[suffix_links[marked_state]]
        return ranges, set().union(
            *(self._windows[marked_state][size] for marked_state, size in matches)
        )
