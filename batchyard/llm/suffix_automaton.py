"""A generalised suffix automaton over words, used to find test set n-grams in a text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Automaton that accepts every n-gram of the input sequences, using linear space.

    Each state represents the n-grams that share a set of end positions, one for each length from
    ``longest[link[state]] + 1`` to ``longest[state]``. ``link`` holds the suffix links and
    ``moves`` holds the transitions.
    """

    def __init__(self, sequences: Iterable[Sequence[bytes]]):
        self.moves: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for words in sequences:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

    def matches(
        self, words: Iterable[bytes], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Scan a text, tracking the longest match that ends at each word.

        Yields ``(end, length, state)`` for each such match of at least ``min_length`` words.
        """
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        vocabulary = transitions[_ROOT]
        state, length = _ROOT, 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state, length = _ROOT, 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length += 1
            if length >= min_length:
                yield end, length, state

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[bytes, int]
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.moves[state]:
            return self._isolate(state, word)
        new_state = self._new_state(self.longest[state] + 1, _ROOT, {})
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._isolate(state, word)
        return new_state

    def _isolate(self, source: int, word: bytes) -> int:
        """Return the state whose longest n-gram is ``source``'s plus ``word``; clone if needed."""
        target = self.moves[source][word]
        if self.longest[target] == self.longest[source] + 1:
            return target
        transitions = self.moves[target].copy()
        clone = self._new_state(
            self.longest[source] + 1, self.link[target], transitions
        )
        self.link[target] = clone
        while source >= 0 and self.moves[source].get(word) == target:
            self.moves[source][word] = clone
            source = self.link[source]
        return clone


class WindowMatcher:
    """Matches test item windows: n-grams of ``window`` words, or the whole item if shorter."""

    def __init__(
        self, items: Iterable[tuple[str | None, Sequence[bytes]]], window: int
    ):
        """Index ``items``, given as ``(item_id, words)`` pairs."""
        items = [(item_id, words) for item_id, words in items if words]
        self._automaton = automaton = SuffixAutomaton(words for _, words in items)
        self._window = window
        self._shortest = min([window, *(len(words) for _, words in items)])
        # A state has at most one n-gram per length, so (state, length) identifies a window.
        self._owners: dict[tuple[int, int], set[str | None]] = {}
        for item_id, words in items:
            size = min(window, len(words))
            for _, _, state in automaton.matches(words, size):
                self._owners.setdefault((state, size), set()).add(item_id)

        # For each state, the nearest state on its suffix link chain with a full window or a
        # short item.
        self._full = [_ROOT] * len(automaton.link)
        self._short = [_ROOT] * len(automaton.link)
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.longest.__getitem__
        ):
            link = automaton.link[state]
            max_length = automaton.longest[state]
            is_short_item = max_length < window and (state, max_length) in self._owners
            self._short[state] = state if is_short_item else self._short[link]
            self._full[state] = (
                self._full[link] if automaton.longest[link] >= window else state
            )
            if self._full[state] != state and (state, window) in self._owners:
                item_ids = self._owners.setdefault((self._full[state], window), set())
                item_ids |= self._owners.pop((state, window))

    def find(
        self, words: Iterable[bytes]
    ) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Return the word ranges of all window matches in a text, and the matched item ids."""
        suffix_links = self._automaton.link
        max_lengths = self._automaton.longest
        occurrences, window_keys = [], set()
        for end, length, state in self._automaton.matches(words, self._shortest):
            if length >= self._window:
                occurrences.append((end - self._window, end))
                window_keys.add((self._full[state], self._window))
            item_state = self._short[state]
            while item_state != _ROOT:
                if max_lengths[item_state] <= length:
                    occurrences.append((end - max_lengths[item_state], end))
                    window_keys.add((item_state, max_lengths[item_state]))
                item_state = self._short[suffix_links[item_state]]
        return occurrences, set().union(*map(self._owners.get, window_keys))
