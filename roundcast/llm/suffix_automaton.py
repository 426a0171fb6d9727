"""Word-level generalised suffix automaton for matching substrings of many items in one pass."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence

Word = Hashable


class SuffixAutomaton:
    """Minimal automaton that accepts every word-level substring of the input sequences.

    A state represents substrings that are suffixes of one another. The longest has
    ``lengths[state]`` words, and ``links[state]`` is the suffix link (Blumer et al., 1987).
    """

    def __init__(self, sequences: Iterable[Sequence[Word]]) -> None:
        self.edges: list[dict[Word, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)

    def _add_state(self, length: int, suffix_link: int, edges: dict[Word, int]) -> int:
        self.edges.append(edges)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.edges) - 1

    def _exact_successor(self, state: int, word: Word) -> int:
        """Return the successor on ``word`` of length ``lengths[state] + 1``, cloning if needed."""
        target = self.edges[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        edges = dict(self.edges[target])
        self.links[target] = self._add_state(
            self.lengths[state] + 1, self.links[target], edges
        )
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = self.links[target]
            state = self.links[state]
        return self.links[target]

    def _extend(self, state: int, word: Word) -> int:
        if word in self.edges[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state(self.lengths[state] + 1, 0, {})
        while state >= 0 and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, word)
        return new_state

    def longest_matches(
        self, words: Iterable[Word], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each word.

        Matches shorter than ``min_length`` words are skipped.
        """
        edges = self.edges
        links = self.links
        lengths = self.lengths
        vocabulary = edges[0]
        state = length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in edges[state]:
                state = links[state]
                length = lengths[state]
            state = edges[state][word]
            length += 1
            if length >= min_length:
                yield end, length, state


class WindowMatcher:
    """Matches sliding windows (word n-grams) of test items, using a per-item window size."""

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[Word], int]]) -> None:
        """Index ``(item_id, words, window_size)`` tuples, with sizes from 1 to ``len(words)``."""
        self._automaton = automaton = SuffixAutomaton(words for _, words, _ in items)
        self._shortest = min((window_size for _, _, window_size in items), default=1)
        ids_by_state = defaultdict(lambda: defaultdict(set))
        for item_id, words, window_size in items:
            state = 0
            for end, word in enumerate(words, 1):
                state = automaton.edges[state][word]
                while automaton.lengths[automaton.links[state]] >= window_size:
                    state = automaton.links[state]
                if end >= window_size:
                    ids_by_state[state][window_size].add(item_id)

        # Each state matches its own windows plus those inherited through its suffix links.
        self._windows: list[tuple[tuple[int, frozenset], ...]] = [()] * len(
            automaton.links
        )
        for state in sorted(
            range(1, len(automaton.links)), key=automaton.lengths.__getitem__
        ):
            windows = tuple(
                (size, frozenset(ids))
                for size, ids in ids_by_state.get(state, {}).items()
            )
            self._windows[state] = windows + self._windows[automaton.links[state]]

    def search(self, words: Iterable[Word]) -> tuple[list[tuple[int, int]], set, int]:
        """Return the matched windows' word spans, their item ids and the longest match length.

        Only matches that end in a complete window count towards the longest length.
        """
        spans, matched_id_sets, max_length = [], set(), 0
        for end, length, state in self._automaton.longest_matches(
            words, self._shortest
        ):
            for size, item_ids in self._windows[state]:
                if size <= length:
                    spans.append((end - size, end))
                    matched_id_sets.add(item_ids)
                    max_length = max(max_length, length)
        return spans, set().union(*matched_id_sets), max_length
