"""A word-level generalised suffix automaton over benchmark items (Blumer et al., JACM 1987)."""

from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staffgauge.llm.batches import (
    ALPHANUMERIC_CLASSES,
    Words,
    sizes_to_offsets,
    segment_ids,
    split_words,
)


def normalised_words(texts: pa.Array) -> Words:
    """Split into words of ASCII alphanumerics and other scripts' characters, lowercasing A-Z."""
    return split_words(texts, ALPHANUMERIC_CLASSES, lower=True)


class BenchmarkAutomaton:
    """Suffix automaton that accepts all word n-grams of the items and indexes their *windows*.

    An item's windows are its n-grams of size ``min(min_words, ceil(item_coverage * item length))``.
    Each state represents n-grams that are suffixes of its longest one, and its suffix link points
    to the state of the next shorter suffix.

    States are stored in flat arrays. Most have one transition; additional ones overflow into dicts.
    """

    def __init__(
        self, item_ids: list, texts: list[bytes], min_words: int, item_coverage: float
    ):
        words = normalised_words(pa.array(texts, pa.binary()))
        encoded = words.values.dictionary_encode()
        lengths = np.diff(words.bounds)
        self._item_ids = item_ids
        self._vocabulary = encoded.dictionary
        self._links, self._longest, self._symbols, self._targets = (
            array("i") for _ in range(4)
        )
        self._further: dict[int, dict[int, int]] = {}
        self._add_state(-1, 0)
        symbols = encoded.indices.to_numpy()
        for start, end in pairwise(words.bounds):
            reduce(self._extend, symbols[start:end].tolist(), 0)

        window_sizes = np.minimum(min_words, np.ceil(item_coverage * lengths)).astype(
            np.int64
        )
        self._index_windows(symbols, words.bounds, window_sizes)
        items = segment_ids(words.bounds)
        positions = np.arange(len(symbols))
        starts = positions[positions + window_sizes[items] <= words.bounds[items + 1]]
        self._shortest_from = np.full(len(self._vocabulary), min_words)
        np.minimum.at(self._shortest_from, symbols[starts], window_sizes[items[starts]])
        bigrams = symbols[:-1].astype(np.int64) * len(self._vocabulary) + symbols[1:]
        self._pairs = pa.array(np.unique(bigrams[items[:-1] == items[1:]]))

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, set]]:
        """Yield every window match. Matches never cross document boundaries.

        Each tuple holds the start word offset, the exclusive end offset, the length of the longest
        match ending there, and the ids of the items that have this window.
        """
        links = self._links
        max_lengths = self._longest
        output_links = self._nearest_window
        symbols = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        for start, end in self._promising_runs(symbols, words.bounds):
            state = match_length = 0
            for match_end, symbol in enumerate(symbols[start:end].tolist(), start + 1):
                while not (target := self._move(state, symbol)):
                    state = links[state]
                    match_length = max_lengths[state]
                state, match_length = target, match_length + 1
                suffix_state = output_links[state]
                while suffix_state:
                    for size, item_ids in self._windows_of(suffix_state).items():
                        if size <= match_length:
                            yield match_end - size, match_end, match_length, item_ids
                    suffix_state = output_links[links[suffix_state]]

    def _promising_runs(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Split the input where the automaton would reset, skipping spans too short to match."""
        in_vocab = symbols >= 0
        bigram_ends = np.flatnonzero(in_vocab[:-1] & in_vocab[1:]) + 1
        bigrams = (
            symbols[bigram_ends - 1].astype(np.int64) * len(self._vocabulary)
            + symbols[bigram_ends]
        )
        extends_span = np.zeros(len(symbols) + 1, bool)
        extends_span[bigram_ends] = pc.is_in(pa.array(bigrams), self._pairs).to_numpy(
            zero_copy_only=False
        )
        extends_span[offsets] = False
        positions = np.flatnonzero(in_vocab)
        starts = positions[~extends_span[positions]]
        ends = positions[~extends_span[positions + 1]] + 1
        span_ids = np.cumsum(~extends_span[positions]) - 1
        candidates = np.unique(
            span_ids[
                positions + self._shortest_from[symbols[positions]] <= ends[span_ids]
            ]
        )
        return zip(starts[candidates].tolist(), ends[candidates].tolist())

    def _move(self, state: int, symbol: int) -> int:
        """Return the transition's target state, or 0 if none (the root is never a target)."""
        if self._symbols[state] == symbol:
            return self._targets[state]
        return self._further[state].get(symbol, 0) if state in self._further else 0

    def _set_move(self, state: int, symbol: int, target: int) -> None:
        if self._symbols[state] in (-1, symbol):
            self._symbols[state], self._targets[state] = symbol, target
        else:
            self._further.setdefault(state, {})[symbol] = target

    def _extend(self, last_state: int, symbol: int) -> int:
        if self._move(last_state, symbol):
            return self._exact_successor(last_state, symbol)
        new_state = self._add_state(0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and not self._move(state, symbol):
            self._set_move(state, symbol, new_state)
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Get or clone the state whose longest n-gram is that of ``state`` plus ``symbol``."""
        target = self._move(state, symbol)
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(self._links[target], length)
        self._symbols[clone], self._targets[clone] = (
            self._symbols[target],
            self._targets[target],
        )
        if target in self._further:
            self._further[clone] = dict(self._further[target])
        self._links[target] = clone
        while state >= 0 and self._move(state, symbol) == target:
            self._set_move(state, symbol, clone)
            state = self._links[state]
        return clone

    def _add_state(self, link: int, max_length: int) -> int:
        self._links.append(link)
        self._longest.append(max_length)
        self._symbols.append(-1)
        self._targets.append(0)
        return len(self._links) - 1

    def _index_windows(
        self, symbols: np.ndarray, offsets: np.ndarray, window_sizes: np.ndarray
    ) -> None:
        """Index items by window state and link each state to its nearest suffix with a window."""
        state_item_keys, self._sizes = array("q"), window_sizes.tolist()
        for item, (size, (start, end)) in enumerate(
            zip(self._sizes, pairwise(offsets))
        ):
            state = 0
            for prefix_length, symbol in enumerate(symbols[start:end].tolist(), 1):
                state = self._move(state, symbol)
                while self._longest[self._links[state]] >= size:
                    state = self._links[state]
                if prefix_length >= size:
                    state_item_keys.append(state * len(window_sizes) + item)
        states, self._window_items = np.divmod(
            np.unique(state_item_keys), max(len(window_sizes), 1)
        )
        counts = np.bincount(states, minlength=len(self._links))
        self._window_bounds = sizes_to_offsets(counts)
        output_links = np.where(
            counts > 0, np.arange(len(counts)), np.maximum(self._links, 0)
        )
        while not np.array_equal(
            next_links := output_links[output_links], output_links
        ):
            output_links = next_links
        self._nearest_window = array("i", output_links.astype(np.intc).tobytes())

    def _windows_of(self, state: int) -> dict[int, set]:
        item_ids_by_size = defaultdict(set)
        for item in self._window_items[
            slice(*self._window_bounds[state : state + 2])
        ].tolist():
            item_ids_by_size[self._sizes[item]].add(self._item_ids[item])
        return item_ids_by_size
