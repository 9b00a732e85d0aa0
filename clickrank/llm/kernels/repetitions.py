"""Find maximal repetitions (runs) in word sequences with a suffix automaton and a link-cut tree.

Each automaton state is labelled with the last end position of its substrings (`colour`). The
suffixes of the current prefix form one suffix-link path, so appending a word relabels exactly that
path. A link-cut tree stores each path segment with a common label as a splay tree, and visits an
amortised O(log n) segments per word. If a segment's longest substring is at least as long as the
distance to its last end position, the two occurrences are adjacent or overlap, so a square (tandem
repeat) with that period ends at the new word.
"""

from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickrank.llm.kernels.arrays import (
    GOLDEN,
    mix64,
    offsets_to_row_ids,
    run_bounds,
    slices_by_text_bytes,
)
from clickrank.llm.kernels.words import Words, split_on_whitespace

NONE, ROOT = 0, 1
RUNS = pa.list_(pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64())))


class Run(NamedTuple):
    """A span of `length` words from `start` that repeats every `period` words."""

    start: int
    length: int
    period: int


class LastEnds:
    """A link-cut tree over suffix links. Each splay root stores its path's last end position."""

    def __init__(self, capacity: int) -> None:
        self.up, self.left, self.right = ([NONE] * capacity for _ in range(3))
        self.colour = [-1] * capacity

    def link(self, leaf: int, parent: int) -> None:
        """Attach a new state to its parent as a single-node path."""
        self.up[leaf] = parent

    def insert_above(self, node: int, new_node: int) -> None:
        """Insert a new state between a node and its parent, on the node's path."""
        self._splay(node)
        left_child = self.left[node]
        self.left[new_node], self.up[left_child] = left_child, new_node
        self.left[node], self.up[new_node] = new_node, node

    def access(self, leaf: int, end: int) -> list[tuple[int, int]]:
        """Set the last end position to `end` along the path from a new leaf to the root.

        Return the deepest state and previous end position of each segment on that path.
        """
        parents = self.up
        right = self.right
        last_end = self.colour
        segments, child, node = [], leaf, parents[leaf]
        while node != NONE:
            self._splay(node)
            segments.append((node, last_end[node]))
            last_end[right[node]] = last_end[node]
            right[node] = child
            child, node = node, parents[node]
        last_end[child] = end
        return segments

    def _splay(self, node: int) -> None:
        parents = self.up
        left = self.left
        right = self.right
        while node in (left[parent := parents[node]], right[parent]):
            grandparent = parents[parent]
            if parent in (left[grandparent], right[grandparent]):
                self._rotate(
                    parent
                    if (left[grandparent] == parent) == (left[parent] == node)
                    else node
                )
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        parents = self.up
        left = self.left
        right = self.right
        parent = parents[node]
        grandparent = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        same_side[parent], opposite_side[node] = opposite_side[node], parent
        parents[same_side[parent]], parents[parent], parents[node] = (
            parent,
            node,
            grandparent,
        )
        self.colour[node] = self.colour[parent]


class SuffixAutomaton:
    """A minimal suffix automaton, built incrementally over at most `n_words` words."""

    def __init__(self, n_words: int) -> None:
        self.moves: list[dict[Hashable, int]] = [{}, {}]
        self.longest = [0, 0]
        self.links = [NONE, NONE]
        self.last = ROOT
        self.ends = LastEnds(2 * n_words + 2)

    def append(self, word: Hashable) -> list[tuple[int, int]]:
        """Append a word and return (state, previous end position) for previously seen suffixes."""
        transitions = self.moves
        max_lengths = self.longest
        links = self.links
        state = self.last
        new_state = self._add({}, max_lengths[self.last] + 1, ROOT)
        while state != NONE and word not in transitions[state]:
            transitions[state][word] = new_state
            state = links[state]
        if state != NONE:
            links[new_state] = target = transitions[state][word]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = self._add(
                    dict(transitions[target]), max_lengths[state] + 1, links[target]
                )
                self.ends.insert_above(target, clone)
                links[new_state] = links[target] = clone
                while transitions[state].get(word) == target:
                    transitions[state][word] = clone
                    state = links[state]
        self.last = new_state
        self.ends.link(new_state, links[new_state])
        return self.ends.access(new_state, max_lengths[new_state] - 1)

    def _add(self, transitions: dict[Hashable, int], max_length: int, link: int) -> int:
        self.moves.append(transitions)
        self.longest.append(max_length)
        self.links.append(link)
        return len(self.links) - 1


def all_runs(words: Sequence[Hashable]) -> Iterator[Run]:
    """Yield every maximal periodic span that is at least twice as long as its smallest period.

    A segment's longest substring is the longest common suffix at its two end positions, so each
    square is already left-maximal. It is emitted at the last word before its period breaks.
    """
    automaton = SuffixAutomaton(len(words))
    for end, word in enumerate(words):
        is_last = end + 1 == len(words)
        for state, prev_end in automaton.append(word):
            period = end - prev_end
            match_length = automaton.longest[state]
            if period <= match_length and (
                is_last or words[end + 1] != words[prev_end + 1]
            ):
                yield Run(prev_end + 1 - match_length, match_length + period, period)


class RunFinder(NamedTuple):
    """Finds runs of at least `min_words` words and `min_repeats` periods."""

    min_words: int
    min_repeats: int

    def describe(self, texts: pa.Array) -> pa.Array:
        """Return a struct per text: `runs` sorted by start and period, and the `collapsed` text."""
        runs = [
            text_runs
            for chunk in slices_by_text_bytes(texts)
            for text_runs in self.runs(split_on_whitespace(texts[chunk]))
        ]
        text_bytes = texts.cast(pa.large_binary()).fill_null(b"")
        collapsed = [
            _collapse(text.as_py().split(), text_runs)
            for text, text_runs in zip(text_bytes, runs)
        ]
        columns = [
            pa.array(runs, RUNS),
            pa.array(collapsed, pa.binary()).view(pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])

    def runs(self, words: Words) -> list[list[Run]]:
        """Return the runs in each text."""
        runs_by_text: list[list[Run]] = [[] for _ in words.bounds[1:]]
        for text_idx, start, stop in self.echoing_stretches(words):
            span_words = (
                words.data[words.starts[start] : words.stops[stop - 1]]
                .tobytes()
                .split()
            )
            runs_by_text[text_idx] += [
                run._replace(start=run.start + start - int(words.bounds[text_idx]))
                for run in all_runs(span_words)
                if run.length >= max(self.min_words, self.min_repeats * run.period)
            ]
        return [
            sorted(text_runs, key=lambda run: (run.start, run.period))
            for text_runs in runs_by_text
        ]

    def echoing_stretches(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, stop) for word spans covered by n-grams repeated in a text.

        A run without its first period equals the run without its last, and together they cover it.
        Every run is therefore contained in such a span, so ordinary prose can skip the automaton.
        Hash collisions are harmless because they only widen the spans.
        """
        ngram_size = self.min_words - self.min_words // self.min_repeats
        text_idx = offsets_to_row_ids(words.bounds)
        ngram_hashes = mix64(
            text_idx[: max(len(text_idx) - ngram_size + 1, 0)].view(np.uint64)
        )
        for offset in range(ngram_size):
            ngram_hashes = (
                ngram_hashes * GOLDEN
                + words.hashes[offset : offset + len(ngram_hashes)]
            )
        sorted_hashes = np.sort(ngram_hashes)
        duplicates = np.unique(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        ngram_starts = np.flatnonzero(np.isin(ngram_hashes, duplicates))
        ngram_stops = np.zeros(len(text_idx), np.int64)
        ngram_stops[ngram_starts] = ngram_starts + ngram_size
        is_covered = np.maximum.accumulate(ngram_stops) > np.arange(len(ngram_stops))
        offsets = run_bounds(is_covered, text_idx)
        starts, stops = offsets[:-1], offsets[1:]
        is_candidate = is_covered[starts] & (stops - starts >= self.min_words)
        return zip(
            text_idx[starts[is_candidate]].tolist(),
            starts[is_candidate].tolist(),
            stops[is_candidate].tolist(),
        )


def _collapse(words: list[bytes], runs: list[Run]) -> bytes:
    output_words, position = [], 0
    for start, stop in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        output_words += words[position:start]
        position = max(position, stop)
    return b" ".join(output_words + words[position:])
