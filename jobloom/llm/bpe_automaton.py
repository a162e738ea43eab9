"""Compile BPE merges into a deterministic finite automaton (DFA) over tokens.

The DFA accepts exactly the token sequences that BPE produces (Berglund, Martens and van der Merwe,
"Constructing a BPE Tokenization DFA", 2024). Construction starts from a single state with a
self-loop for every byte. Each merge of ``left`` and ``right`` then makes two changes:

- wherever ``left right`` can be read, a merged-token transition to the same state is added;
- transitions on ``left`` are redirected to a copy of their target with no transition on ``right``.

All transitions on a token share one target, so a state is identified by the tokens it rejects. A
state that rejects a token also rejects every later token that extends it to the right. Columns of
the transition table are ordered to keep these adjacent, so a row is stored as a few rejected ranges.

A word's encoding is the unique accepted path whose labels concatenate to that word. Merge ranks are
not needed at encoding time.
"""

from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from jobloom.llm.arrays import get_bytes_and_offsets, list_array, lengths_to_offsets

_NONE = -1
# Below this many words, a vectorized step is slower than one scalar step per word.
_MIN_VECTORIZED_BATCH = 16


class Automaton(NamedTuple):
    """The DFA transition table and a label trie for finding candidate tokens at each position.

    Token-indexed arrays end with a sentinel, selected by ``_NONE``, for the start state or no token.
    """

    target_row: np.ndarray
    column: np.ndarray
    refused_bounds: np.ndarray
    label_length: np.ndarray
    next_shorter: np.ndarray
    trie_steps: np.ndarray
    trie_node: np.ndarray
    trie_token: np.ndarray

    def has_arc(self, previous: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return whether the state reached by ``previous`` has a transition on ``token``."""
        cell = self.target_row[previous] + self.column[token]
        return np.searchsorted(self.refused_bounds, cell, "right") % 2 == 0

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words into token ids, vectorized across words.

        Uses longest-match-first search with backtracking. Only one accepted path reaches any
        position, so no position is entered twice and the search runs in linear time.
        """
        data, offsets = get_bytes_and_offsets(words)
        longest_match = self._longest_labels(data, offsets)
        path = np.full(len(data), _NONE, np.int32)
        start, end = offsets[:-1], offsets[1:]
        position, token = start, longest_match[start]
        while len(position) >= _MIN_VECTORIZED_BATCH:
            previous = np.where(position > start, path[position - 1], _NONE)
            backtrack = token == _NONE
            advance = ~backtrack & self.has_arc(previous, token)
            # Each token is recorded at its last byte and cleared from there when backtracking.
            path[position[backtrack] - 1] = _NONE
            token = np.where(backtrack, previous, token)
            position = position + self.label_length[token] * (
                advance.astype(np.int64) - backtrack
            )
            path[position[advance] - 1] = token[advance]
            token = np.where(advance, longest_match[position], self.next_shorter[token])
            active = position < end
            start = start[active]
            end = end[active]
            position = position[active]
            token = token[active]
        for search_state in zip(
            start.tolist(), end.tolist(), position.tolist(), token.tolist()
        ):
            self._finish_alone(
                *search_state, memoryview(longest_match), memoryview(path)
            )
        return list_array(
            path[path != _NONE], lengths_to_offsets(path != _NONE)[offsets]
        )

    def _finish_alone(
        self,
        start: int,
        end: int,
        position: int,
        token: int,
        longest_match: memoryview,
        path: memoryview,
    ) -> None:
        """Finish encoding one word with a scalar loop when too few remain to vectorize."""
        row, column, bounds, length, next_shorter = map(memoryview, self[:5])
        while position < end:
            previous = path[position - 1] if position > start else _NONE
            if token == _NONE:
                path[position - 1] = _NONE
                position = position - length[previous]
                token = next_shorter[previous]
            elif bisect_right(bounds, row[previous] + column[token]) % 2 == 0:
                position += length[token]
                path[position - 1], token = token, longest_match[position]
            else:
                token = next_shorter[token]

    def _longest_labels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each byte and ends within the same word."""
        longest_match = np.full(len(data) + 1, _NONE, np.int32)
        start = position = np.arange(len(data))
        end = np.repeat(offsets[1:], np.diff(offsets))
        node = np.zeros(len(data), np.int64)
        while len(start):
            edge_key = node * 256 + data[position]
            edge_index = np.searchsorted(self.trie_steps, edge_key).clip(
                max=len(self.trie_steps) - 1
            )
            has_edge = self.trie_steps[edge_index] == edge_key
            node = self.trie_node[edge_index]
            is_token = has_edge & (self.trie_token[node] != _NONE)
            longest_match[start[is_token]] = self.trie_token[node[is_token]]
            active = has_edge & (position + 1 < end)
            start = start[active]
            position = position[active] + 1
            end = end[active]
            node = node[active]
        return longest_match


def compile_merges(
    labels: Sequence[bytes], merges: Sequence[tuple[int, int, int]]
) -> Automaton:
    """Build the DFA from each token's bytes and the ``(left, right, merged)`` ids in rank order."""
    byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
    if len(byte_tokens) != 256:
        raise ValueError("every byte needs a token")
    known_tokens = set(byte_tokens)
    for left, right, merged in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError("each merge must make a new token of two earlier ones")
        known_tokens.add(merged)

    # Assign each token a contiguous column range: its own column, then its extensions, newest first.
    width = [1] * len(labels)
    for left, _, merged in reversed(merges):
        width[left] += width[merged]
    column = [0] * (len(labels) + 1)
    unused_end = [0] * len(labels)
    for token, start in zip(
        byte_tokens,
        lengths_to_offsets([width[token] for token in byte_tokens]).tolist(),
    ):
        column[token], unused_end[token] = start, start + width[token]

    target_state: dict[int, tuple[int, ...]] = dict.fromkeys(byte_tokens, ())
    for left, right, merged in merges:
        rejected_range = column[right], unused_end[right]
        unused_end[merged] = unused_end[left]
        column[merged] = unused_end[left] = unused_end[left] - width[merged]
        if left in target_state and right in target_state:
            state = target_state[left]
            insert_index = bisect_right(state, column[right])
            if insert_index % 2 == 0:
                target_state[merged] = target_state[right]
                target_state[left] = (
                    state[:insert_index] + rejected_range + state[insert_index:]
                )

    states = dict.fromkeys([(), *target_state.values()])
    row_offsets = {
        state: index * (len(labels) + 1) for index, state in enumerate(states)
    }
    return Automaton(
        np.array(
            [
                row_offsets[target_state.get(token, ())]
                for token in range(len(labels) + 1)
            ]
        ),
        np.array(column),
        np.fromiter(
            (
                offset + bound
                for state, offset in row_offsets.items()
                for bound in state
            ),
            np.int64,
        ),
        np.array([*map(len, labels), 0]),
        *_build_label_trie(
            labels, sorted(target_state, key=lambda token: len(labels[token]))
        ),
    )


def _build_label_trie(
    labels: Sequence[bytes], tokens_by_length: Sequence[int]
) -> tuple[np.ndarray, ...]:
    next_shorter = np.full(len(labels) + 1, _NONE, np.int32)
    edges: dict[int, int] = {}
    token_by_node: dict[int, int] = {}
    for token in tokens_by_length:
        node, prefix_token = 0, _NONE
        for byte in labels[token]:
            prefix_token = token_by_node.get(node, prefix_token)
            node = edges.setdefault(node * 256 + byte, len(edges) + 1)
        token_by_node[node], next_shorter[token] = token, prefix_token
    edge_keys, nodes = np.array(sorted(edges.items())).T.copy()
    node_tokens = np.array(
        [token_by_node.get(node, _NONE) for node in range(len(edges) + 1)], np.int32
    )
    return next_shorter, edge_keys, nodes, node_tokens
