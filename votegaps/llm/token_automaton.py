"""Compile BPE merges into a deterministic finite automaton (DFA) over tokens.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts with one state that accepts every single-byte token, then applies the merges
in rank order: the merged token gets a transition wherever its left token has one, and the left
token is redirected to a new state with no transition for the right token. In the resulting DFA,
each word has exactly one path, whose labels are the word's BPE tokens.

Encoding follows that path using only table lookups. The DFA and Aho-Corasick tables both share
common blocks between rows, which keeps them at about 500 bytes per token.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from typing import NamedTuple

import numpy as np

from votegaps.llm.batches import sizes_to_offsets

# Longer words are encoded individually, since they are too rare to benefit from vectorization.
_LOCKSTEP_BYTES = 256

_BLOCK = 256


class Token(NamedTuple):
    """A token's bytes, and whether it can only occur at the end of a word."""

    spelling: bytes
    final: bool


class Merge(NamedTuple):
    """The ids of two adjacent tokens and of the token that replaces them."""

    left: int
    right: int
    merged: int


class TokenAutomaton:
    """A DFA that encodes words using ``tokens``, ordered by id, and ``merges``, ordered by rank."""

    def __init__(self, tokens: Sequence[Token], merges: Sequence[Merge]):
        self._length = np.array([len(token.spelling) for token in tokens])
        reachable = self._splice_gadgets(tokens, merges)
        self._index_spellings(
            {tokens[token]: token for token in reachable}, len(tokens)
        )

    def has_arc(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return whether ``state`` has a transition on ``token``, leading to ``target[token]``."""
        column = self._column[token]
        block = self._rows[state, column >> 8]
        return self._missing[block, (column & 255) >> 3] >> (column & 7) & 1 == 0

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words at ``offsets`` in ``data``, returning token ids and per-word offsets."""
        lengths = np.diff(offsets)
        last_token = np.zeros(len(data), np.int32)
        on_path = np.zeros(len(data), bool)
        is_long = lengths > _LOCKSTEP_BYTES
        for word_index in np.flatnonzero(is_long):
            span = slice(offsets[word_index], offsets[word_index + 1])
            self._for_single_steps()._follow_one(
                data[span], last_token[span], on_path[span]
            )
        short_indices = np.flatnonzero(~is_long & (lengths > 0))
        short_indices = short_indices[
            np.argsort(-lengths[short_indices].astype(np.int16), kind="stable")
        ]
        self._follow_all(
            data, offsets[short_indices], lengths[short_indices], last_token, on_path
        )
        return last_token[on_path].astype("<u4"), sizes_to_offsets(on_path)[offsets]

    def _follow_all(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        last_token: np.ndarray,
        on_path: np.ndarray,
    ) -> None:
        """Run a vectorized byte-by-byte pass over words sorted longest first, then backtrack.

        Every prefix has exactly one path, so only one of the tokens ending at a given byte has a
        transition from the state at its start position.
        """
        active_counts = [*len(starts) - np.cumsum(np.bincount(lengths))]
        state_before = np.zeros(len(data), np.int32)
        node = np.zeros(len(starts), np.int32)
        for byte_index, (n_active, n_continuing) in enumerate(
            zip(active_counts, active_counts[1:])
        ):
            pos = starts[:n_active] + byte_index
            node = self._step(node[:n_active], data[pos])
            token = np.append(
                self._longest[0, node[:n_continuing]],
                self._longest[1, node[n_continuing:]],
            )
            unresolved = np.arange(n_active)
            while len(unresolved):
                candidates = token[unresolved]
                source_states = state_before[
                    pos[unresolved] + 1 - self._length[candidates]
                ]
                unresolved = unresolved[~self.has_arc(source_states, candidates)]
                token[unresolved] = self._shorter[token[unresolved]]
            last_token[pos] = token
            state_before[pos[:n_continuing] + 1] = self.target[token[:n_continuing]]

        pos = starts + lengths - 1
        while len(pos):
            on_path[pos] = True
            pos = pos - self._length[last_token[pos]]
            pos, starts = pos[pos >= starts], starts[pos >= starts]

    def _for_single_steps(self) -> TokenAutomaton:
        """Return a shallow copy with the tables as memoryviews, for much faster scalar access."""
        automaton = copy(self)
        vars(automaton).update(
            {name: memoryview(table) for name, table in vars(self).items()}
        )
        return automaton

    def _follow_one(
        self, word: np.ndarray, last_token: np.ndarray, on_path: np.ndarray
    ) -> None:
        states, node = [0], 0
        for pos, byte in enumerate(word.tolist()):
            node = self._step(node, byte)
            token = self._longest[int(pos == len(word) - 1), node]
            while not self.has_arc(states[-self._length[token]], token):
                token = self._shorter[token]
            last_token[pos] = token
            states.append(self.target[token])
        pos = len(word) - 1
        while pos >= 0:
            on_path[pos] = True
            pos -= self._length[last_token[pos]]

    def _step(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        return self._by_low[self._by_high[node, byte >> 4], byte & 15]

    def _splice_gadgets(
        self, tokens: Sequence[Token], merges: Sequence[Merge]
    ) -> list[int]:
        """Build the transition table and return the ids of the reachable tokens.

        A merged token's column starts as a copy of its left token's. Columns are laid out so that
        a token and all its future copies form a contiguous range. Removing a transition then
        removes it from those copies too, so no column is ever physically copied.
        """
        base_tokens = _get_base_tokens(tokens, merges)
        subtree_size = [1] * len(tokens)
        for left, _, merged in reversed(merges):
            subtree_size[left] += subtree_size[merged]
        next_free = [0] * len(tokens)
        column = [0] * len(tokens)
        n_columns = 0
        for token in base_tokens:
            next_free[token], n_columns = n_columns, n_columns + subtree_size[token]
            column[token] = n_columns - 1

        blocks = [0, 2**_BLOCK - 1]
        start_row = np.zeros(n_columns // _BLOCK + 1, np.int32)
        target_rows = dict.fromkeys(base_tokens, start_row)
        for left, right, merged in merges:
            first_col = next_free[right]
            last_col = column[right]
            next_free[merged], next_free[left] = (
                next_free[left],
                next_free[left] + subtree_size[merged],
            )
            column[merged] = next_free[left] - 1
            if left not in target_rows or right not in target_rows:
                continue
            if (
                not blocks[target_rows[left][last_col // _BLOCK]] >> last_col % _BLOCK
                & 1
            ):
                target_rows[merged] = target_rows[right]
                target_rows[left] = _copy_without_transitions(
                    target_rows[left], first_col, last_col, blocks
                )

        states = {id(row): row for row in (start_row, *target_rows.values())}
        state_ids = {key: state for state, key in enumerate(states)}
        self.target = np.zeros(len(tokens), np.int32)
        self.target[list(target_rows)] = [
            state_ids[id(row)] for row in target_rows.values()
        ]
        self._column = np.array(column, np.int32)
        self._rows = np.array(list(states.values()))
        bits = b"".join(block.to_bytes(_BLOCK // 8, "little") for block in blocks)
        self._missing = np.frombuffer(bits, np.uint8).reshape(len(blocks), -1)
        return list(target_rows)

    def _index_spellings(self, token_ids: dict[Token, int], n_tokens: int) -> None:
        """Build an Aho-Corasick table to look up the tokens ending at a byte, longest first."""
        prefixes = {text[:end] for text, _ in token_ids for end in range(len(text) + 1)}
        nodes = {
            text: node for node, text in enumerate(sorted(sorted(prefixes), key=len))
        }
        children: list[list[tuple[int, int]]] = [[] for _ in nodes]
        for text, node in nodes.items():
            if text:
                children[nodes[text[:-1]]].append((text[-1], node))

        final_flags = (False, any(token.final for token in token_ids))
        longest = [[0] * len(nodes) for _ in final_flags]
        shorter = [0] * n_tokens
        by_high, by_low = np.zeros((2, len(nodes), 16), np.int32)
        for text, node in nodes.items():
            suffix = text[1:]
            while suffix not in nodes:
                suffix = suffix[1:]
            failure_link = nodes[suffix]
            for matches, is_final in zip(longest, final_flags):
                matches[node] = token_ids.get((text, is_final), matches[failure_link])
                if matches[node] != matches[failure_link]:
                    shorter[matches[node]] = matches[failure_link]
            row = by_high[node]
            row[:] = by_high[failure_link]
            for byte, child in children[node]:
                by_low[child] = by_low[row[byte >> 4]]
                by_low[child, byte & 15] = row[byte >> 4] = child
        self._by_high, self._by_low = by_high, by_low
        self._longest, self._shorter = np.array(longest, np.int32), np.array(
            shorter, np.int32
        )


def _get_base_tokens(tokens: Sequence[Token], merges: Sequence[Merge]) -> list[int]:
    """Validate the vocabulary and merges, and return the ids of the single-byte tokens."""
    base_tokens = [
        token for token, (token_bytes, _) in enumerate(tokens) if len(token_bytes) == 1
    ]
    if len({tokens[token] for token in base_tokens}) != 256 * len(
        {is_final for _, is_final in tokens}
    ):
        raise ValueError("the vocabulary must have a token for every byte")
    defined = set(base_tokens)
    for merge in merges:
        if (
            merge.left not in defined
            or merge.right not in defined
            or merge.merged in defined
        ):
            raise ValueError(f"{merge} must make a new token from earlier ones")
        defined.add(merge.merged)
    return base_tokens


def _copy_without_transitions(
    row: np.ndarray, first_col: int, last_col: int, blocks: list[int]
) -> np.ndarray:
    """Copy a state's row, removing the transitions from ``first_col`` through ``last_col``."""
    new_row = row.copy()
    new_row[first_col // _BLOCK + 1 : last_col // _BLOCK] = 1
    for block_index in {first_col // _BLOCK, last_col // _BLOCK}:
        low = max(first_col - block_index * _BLOCK, 0)
        high = min(last_col + 1 - block_index * _BLOCK, _BLOCK)
        new_row[block_index] = len(blocks)
        blocks.append(blocks[row[block_index]] | (1 << high) - (1 << low))
    return new_row
