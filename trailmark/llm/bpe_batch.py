"""The dynamic program of ``bpe`` for many words at once, one byte position after the other. This runs inside tasks.

Pieces that begin alike share their table, so each distinct prefix is solved once. Tokens are numbered in
order of birth: the 256 bytes, the same with the word-end mark, and then one per merge.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from trailmark.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    segment_indices,
    segment_sums,
)
from trailmark.llm.bpe import BYTE_SYMBOLS, PrefixTokenCounter

_WORD_END_OFFSET = 256
_MERGED_TOKEN_OFFSET = 512
# Longer pieces are too few to be worth stepping through together.
_MAX_PIECE_BYTES = 200


class _PrefixLevel(NamedTuple):
    """The distinct prefixes of one length: the shorter one and the byte that make each, its last token and count."""

    parents: np.ndarray
    symbols: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray


class BatchTokenCounter:
    """Leaves to ``counter`` only the words in which a character can change how earlier ones are split."""

    def __init__(self, counter: PrefixTokenCounter):
        self._counter = counter
        numbers = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
        numbers |= {
            symbol + counter.word_end: _WORD_END_OFFSET + byte
            for byte, symbol in enumerate(BYTE_SYMBOLS)
        }
        numbers |= {
            left + right: _MERGED_TOKEN_OFFSET + rank
            for rank, (left, right) in enumerate(counter.merges)
        }
        self._parts = np.array(
            [(numbers[left], numbers[right]) for left, right in counter.merges]
        ).reshape(-1, 2)
        self._ranks = pd.Index(self._parts[:, 0] << 32 | self._parts[:, 1])

        # A trie of the tokens spelled backwards. Node 0 is the root, and edge n leads to node n + 1.
        spellings = [(symbol,) for symbol in range(_MERGED_TOKEN_OFFSET)]
        for left, right in self._parts.tolist():
            spellings.append(spellings[right] + spellings[left])
        edges, ends = {}, {}
        for token in counter.born:
            node = 0
            for symbol in spellings[numbers[token]]:
                node = edges.setdefault(
                    node * _MERGED_TOKEN_OFFSET + symbol, len(edges) + 1
                )
            ends[node] = numbers[token]
        self._edges = pd.Index(list(edges))
        self._token_at = np.array(
            [ends.get(node, -1) for node in range(len(edges) + 1)]
        )

    def steps(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """By how much the count changes at a space before each word and at its characters; and the words' bounds."""
        text = " ".join(["", *words])
        bounds = sizes_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        letters, alphabet = pd.factorize(
            np.frombuffer(text.encode("utf-32-le"), np.uint32)
        )
        kinds, spellings, plain = zip(*map(self._counter.describe, map(chr, alphabet)))
        kinds = np.array(kinds)
        widths = np.array([len(spelling) for spelling in spellings])

        opens = (
            run_start_mask(pd.factorize(kinds)[0][letters])
            | (kinds == "digit")[letters]
        )
        owners, places = segment_indices(widths[letters])
        symbols = np.frombuffer(b"".join(spellings), np.uint8)[
            sizes_to_offsets(widths)[letters[owners]] + places
        ]
        offsets = sizes_to_offsets(widths[letters])
        starts = offsets[:-1][opens]
        lengths = np.diff(starts, append=len(symbols))
        brief = lengths <= _MAX_PIECE_BYTES

        counts = np.append(
            0, self._closed_counts(symbols, starts[brief], lengths[brief])
        )[offsets[1:]]
        counts *= widths[letters] > 0
        steps = (counts - np.roll(counts, 1) * ~opens).astype(np.int32)

        odd = ~np.array(plain)[letters]
        odd[np.flatnonzero(opens)[~brief]] = True
        odd[[special.start() for special in self._counter.special.finditer(text)]] = (
            True
        )
        for word in np.flatnonzero(segment_sums(odd, bounds)):
            steps[bounds[word] + 1 : bounds[word + 1]] = np.diff(
                self._counter.counts(words[word]), prepend=0
            )
        return steps, bounds

    def _closed_counts(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """For each byte of the pieces, the number of tokens if its piece ended there."""
        closed = np.zeros(len(symbols), np.int64)
        prefixes = np.zeros(len(starts), np.int64)
        table = [_PrefixLevel(*np.array([[0], [0], [-1], [0]]))]
        for length in range(lengths.max(initial=0)):
            longer = lengths > length
            starts, lengths = starts[longer], lengths[longer]
            prefixes, distinct = pd.factorize(
                prefixes[longer] << 8 | symbols[starts + length]
            )
            parents, last = distinct >> 8, distinct & 255
            tokens, counts = self._last_tokens(
                table, np.tile(parents, 2), np.append(last, last + _WORD_END_OFFSET)
            )
            table.append(
                _PrefixLevel(parents, last, tokens[: len(last)], counts[: len(last)])
            )
            closed[starts + length] = counts[len(last) + prefixes]
        return closed

    def _last_tokens(
        self, table: list[_PrefixLevel], before: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """For each prefix and symbol after it: the suffix that stays apart from what precedes it, and the count."""
        found = np.zeros((2, len(before)), np.int64)
        pending = np.arange(len(before))
        nodes = 0
        for shorter in reversed(table):
            nodes = self._edges.get_indexer(nodes * _MERGED_TOKEN_OFFSET + symbols) + 1
            tokens = self._token_at[nodes]
            fits = tokens >= 0
            cases, pairs = pd.factorize(
                shorter.tokens[before[fits]] << 32 | tokens[fits]
            )
            fits[fits.copy()] = self._stay_apart(pairs >> 32, pairs & 0xFFFFFFFF)[cases]
            found[:, pending[fits]] = tokens[fits], shorter.counts[before[fits]] + 1
            if fits.all():
                break
            pending = pending[~fits]
            nodes = nodes[~fits]
            before = before[~fits]
            symbols = shorter.symbols[before]
            before = shorter.parents[before]
        return found

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        apart = np.ones(len(left), bool)
        pending = np.arange(len(left))
        pairs = np.stack([left, right])
        until = np.full((2, len(left)), len(self._parts))
        while len(pending):
            ranks = self._ranks.get_indexer(pairs[0] << 32 | pairs[1])
            crossing = (ranks >= 0) & (ranks < until[0]) & (ranks <= until[1])
            apart[pending[crossing]] = False
            open_cases = ~crossing & (pairs.max(axis=0) >= _MERGED_TOKEN_OFFSET)
            pending = pending[open_cases]
            pairs = pairs[:, open_cases]
            until = until[:, open_cases]
            younger = (pairs[0] <= pairs[1]).astype(np.int64), np.arange(len(pending))
            until[younger] = pairs[younger] - _MERGED_TOKEN_OFFSET
            pairs[younger] = self._parts[until[younger], 1 - younger[0]]
        return apart
