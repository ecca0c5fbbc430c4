"""Vectorized tokenization and shingling of text batches using flat NumPy arrays. Runs on executors."""

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The odd 64-bit integer nearest to 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ROW_BYTES = 64


def slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of a batch, each limited to about ``max_bytes`` plus one text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts.slice(start, stop - start)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment, given the segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = offsets[:-1] < offsets[1:]
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    totals = np.zeros((len(non_empty), *values.shape[1:]), non_empty_sums.dtype)
    totals[non_empty] = non_empty_sums
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, and return the values with their new offsets."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], sizes_to_offsets(segment_sums(is_first, offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, using the SplitMix64 constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordBatch(NamedTuple):
    """A batch of tokenized texts. The words of text ``i`` have indices ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def spell(self, start: int, stop: int) -> list[bytes]:
        """Return the words with indices from ``start`` (inclusive) to ``stop`` (exclusive)."""
        return (
            self.data[self.starts[start] : self.ends[stop - 1]].split()
            if start < stop
            else []
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of each ``width``-word shingle, in order, and the per-text offsets.

        A non-empty text with fewer than ``width`` words produces a single shingle.
        """
        word_counts = np.diff(self.bounds)
        text_ids, positions = segment_indices(word_counts)
        remaining_words = word_counts[text_ids] - positions
        hashes = self.hashes.copy()
        for shift in range(1, width):
            factor = np.uint64(pow(int(GOLDEN_RATIO_64), shift, 1 << 64))
            hashes[:-shift] += (
                self.hashes[shift:] * factor * (remaining_words[:-shift] > shift)
            )
        is_shingle_start = (remaining_words >= width) | (positions == 0)
        return mix64(hashes[is_shingle_start]).view(np.int64), sizes_to_offsets(
            np.maximum(word_counts - width + 1, word_counts > 0)
        )


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordBatch:
    """Tokenize texts on ASCII separators, lowercase ASCII letters, and hash each word."""
    translation_table = bytes.maketrans(
        separators + string.ascii_uppercase.encode(),
        b" " * len(separators) + string.ascii_lowercase.encode(),
    )
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
    word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]

    # Read each word in 8-byte blocks, and hash each block together with its distance from the end of the word.
    block_counts = (ends - starts + 7) // 8
    word_ids, block_positions = segment_indices(block_counts)
    block_starts = starts[word_ids] + 8 * block_positions
    remaining_bytes = ends[word_ids] - block_starts
    blocks = (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[block_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes = segment_sums(
        mix64(mix64(blocks) + remaining_bytes.view(np.uint64)),
        sizes_to_offsets(block_counts),
    )
    return WordBatch(
        data,
        starts,
        ends,
        hashes,
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in encoded])),
    )
