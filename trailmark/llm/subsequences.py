"""Sentences as bags of words, and the gap-weighted subsequence kernel between them. This runs inside tasks.

Two words are alike to the extent that they share subsequences of three or four characters, each
skipped character costing a factor ``DECAY``; so "stuupid" and "stpid" stay close to "stupid". The kernel
of two sentences is the sum over their pairs of distinct words, which keeps one insult from drowning
in a long sentence.
"""

import re
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailmark.llm.arrays import (
    GOLDEN_RATIO_64,
    unique_per_segment,
    run_start_mask,
    segment_indices,
    segment_sums,
)

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_SKIPPED_CHARS = 2
DECAY = 0.7
FEATURE_BITS = 22
# Longer sentences and longer unbroken runs of characters are cut into several.
MAX_SENTENCE_WORDS = 16
MAX_WORD_CHARS = 48

_SUBSEQUENCE_OFFSETS = [
    (0, *rest)
    for length in SUBSEQUENCE_LENGTHS
    for rest in combinations(range(1, length + MAX_SKIPPED_CHARS), length - 1)
]
_SPACED_LETTERS_PATTERN = r"(?:^|\s)[a-z](?: [a-z]){3,}(?:[\s.,!?]|$)"
_LONG_WORD_PATTERN = rf"[^ ]{{{MAX_WORD_CHARS}}}"


class TokenizedSentences(NamedTuple):
    """Sentence ``s`` has the words ``vocabulary[words[word_bounds[s] : word_bounds[s + 1]]]``, each once.

    The sentences of text ``t`` are ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray
    bounds: np.ndarray


def _normalize_spacing(text: str) -> str:
    """Close up letters that are written with spaces between them, and break up overlong runs."""
    closed = re.sub(
        _SPACED_LETTERS_PATTERN, lambda run: f" {run[0].replace(' ', '')} ", text
    )
    return " ".join(re.findall(rf"[^ ]{{1,{MAX_WORD_CHARS}}}", closed))


def split_sentences(texts: pa.Array) -> TokenizedSentences:
    """Cut texts at line breaks and at full stops. Words are in lower case and keep only their letters."""
    texts = pc.replace_substring(pc.utf8_lower(texts), "\n", ". ")
    odd = pc.match_substring_regex(
        texts, f"{_SPACED_LETTERS_PATTERN}|{_LONG_WORD_PATTERN}"
    )
    texts = pc.replace_with_mask(
        texts,
        odd,
        pa.array(map(_normalize_spacing, texts.filter(odd).to_pylist()), texts.type),
    )
    split = pc.utf8_split_whitespace(texts)
    tokens = split.flatten().dictionary_encode()
    text_bounds = split.offsets.to_numpy()
    spelled = pc.replace_substring_regex(
        tokens.dictionary, r"\PL+", ""
    ).dictionary_encode()
    vocabulary = spelled.dictionary.to_numpy(zero_copy_only=False)
    used = tokens.indices.to_numpy()

    opens = np.append(
        True,
        pc.match_substring_regex(tokens.dictionary, "[.!?]$").to_numpy(False)[used],
    )
    opens[text_bounds] = True
    opens[:-1] = (
        segment_indices(np.diff(np.flatnonzero(opens)))[1] % MAX_SENTENCE_WORDS == 0
    )
    starts = np.flatnonzero(opens)
    cells = np.sort(
        (np.cumsum(opens[:-1]) - 1) << 32 | spelled.indices.to_numpy()[used]
    )
    cells = cells[run_start_mask(cells) & (vocabulary != "")[cells & 0xFFFFFFFF]]
    firsts = np.flatnonzero(run_start_mask(cells >> 32))
    bounds = np.searchsorted(starts[cells[firsts] >> 32], text_bounds)
    return TokenizedSentences(
        vocabulary, cells & 0xFFFFFFFF, np.append(firsts, len(cells)), bounds
    )


class SubsequenceVectors(NamedTuple):
    """Sparse vectors of unit length, one per word, whose products are the kernel. Subsequences are hashed."""

    words: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def vectorize_words(words: list[str] | np.ndarray) -> SubsequenceVectors:
    """The weighted subsequences of each word, with marks for its beginning and its end."""
    codes = np.frombuffer(
        "".join(f"^{word}$" for word in words).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64) + 2
    owners, places = segment_indices(lengths)
    room, entries = lengths[owners] - places, []
    for shape in _SUBSEQUENCE_OFFSETS:
        starts = np.flatnonzero(room > shape[-1])
        hashes = np.zeros(len(starts), np.uint64)
        for offset in shape:
            hashes = (hashes + codes[starts + offset]) * GOLDEN_RATIO_64
        cells = owners[starts] << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(
            np.int64
        )
        entries.append(cells << 4 | (shape[-1] + 1 - len(shape)))
    entries = np.sort(np.concatenate(entries))
    firsts = np.flatnonzero(run_start_mask(entries >> 4))
    cells = entries[firsts] >> 4
    weights = np.add.reduceat((DECAY ** np.arange(16))[entries & 15], firsts)
    owners = cells >> FEATURE_BITS
    norms = np.sqrt(np.bincount(owners, weights**2))
    return SubsequenceVectors(
        owners, cells & ((1 << FEATURE_BITS) - 1), weights / norms[owners]
    )


def word_kernel(words: list[str] | np.ndarray, landmarks: list[str]) -> np.ndarray:
    """The kernel of each word with each landmark."""
    theirs = vectorize_words(landmarks)
    order = np.argsort(theirs.features, kind="stable")
    kernel = np.zeros((len(words), len(landmarks)), np.float32)
    for start in range(0, len(words), 500):
        rows, ours = kernel[start : start + 500], vectorize_words(
            words[start : start + 500]
        )
        first, stop = (
            np.searchsorted(theirs.features[order], ours.features, side)
            for side in ("left", "right")
        )
        own, step = segment_indices(stop - first)
        other = order[first[own] + step]
        cells = ours.words[own] * len(landmarks) + theirs.words[other]
        rows[:] = np.bincount(
            cells, ours.weights[own] * theirs.weights[other], rows.size
        ).reshape(rows.shape)
    return kernel


def build_bags_of_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text taken as one sentence: the vocabulary, each text's distinct words in it, and their bounds."""
    sentences = split_sentences(texts)
    return sentences.vocabulary, *unique_per_segment(
        sentences.words, sentences.word_bounds[sentences.bounds]
    )


def sentence_kernel(texts: pa.Array, landmarks: list[str]) -> np.ndarray:
    """The kernel of each text, taken as one sentence, with each landmark word."""
    vocabulary, words, bounds = build_bags_of_words(texts)
    return segment_sums(word_kernel(vocabulary, landmarks)[words], bounds)
