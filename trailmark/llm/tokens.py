"""Token counts for every prefix of a text, for counting and truncating without re-tokenizing.

``with_prefix_counts`` runs the dynamic programming algorithm once, and its output column can be persisted.
The other helpers are native Spark expressions over that column. Counts are not monotonic: a longer prefix
can have fewer tokens than a shorter one, for example when its last letter completes a common word.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.arrays import sizes_to_offsets, to_list_array
from trailmark.llm.bpe import (
    PrefixTokenCounter,
    SpacePreservingTokenCounter,
    preserves_whitespace,
)
from trailmark.llm.bpe_batch import BatchTokenCounter
from trailmark.llm.frames import TextKernel, make_elementwise_kernel, with_text_fields


def _compute_prefix_counts(texts: pa.Array, counter: BatchTokenCounter) -> list:
    """Assemble each text's prefix counts from those of the distinct words. This relies on no token spanning a space."""
    word_lists = pc.split_pattern(texts, " ")
    words = word_lists.flatten().dictionary_encode()
    deltas, delta_offsets = counter.steps(
        words.dictionary.to_numpy(zero_copy_only=False).tolist()
    )
    counts = np.cumsum(
        to_list_array(deltas, delta_offsets).take(words.indices).flatten().to_numpy(),
        dtype=np.int32,
    )
    offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    counts -= np.repeat(counts[offsets[:-1]], np.diff(offsets))
    return [to_list_array(counts, offsets)]


def _build_prefix_count_kernel(tokenizer_json: str) -> TextKernel:
    if preserves_whitespace(tokenizer_json):
        counter = SpacePreservingTokenCounter(tokenizer_json)
        return make_elementwise_kernel(
            lambda text: np.array([0, *counter.counts(text)], np.int32)
        )
    return partial(
        _compute_prefix_counts,
        counter=BatchTokenCounter(PrefixTokenCounter(tokenizer_json)),
    )


def with_prefix_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``prefix_tokens``, where element ``n`` (0-based) is the token count of the first ``n`` characters of ``text``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. It must define a byte-level BPE, either
    plain or lowercased with end-of-word markers; other tokenizers are rejected. No BOS or EOS token is added,
    and a special token's string in the text counts as that token. Null or empty text gives ``[0]``.
    Time and memory are linear in the text length, and rows are processed independently without a shuffle.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        kernel = _build_prefix_count_kernel(file.read())
    return with_text_fields(
        docs, kernel, "prefix_tokens array<int>", slice_bytes=3 << 20
    )


def token_count() -> Column:
    """Return the token count of the full text."""
    return F.element_at("prefix_tokens", -1).cast("long")


def prefix_token_count(n_chars: int | Column) -> Column:
    """Return the token count of the first ``n_chars`` characters of the text."""
    return F.get(
        "prefix_tokens",
        F.least(F.lit(n_chars), F.size("prefix_tokens") - 1).cast("int"),
    ).cast("long")


def max_chars_within_budget(budget: int | Column) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, or 0 for a negative budget."""
    budget = F.greatest(F.lit(budget), F.lit(0))
    position_from_end = F.array_position(
        F.reverse(F.transform("prefix_tokens", lambda count: count <= budget)), True
    )
    return F.size("prefix_tokens") - F.when(token_count() <= budget, 1).otherwise(
        position_from_end
    )


def truncated(budget: int | Column) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens."""
    return F.left("text", max_chars_within_budget(budget).cast("int"))
