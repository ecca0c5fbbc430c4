import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.builders import column
from tests.compare import assert_same_rows
from tests.llm.corpus import BLANK_TEXTS, documents, prose, with_conflicting_columns
from trailmark.llm import tokens
from trailmark.llm.bpe import PrefixTokenCounter
from trailmark.llm.plans import TOKENIZER_FILE

# Inputs that can shift token boundaries: contractions, length-changing case mappings, combining marks,
# unusual whitespace and special tokens.
EDGE_CASE_FRAGMENTS = [
    *"aabestrvlmd'' \n\t!.<|>019İΣßé日😀ǅ\u212b\u0301\u0323\u1100\u1161\u11a8\u00a0\x85\x1c\x00\u2000\u0338=\ufeff",
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'re",
        "'LL",
        "the",
        "</w>",
        "aaaaaaa",
        "!!!!!",
        "  ",
    ),
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def count(path):
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


def test_prefix_counts_match_reference_tokenizer(spark, path, count):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(1500)
    ]
    texts += [
        "a" * 300,
        *(
            prose(rng, 20, language)
            for language in ("aa", "bb", "cc")
            for _ in range(10)
        ),
    ]
    expected = [
        [count(text[:length]) for length in range(len(text) + 1)] for text in texts
    ]
    assert (
        column(
            tokens.with_prefix_counts(documents(spark, texts), path),
            "prefix_tokens",
            "doc_id",
        )
        == expected
    )
    counter = PrefixTokenCounter(Path(path).read_text())
    assert [[0, *counter.counts(text)] for text in texts] == expected


def test_token_count_handles_null_empty_duplicate_and_long_texts(spark, path, count):
    texts = [
        *BLANK_TEXTS,
        "same",
        "same",
        prose(random.Random(0), 100_000),
        "ab" * 20_000,
    ]
    counts_df = tokens.with_prefix_counts(
        with_conflicting_columns(documents(spark, texts), ["prefix_tokens", "_fields"]),
        path,
    )
    expected = [(doc_id, count(text), "mine") for doc_id, text in enumerate(texts)]
    assert_same_rows(
        counts_df.select("doc_id", tokens.token_count(), "_fields"), expected
    )
    assert tokens.with_prefix_counts(documents(spark, []), path).isEmpty()


def test_truncation_keeps_longest_prefix_within_budget_when_counts_are_non_monotonic(
    spark, path, count
):
    text = "an international conversation"
    budgets = range(-1, 6)
    assert count("an internationa") > count("an international")
    counts_df = tokens.with_prefix_counts(documents(spark, [text, None]), path)
    longest_prefixes = [
        max(
            text[:end]
            for end in range(len(text) + 1)
            if count(text[:end]) <= max(budget, 0)
        )
        for budget in budgets
    ]
    result_cols = [
        *map(tokens.truncated, budgets),
        tokens.prefix_token_count(15),
        tokens.prefix_token_count(999),
    ]
    assert_same_rows(
        counts_df.select(result_cols),
        [(*longest_prefixes, count(text[:15]), 3), (*[None] * len(budgets), 0, 0)],
    )


def test_prefix_counts_match_byte_level_bpe_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(1)
    reference_tokenizer = Tokenizer.from_file(path)
    texts = [
        "".join(
            rng.choices(
                [*EDGE_CASE_FRAGMENTS, "'ll", "\n\n", "\r\n"], k=rng.randrange(14)
            )
        )
        for _ in range(1500)
    ]
    texts += [
        *BLANK_TEXTS,
        "a" * 300,
        " " * 80 + "b",
        *(prose(rng, 40, language) for language in ("aa", "bb", "cc")),
    ]
    expected = [
        [
            len(reference_tokenizer.encode(text[:length], add_special_tokens=False))
            for length in range(len(text) + 1)
        ]
        for text in (text or "" for text in texts)
    ]
    assert (
        column(
            tokens.with_prefix_counts(documents(spark, texts), path),
            "prefix_tokens",
            "doc_id",
        )
        == expected
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        PrefixTokenCounter('{"model": {"type": "WordPiece"}}')
