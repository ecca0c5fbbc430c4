"""Toxicity model tests. The insults are synthetic test data."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.builders import column, make_df
from tests.llm.corpus import (
    LABEL_SCHEMA,
    BLANK_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from trailmark.llm.subsequences import DECAY, split_sentences, word_kernel
from trailmark.llm.toxicity import (
    fit_sentence_model,
    fit_toxicity_model,
    score_toxicity,
)
from trailmark.schemas import INT, STRING, build_struct

INSULTS = ["dimwit", "numbskull", "blockhead"]


def make_toxic_text(rng: random.Random, *insults: str, length: int = 60) -> str:
    tokens = prose(rng, length).split()
    for insult in insults:
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def test_word_kernel_sums_gap_weighted_shared_subsequences():
    def get_subsequence_weights(word: str) -> Counter:
        padded_word, weights = f"^{word}$", Counter()
        for indices in (
            indices
            for length in (3, 4)
            for indices in combinations(range(len(padded_word)), length)
        ):
            if (n_skipped := indices[-1] - indices[0] + 1 - len(indices)) <= 2:
                weights["".join(padded_word[i] for i in indices)] += DECAY**n_skipped
        return weights

    def dot_product(left: str, right: str) -> float:
        return sum(
            weight * get_subsequence_weights(right)[subsequence]
            for subsequence, weight in get_subsequence_weights(left).items()
        )

    vocabulary = ["dimwit", "dimmwit", "banana", "a", "ёжик"]
    for left, row in zip(vocabulary, word_kernel(vocabulary, vocabulary)):
        expected = [
            dot_product(left, right)
            / math.sqrt(dot_product(left, left) * dot_product(right, right))
            for right in vocabulary
        ]
        assert row.tolist() == pytest.approx(expected, abs=1e-6)


def test_split_sentences_breaks_on_punctuation_and_newlines_and_normalizes_words():
    vocabulary, word_ids, word_offsets, sentence_offsets = split_sentences(
        pa.array(["", "One t.w-o! 12\nd o l t Ä\nend", "..", "x"])
    )
    sentences = [
        set(vocabulary[word_ids[start:stop]])
        for start, stop in zip(word_offsets, word_offsets[1:])
    ]
    assert sentences == [
        {"one", "two"},
        {"dolt", "ä"},
        {"end"},
        {"x"},
    ] and sentence_offsets.tolist() == [0, 0, 3, 3, 4]


def test_sentence_model_detects_obfuscated_insults(spark):
    rng = random.Random(0)
    rows = [(" ".join(words(rng, 8)), 0) for _ in range(300)] + [
        (None, 1),
        ("", 0),
        ("unlabelled", None),
    ]
    rows += [(make_toxic_text(rng, insult, length=8), 1) for insult in INSULTS * 20]
    model = fit_sentence_model(
        make_df(spark, build_struct(text=STRING, label=INT), rows + rows[-1:]),
        landmarks=32,
    )
    obfuscated_insults = [
        "DIMWIT",
        "dimmwit",
        "d.i.m.w.i.t",
        "d i m w i t",
        "numskull",
        "numb5skxull",
        "blockkheads",
    ]
    clean_texts = [prose(rng) for _ in range(20)] + [
        make_toxic_text(rng, "number", "without")
    ]
    docs_df = documents(
        spark,
        [make_toxic_text(rng, insult) for insult in obfuscated_insults] + clean_texts,
    )
    assert column(score_toxicity(docs_df, model), "predicted", "doc_id") == [1] * len(
        obfuscated_insults
    ) + [0] * len(clean_texts)


def test_model_trained_on_document_labels_scores_edge_case_texts(spark):
    rng = random.Random(1)
    texts = [
        (
            make_toxic_text(rng, *rng.sample(INSULTS, 2))
            if doc_id % 5 == 0
            else prose(rng, 60)
        )
        for doc_id in range(200)
    ]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(210)]
    )
    model = fit_toxicity_model(
        with_conflicting_columns(
            documents(spark, texts + BLANK_TEXTS), ["label", "words"]
        ),
        labels_df,
    )

    long_text = prose(rng, 100_000)
    toxic_text = make_toxic_text(rng, "dimwit", "bloockhead")
    unseen_texts = [
        toxic_text,
        toxic_text,
        f"{long_text} {make_toxic_text(rng, *INSULTS)}",
        long_text,
        "ka" * 50_000,
        *BLANK_TEXTS,
    ]
    rows = (
        score_toxicity(
            with_conflicting_columns(documents(spark, unseen_texts), ["score"]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [1, 1, 1, 0, 0, 0, 0, 0] and rows[
        0
    ].score == rows[1].score
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_model_trained_on_empty_table_predicts_non_toxic(spark):
    model = fit_toxicity_model(documents(spark, []), make_df(spark, LABEL_SCHEMA))
    assert column(
        score_toxicity(documents(spark, ["dimwit", None]), model), "predicted"
    ) == [0, 0]
    assert score_toxicity(documents(spark, []), model).isEmpty()
