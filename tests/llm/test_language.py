import math
import random

import pytest

from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    BLANK_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from trailmark.llm.language import (
    fit_language_model,
    identify_language,
    split_passages,
    ngram_presence_matrix,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, prose(rng, 30, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    edge_case_rows = [
        rows[0],
        (None, "no id", "zz"),
        (100, None, "zz"),
        (101, "123", "zz"),
        (102, "no language", None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_df(spark, DOCUMENT_SCHEMA, rows + edge_case_rows),
            ["label", "priority"],
        ),
        60,
        24,
    )


def test_kernel_equals_cosine_similarity_of_ngram_sets():
    def char_ngrams(text: str) -> set[str]:
        return {
            text[i : i + length]
            for length in range(1, 5)
            for i in range(len(text) - length + 1)
        }

    vector_a, vector_b = ngram_presence_matrix(
        split_passages("Banana, BAND!") + split_passages("12 bandanas")
    )
    ngrams_a = char_ngrams(" banana band ")
    ngrams_b = char_ngrams(" bandanas ")
    assert vector_a @ vector_b == pytest.approx(
        len(ngrams_a & ngrams_b) / math.sqrt(len(ngrams_a) * len(ngrams_b))
    )


def test_identifies_unseen_texts_and_marks_texts_without_letters_undetermined(
    spark, model
):
    rng = random.Random(1)
    mixed_language_text = prose(rng, 2000, "aa") + " " + prose(rng, 100_000, "bb")
    texts = [
        *(prose(rng, 12, lang) for lang in SYLLABLES),
        mixed_language_text,
        *BLANK_TEXTS,
        "12 + 3 😀",
        "日本語",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts * 2), ["lang", "score", "_fields"]
    )
    rows = (
        identify_language(docs, model)
        .orderBy("doc_id")
        .drop("doc_id", "text")
        .collect()
    )
    assert (
        model.languages == tuple(SYLLABLES) and rows[: len(texts)] == rows[len(texts) :]
    )
    assert [row.lang_pred for row in rows[:8]] == [
        *SYLLABLES,
        "bb",
        *["und"] * 4,
    ] and rows[8].lang_pred in SYLLABLES
    assert all(0.8 < row.score <= 1 for row in rows[:4]) and {
        row.score for row in rows[4:8]
    } == {0}
    assert {row["_fields"] for row in rows} == {"mine"}


def test_empty_input_produces_empty_model_and_empty_result(spark, model):
    empty_df = documents(spark, [])
    assert identify_language(empty_df, model).isEmpty()
    predictions = identify_language(
        documents(spark, ["word"]), fit_language_model(empty_df)
    )
    assert_same_rows(predictions.select("lang_pred", "score"), [("und", 0.0)])
