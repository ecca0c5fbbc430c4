import random

import pytest

from tests.builders import column, make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LABEL_SCHEMA,
    BLANK_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from trailmark.llm import quality
from trailmark.schemas import DOUBLE, LONG, build_struct

STRENGTH_SCHEMA = build_struct(doc_id=LONG, strength=DOUBLE)
PREFERENCE_SCHEMA = build_struct(winner=LONG, loser=LONG)


def test_ranker_learns_full_order_from_adjacent_preferences(spark):
    rng = random.Random(0)

    def make_noisy_text(noise_level: int) -> str:
        return " ".join(
            word + "###" * (rng.random() < noise_level / 3)
            for word in prose(rng, 150).split()
        )

    pairs = [(doc_id, doc_id + 1) for doc_id in range(160) if doc_id % 4 < 3] + [
        (None, 1),
        (0, 999),
        (5, 5),
    ]
    docs_df = documents(spark, [make_noisy_text(doc_id % 4) for doc_id in range(160)])
    ranker = quality.fit_ranker(
        with_conflicting_columns(docs_df.union(docs_df), ["traits"]),
        make_df(spark, PREFERENCE_SCHEMA, pairs),
    )
    trailing_junk_text = prose(rng, 2000) + " ###" * 200_000
    unseen_df = with_conflicting_columns(
        documents(
            spark, [*map(make_noisy_text, range(4)), trailing_junk_text, None, ""]
        ),
        ["strength"],
    )
    strengths = column(quality.with_strength(unseen_df, ranker), "strength", "doc_id")
    assert (
        strengths[:4] == sorted(strengths[:4], reverse=True)
        and strengths[4] < strengths[1]
    )
    assert strengths[5] == strengths[6]


def test_preference_pairs_cover_every_labelled_document(spark):
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id >= 10)) for doc_id in range(60)]
    )
    pairs = quality.preferences_from_labels(labels_df, opponents=3).collect()
    assert len(set(pairs)) == len(pairs) == 150
    assert {pair.winner for pair in pairs} == set(range(10, 60)) and {
        pair.loser for pair in pairs
    } == set(range(10))


@pytest.mark.parametrize(
    ("share", "kept"), [(0, 10), (0.2, 8), (0.3, 8), (0.5, 5), (1, 0)]
)
def test_quantile_threshold_rejects_fraction_without_splitting_ties(spark, share, kept):
    strengths_df = make_df(
        spark,
        STRENGTH_SCHEMA,
        enumerate([-9.0, -1.0, 0.5, 0.5, 0.5, 0.51, 2.0, 3.0, 4.0, 50.0]),
    )
    predictions_df = quality.with_quality_prediction(
        with_conflicting_columns(strengths_df, ["score"]),
        quality.quantile_threshold(strengths_df, share),
    )
    rows = predictions_df.orderBy("doc_id").collect()
    assert [row.predicted for row in rows] == [0] * (10 - kept) + [1] * kept
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_low_quality_fraction_reflects_corpus_despite_biased_labels(spark):
    rng = random.Random(1)
    docs_df = documents(
        spark, [junk(rng) if doc_id < 30 else prose(rng) for doc_id in range(300)]
    )
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id >= 30)) for doc_id in range(10, 50)]
    )
    strengths_df = quality.with_strength(
        docs_df, quality.fit_ranker(docs_df, quality.preferences_from_labels(labels_df))
    )
    assert quality.estimate_low_quality_fraction(
        strengths_df, labels_df
    ) == pytest.approx(0.1)


@pytest.mark.parametrize(
    ("texts", "labels"), [([], []), ([*BLANK_TEXTS, "fine"], [(3, 1)])]
)
def test_rejects_nothing_without_both_label_classes(spark, texts, labels):
    docs_df = documents(spark, texts)
    labels = make_df(spark, LABEL_SCHEMA, labels)
    strengths_df = quality.with_strength(
        docs_df, quality.fit_ranker(docs_df, quality.preferences_from_labels(labels))
    )
    predictions_df = quality.with_quality_prediction(
        strengths_df,
        quality.quantile_threshold(
            strengths_df, quality.estimate_low_quality_fraction(strengths_df, labels)
        ),
    )
    assert_same_rows(predictions_df.select("predicted"), [(1,)] * len(texts))
