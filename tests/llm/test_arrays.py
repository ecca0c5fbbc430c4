import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import LABEL_SCHEMA, documents, with_conflicting_columns
from trailmark.llm.arrays import slices, split_words
from trailmark.llm.frames import make_elementwise_kernel, with_text_fields
from trailmark.llm.numerics import fit_linear, logistic_loss, nystrom_basis
from trailmark.llm.training import (
    balanced_sample,
    clean_binary_labels,
    count_rows_by_label,
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("aAb\x00éÉ\u00a0 \n", max_size=40), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    tokenized = [re.findall(r"[^ \n]+", text.replace("A", "a")) for text in texts]
    expected_shingles = [
        [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, 1))
            if tokens
        ]
        for tokens in tokenized
    ]
    hashes, offsets = split_words(pa.array(texts)).shingles(width)
    assert np.diff(offsets).tolist() == list(map(len, expected_shingles))
    all_shingles = sum(expected_shingles, [])
    assert (
        len(set(zip(all_shingles, hashes)))
        == len(set(all_shingles))
        == len(set(hashes))
    )


def test_slices_preserve_all_texts_and_have_bounded_size():
    texts = pa.array(["x" * size for size in (0, 5000, 10, 10, 300, 900, 0)])
    batches = [batch.to_pylist() for batch in slices(texts, 1000)]
    assert sum(batches, []) == texts.to_pylist() and all(
        sum(map(len, batch[1:])) < 1000 for batch in batches
    )


def test_kernel_runs_once_receives_valid_utf8_and_preserves_other_columns(
    spark, capsys
):
    # The last text is intentionally invalid UTF-8.
    corrupted_text = F.when(
        F.col("doc_id") == 2, F.unhex(F.lit("61FF")).cast("string")
    ).otherwise(F.col("text"))
    docs = with_conflicting_columns(
        documents(spark, [None, "ab", ""]).withColumn("text", corrupted_text),
        ["_fields", "LOUD", "a.b"],
    )
    result = with_text_fields(
        docs, make_elementwise_kernel(str.upper), "loud string"
    ).filter("loud != 'AB'")
    assert_same_rows(
        result.drop("text", "lang", "source"),
        [(0, "mine", "", "mine"), (2, "mine", "A\ufffd", "mine")],
    )
    result.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    label_expr = "if(id < 30, 'rare', if(id < 2000, 'some', 'most')) AS label"
    labelled_df = spark.range(20_000).selectExpr("id AS doc_id", label_expr)
    sample = balanced_sample(labelled_df, 430)
    label_counts = count_rows_by_label(sample)
    assert (
        sum(label_counts.values()) == 430
        and label_counts["rare"] == 30
        and abs(label_counts["some"] - label_counts["most"]) < 80
    )
    assert_same_rows(balanced_sample(labelled_df.repartition(3), 430), sample)


def test_conflicting_null_and_unknown_labels_are_ignored(spark):
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 0), (None, 1), (4, 7)],
    )
    assert_same_rows(clean_binary_labels(labels, "label"), [(1, 1), (3, 0)])


def test_logistic_fit_recovers_log_odds():
    labels = np.array([1.0, 1.0, 1.0, -1.0])
    assert np.allclose(
        fit_linear(np.ones((4, 1)), labels, logistic_loss, 0.0), np.log(3), atol=1e-3
    )


def test_nystrom_features_reproduce_kernel_with_duplicate_landmarks():
    points = np.random.default_rng(0).normal(size=(4, 9))[[0, 1, 2, 3, 3]]
    features = points @ points.T @ nystrom_basis(points @ points.T)
    assert features.shape == (5, 4) and np.allclose(
        features @ features.T, points @ points.T
    )
