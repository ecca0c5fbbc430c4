"""Toxicity classification using an SVM with a subsequence kernel.

The SVM is trained on labelled sentences, using a Nystrom approximation with a few hundred landmark
words. Because the kernel allows gaps, it also detects insults with inserted or deleted letters.
A document's score is a logistic function of the margins of all its sentences.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.arrays import to_list_array, segment_sums
from trailmark.llm.frames import with_text_fields
from trailmark.llm.numerics import (
    fit_linear,
    logistic_loss,
    nystrom_basis,
    sigmoid,
    squared_hinge_loss,
)
from trailmark.llm.subsequences import (
    FEATURE_BITS,
    build_bags_of_words,
    sentence_kernel,
    vectorize_words,
    split_sentences,
    word_kernel,
)
from trailmark.llm.training import (
    balanced_sample,
    count_rows_by_label,
    to_matrix,
    join_document_text,
)
from trailmark.session import repartition_if_small
from trailmark.sources.scratch import materialize, staged

# Features used to compute a document's score. The last is the intercept term and is always 1.
CALIBRATION_FEATURES = (
    "worst_sentence",
    "second_worst_sentence",
    "margin_per_hundred_words",
    "constant",
)

# Minimum frequency ratio (toxic vs. clean) and log-likelihood ratio for a word to count as toxic.
_MIN_LIFT = 12
_MIN_SIGNIFICANCE = 9
_MIN_STEM_CHARS = 3
_MAX_CACHED_WORDS = 400_000
_SENTENCE_SLICE_BYTES = 128 << 10


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of the sentence-level SVM and the document-level calibration.

    A sentence's margin is ``bias`` plus the dot product of ``coefficients`` and its kernel values against
    ``landmarks``; a positive margin means toxic. ``calibration`` holds the weights for a document's
    ``CALIBRATION_FEATURES``. By default, only the most toxic sentence contributes.
    """

    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = -1.0
    calibration: tuple[float, ...] = (4.0, 0.0, 0.0, 0.0)


class _ToxicityScorer:
    """Per-task scorer that collapses the model's landmarks into one weight vector and caches word margins."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._spectrum = None
        self._known: dict[str, float] = {}

    def _word_margins(self, words: np.ndarray) -> np.ndarray:
        if self._spectrum is None:
            word_indices, features, weights = vectorize_words(self._model.landmarks)
            weights *= np.array(self._model.coefficients)[word_indices]
            self._spectrum = np.bincount(features, weights, 1 << FEATURE_BITS).astype(
                np.float32
            )
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        margins = np.array([self._known.get(word, np.nan) for word in words])
        cache_misses = np.flatnonzero(np.isnan(margins))
        for batch in np.array_split(cache_misses, len(cache_misses) // 4000 + 1):
            word_indices, features, weights = vectorize_words(words[batch])
            margins[batch] = np.bincount(
                word_indices, weights * self._spectrum[features], len(batch)
            )
            self._known.update(zip(words[batch], margins[batch].tolist()))
        return margins

    def sentence_margins(self, texts: pa.Array) -> list:
        vocabulary, word_ids, offsets = build_bags_of_words(texts)
        return [
            self._model.bias
            + segment_sums(self._word_margins(vocabulary)[word_ids], offsets)
        ]

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``CALIBRATION_FEATURES`` and the toxic sentence count for each text."""
        vocabulary, word_ids, word_offsets, offsets = split_sentences(texts)
        margins = np.clip(
            self._model.bias
            + segment_sums(self._word_margins(vocabulary)[word_ids], word_offsets),
            -1,
            3,
        )
        top_margins = [
            np.sort(np.append(margins[start:stop], (-1, -1)))[:-3:-1]
            for start, stop in pairwise(offsets)
        ]
        word_counts = np.diff(word_offsets[offsets])
        density = np.sqrt(
            segment_sums(np.maximum(margins, 0), offsets) / (1 + word_counts / 100)
        )
        return np.column_stack(
            [top_margins, density, np.ones(len(texts))]
        ), segment_sums(margins > 0, offsets)

    def scores(self, texts: pa.Array) -> list:
        features, toxic_counts = self.evidence(texts)
        return [
            np.round(sigmoid((features * self._model.calibration).sum(axis=1)), 6),
            toxic_counts,
        ]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (toxicity probability), ``toxic_sentences`` and ``predicted`` (1 if ``score >= threshold``).

    Scores every sentence of ``text`` and reads no other column, so duplicate rows get the same result.
    Text that is null or has no letters is scored as having no toxic sentences. Does not shuffle.
    """
    scored = with_text_fields(
        docs,
        _ToxicityScorer(model).scores,
        "score double, toxic_sentences long",
        slice_bytes=4 << 20,
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _tokenize_sentences(texts: pa.Array) -> list:
    vocabulary, word_ids, word_offsets, offsets = split_sentences(texts)
    return [
        to_list_array(
            to_list_array(
                pa.array(vocabulary, pa.string()).take(word_ids), word_offsets
            ),
            offsets,
        )
    ]


def _extract_distinct_words(texts: pa.Array) -> list:
    vocabulary, word_ids, offsets = build_bags_of_words(texts)
    return [to_list_array(pa.array(vocabulary, pa.string()).take(word_ids), offsets)]


def _count_words_by_label(bags: DataFrame) -> DataFrame:
    """Count the distinct ``toxic`` and ``clean`` bags of words that contain each ``word``."""
    occurrences = bags.select(
        "bag", "label", F.explode("words").alias("word")
    ).distinct()
    toxic_count = F.sum("label")
    return materialize(
        occurrences.groupBy("word").agg(
            toxic_count.alias("toxic"), (F.count("*") - toxic_count).alias("clean")
        )
    )


def _select_toxic_words(word_counts: DataFrame, max_words: int) -> list[str]:
    """Return words that are significantly overrepresented in toxic bags, most frequent first.

    A rare variant of an insult can qualify through its stem, which aggregates the counts of all longer
    words with that prefix.
    """
    total_toxic, total_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return []
    prefix_lengths = F.sequence(
        F.least(F.length("word"), F.lit(_MIN_STEM_CHARS)), F.length("word")
    )
    forms = word_counts.withColumn("length", F.explode(prefix_lengths)).withColumn(
        "form",
        F.expr("if(length < length(word), concat(left(word, length), '-'), word)"),
    )
    toxic = F.sum("toxic")
    clean = F.sum("clean")
    base_rate = total_toxic / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        F.zeroifnull(count * F.log(count / (toxic + clean) / expected_rate))
        for count, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    is_toxic = (log_likelihood_ratio >= _MIN_SIGNIFICANCE) & (
        toxic / total_toxic >= _MIN_LIFT * clean / total_clean
    )
    toxic_forms = forms.groupBy("form").agg(is_toxic.alias("guilty")).filter("guilty")
    toxic_words = (
        forms.filter("toxic > 0")
        .join(toxic_forms, "form")
        .select("word", "toxic")
        .distinct()
    )
    return [
        row.word
        for row in toxic_words.orderBy(F.desc("toxic"), "word")
        .limit(max_words)
        .collect()
    ]


def label_sentences(examples: DataFrame, max_words: int = 4000) -> DataFrame:
    """Derive sentences with ``text`` and ``label`` from documents with ``doc_id``, ``text`` and ``label``.

    All sentences in a clean document are labelled clean. A sentence in a toxic document is labelled toxic
    if it contains one of the ``max_words`` most frequent words that distinguish toxic documents from clean
    ones; the rest are dropped because their labels are unknown. Sentences are deduplicated per label so
    that copies carry no extra weight.
    """
    tokenized = with_text_fields(
        examples, _tokenize_sentences, "sentences array<array<string>>"
    )
    bags = tokenized.withColumn("words", F.explode("sentences")).groupBy(
        "label", F.sort_array("words").alias("words")
    )
    sentences = materialize(bags.agg(F.min("doc_id").alias("bag")))
    toxic_words = F.split(
        F.lit(
            " ".join(_select_toxic_words(_count_words_by_label(sentences), max_words))
        ),
        " ",
    )
    labelled = sentences.filter(
        (F.col("label") == 0) | F.arrays_overlap("words", toxic_words)
    )
    return labelled.select(F.array_join("words", " ").alias("text"), "label")


def _select_landmarks(sentences: DataFrame, count: int) -> list[str]:
    """Select toxic words as landmarks, plus clean words ranked by frequency and similarity to them."""
    bags = with_text_fields(sentences, _extract_distinct_words, "words array<string>")
    word_counts = _count_words_by_label(bags.withColumn("bag", F.xxhash64("text")))
    toxic_words = _select_toxic_words(word_counts, count // 2)
    if not toxic_words:
        return []
    kernel = partial(word_kernel, landmarks=toxic_words)
    candidates = with_text_fields(
        repartition_if_small(word_counts.filter("clean > toxic")),
        lambda words: [kernel(words.to_pylist()).max(axis=1)],
        "likeness float",
        "word",
    )
    clean_words = candidates.orderBy(
        (F.pow("likeness", 4) * F.sqrt("clean")).desc(), "word"
    ).limit(count - len(toxic_words))
    return list(
        dict.fromkeys([*toxic_words, *(row.word for row in clean_words.collect())])
    )


def _fit_svm(sample: DataFrame, landmarks: list[str], penalty: float) -> ToxicityModel:
    basis = nystrom_basis(word_kernel(landmarks, landmarks)).astype(np.float32)

    def embed(texts: pa.Array) -> list:
        return [
            list(
                np.column_stack(
                    [
                        sentence_kernel(texts, landmarks) @ basis,
                        np.ones(len(texts), np.float32),
                    ]
                )
            )
        ]

    embedded = with_text_fields(
        sample, embed, "features array<float>", slice_bytes=_SENTENCE_SLICE_BYTES
    )
    table = embedded.toArrow().sort_by([("text", "ascending"), ("label", "ascending")])
    signed_labels = 2.0 * table["label"].to_numpy() - 1
    weights = fit_linear(
        to_matrix(table["features"], basis.shape[1] + 1),
        signed_labels,
        squared_hinge_loss,
        penalty,
    )
    return ToxicityModel(
        tuple(landmarks), tuple((basis @ weights[:-1]).tolist()), float(weights[-1])
    )


def fit_sentence_model(
    sentences: DataFrame,
    max_sentences: int = 16_000,
    landmarks: int = 512,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on at most ``max_sentences`` sentences with ``text`` and ``label`` (1 for toxic).

    Three quarters of the training set is a balanced sample. The rest are hard negatives: the clean
    sentences that an initial SVM scores as most toxic. These matter because a long document has many
    opportunities for a false positive. If no toxic words are found, the model classifies everything as clean.
    """
    parallelism = sentences.sparkSession.sparkContext.defaultParallelism
    with staged(
        sentences.select("text", "label").filter("text IS NOT NULL AND label IN (0, 1)")
    ) as labelled:
        landmark_words = _select_landmarks(labelled, landmarks)
        if not landmark_words:
            return ToxicityModel()
        balanced = balanced_sample(labelled, max_sentences * 3 // 4, "text").drop(
            "priority"
        )
        with staged(balanced.repartition(parallelism)) as sample:
            scorer = _ToxicityScorer(_fit_svm(sample, landmark_words, penalty))
            negatives = with_text_fields(
                labelled.filter("label = 0"), scorer.sentence_margins, "margin double"
            )
            candidates = (
                negatives.filter("margin > -1")
                .withColumn("margin", F.round("margin", 6))
                .distinct()
            )
            hard_negatives = (
                candidates.orderBy(F.desc("margin"), "text")
                .limit(max_sentences // 4)
                .drop("margin")
            )
            with staged(
                sample.union(hard_negatives).repartition(parallelism)
            ) as augmented_sample:
                return _fit_svm(augmented_sample, landmark_words, penalty)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000
) -> ToxicityModel:
    """Train on at most ``max_documents`` documents that have a ``label`` in ``labels`` (1 for toxic).

    The SVM is fitted on their sentences. The score is then calibrated on the documents themselves,
    reweighted to match the class distribution of ``labels``.
    """
    with staged(
        join_document_text(balanced_sample(labels, max_documents), docs)
    ) as examples:
        model = fit_sentence_model(label_sentences(examples))
        scorer = _ToxicityScorer(model)
        featurized = with_text_fields(
            examples,
            lambda texts: [list(scorer.evidence(texts)[0])],
            "evidence array<double>",
        )
        table = (
            featurized.select("doc_id", "label", "evidence").toArrow().sort_by("doc_id")
        )

    is_toxic = table["label"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return model
    label_counts = count_rows_by_label(labels)
    weights = (np.array([label_counts[0], label_counts[1]]) / np.bincount(is_toxic))[
        is_toxic
    ]
    features = to_matrix(table["evidence"], len(CALIBRATION_FEATURES))
    calibration = fit_linear(
        features, 2.0 * is_toxic - 1, logistic_loss, 0.5, weights / weights.mean()
    )
    return replace(model, calibration=tuple(calibration.tolist()))
