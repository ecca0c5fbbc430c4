"""Language identification with a string kernel.

The kernel is a blended-spectrum presence kernel: the number of character n-grams, of all lengths up to
``MAX_NGRAM_LENGTH``, that two passages share, normalized to 1 for identical passages. A one-vs-rest
ridge regression is fitted per language in the span of a few landmark passages (the Nystrom method).
A long text is represented by the length-weighted mean of its passages.
"""

from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.frames import with_text_fields
from trailmark.llm.numerics import nystrom_basis
from trailmark.llm.training import balanced_sample, to_matrix, join_document_text
from trailmark.sources.scratch import staged

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 4
# N-grams are hashed into 2^15 features. Passages are short enough that most of them stay zero.
FEATURE_HASH_BITS = 15
PASSAGE_CHARS = 4096
_PASSAGE_BATCH_SIZE = 32
_SPACE_CODE_POINT = np.uint32(ord(" "))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def split_passages(text: str) -> list[np.ndarray]:
    """Lowercase the text, collapse each run of non-letters to a space, and split it into equal-length passages."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    if not is_letter.any():
        return []
    code_points = np.where(is_letter, code_points, _SPACE_CODE_POINT)[
        is_letter | np.append(True, is_letter[:-1])
    ]
    return (
        [code_points]
        if len(code_points) <= PASSAGE_CHARS
        else np.array_split(code_points, -(-len(code_points) // PASSAGE_CHARS))
    )


def ngram_presence_matrix(passages: list[np.ndarray]) -> np.ndarray:
    """Return an L2-normalized n-gram presence row per passage. The dot product of two rows is their kernel."""
    matrix = np.zeros((len(passages), 1 << FEATURE_HASH_BITS), np.float32)
    for row, code_points in zip(matrix, passages):
        ngram_hashes = code_points * _HASH_MULTIPLIER
        for length in range(1, MAX_NGRAM_LENGTH + 1):
            row[(ngram_hashes >> (32 - FEATURE_HASH_BITS)).astype(np.intp)] = 1
            ngram_hashes = (ngram_hashes[:-1] + code_points[length:]) * _HASH_MULTIPLIER
        row /= np.sqrt(row @ row)
    return matrix


def _project_texts(
    texts: pa.Array, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's presence vector multiplied by ``matrix``, and a mask of the texts that contain letters."""
    totals = np.zeros((len(texts), matrix.shape[1]))
    lengths = np.zeros(len(texts))
    indexed_passages = (
        (i, passage)
        for i, text in enumerate(texts.to_pylist())
        for passage in split_passages(text)
    )
    for batch in batched(indexed_passages, _PASSAGE_BATCH_SIZE):
        text_indices, passages = map(list, zip(*batch))
        passage_lengths = np.array([len(passage) for passage in passages])
        np.add.at(
            totals,
            text_indices,
            ngram_presence_matrix(passages) @ matrix * passage_lengths[:, None],
        )
        np.add.at(lengths, text_indices, passage_lengths)
    return totals / np.maximum(lengths, 1)[:, None], lengths > 0


def _compute_kernel_rows(texts: pa.Array, landmarks: list[np.ndarray]) -> list:
    return [list(_project_texts(texts, ngram_presence_matrix(landmarks).T)[0])]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier, with one column of ``weights`` per language.

    ``weights`` is the product of the landmark presence matrix and the regression coefficients. Precomputing
    it reduces scoring to one narrow matrix multiplication, regardless of the number of landmarks.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> list:
        if not self.languages:
            return [[UNDETERMINED_LANGUAGE] * len(texts), np.zeros(len(texts))]
        scores, has_letters = _project_texts(texts, self.weights)
        clipped_scores = np.maximum(scores, 1e-9)
        predictions = np.where(
            has_letters,
            np.array(self.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED_LANGUAGE,
        )
        return [
            predictions,
            np.round(
                has_letters * clipped_scores.max(axis=1) / clipped_scores.sum(axis=1), 4
            ),
        ]


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 6000,
    landmarks: int = 256,
    ridge_penalty: float = 0.01,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text`` on a class-balanced sample of at most ``max_examples`` rows.

    Documents with a null id, a null language or no letters are ignored. If none remain, the model
    predicts undetermined for every text. Use at least about 20 ``landmarks`` per language.
    """
    labeled = docs.select(
        "doc_id", F.col("lang").cast("string").alias("label")
    ).dropna()
    sample = join_document_text(balanced_sample(labeled, max_examples), docs)
    with staged(sample.filter(F.col("text").rlike(r"\p{L}"))) as examples:
        first_passage = F.substring(
            "text", F.regexp_instr("text", F.lit(r"\p{L}")), PASSAGE_CHARS - 2
        ).alias("opening")
        landmark_docs = (
            examples.select("priority", "doc_id", first_passage)
            .orderBy("priority", "doc_id")
            .limit(landmarks)
        )
        landmark_passages = [
            passage
            for row in landmark_docs.collect()
            for passage in split_passages(row.opening)
        ]
        if not landmark_passages:
            return LanguageModel((), np.zeros((1 << FEATURE_HASH_BITS, 0)))
        kernel_df = with_text_fields(
            examples,
            partial(_compute_kernel_rows, landmarks=landmark_passages),
            "kernel array<double>",
        )
        table = (
            kernel_df.select("doc_id", "label", "kernel").toArrow().sort_by("doc_id")
        )

    languages, labels = np.unique(table["label"].to_numpy(), return_inverse=True)
    landmark_matrix = ngram_presence_matrix(landmark_passages)
    basis = nystrom_basis(landmark_matrix @ landmark_matrix.T)
    features = to_matrix(table["kernel"], len(landmark_passages)) @ basis
    targets = labels[:, None] == np.arange(len(languages))
    coefficients = np.linalg.solve(
        features.T @ features + ridge_penalty * np.eye(basis.shape[1]),
        features.T @ targets,
    )
    return LanguageModel(
        tuple(languages),
        (landmark_matrix.T @ (basis @ coefficients).astype(np.float32)).astype(float),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its share of the positive outputs across languages, without a shuffle.

    The prediction depends only on the full ``text``, so duplicate rows get the same result. A text that is
    null, empty or has no letters is ``und`` with score 0. Ties are broken alphabetically.
    """
    return with_text_fields(docs, model.predict, "lang_pred string, score double")
