"""Language identification with a string kernel.

Two texts are as similar as the character n-grams that both contain: a presence kernel over
a blended spectrum of one to three characters, normalised for length. Kernel ridge
regression, one class against the rest, is fitted in the span of a few landmark texts
(the Nystroem approximation). A kernel to the landmarks is a product of presence vectors, so
the landmarks and their coefficients fold into one matrix, and scoring is a product of a
batch of presence vectors with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.llm.samples import fold, labelled_sample

LONGEST_GRAM = 3
DIMENSIONS = 1 << 15    # n-grams are hashed to so many presence bits
TRAIN_TEXTS = 400       # at most so many training texts of each language
LANDMARKS = 60          # of each language
RIDGE = 1e-3
ROWS = 64               # texts in one matrix product
UNDETERMINED = "und"

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_SHIFT = np.uint32(32 - DIMENSIONS.bit_length() + 1)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray     # DIMENSIONS x languages
    offsets: np.ndarray     # share of each language in training


def presence(text: str, out: np.ndarray) -> None:
    """Set in ``out`` the bits of all n-grams of the whole text, in any case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    grams = np.zeros(len(codes), np.uint32)
    for n in range(min(LONGEST_GRAM, len(codes))):
        grams = (grams[:len(codes) - n] + codes[n:] + np.uint32(1)) * _FACTORS[n]
        out[(grams ^ (grams >> np.uint32(15))) * _FACTORS[0] >> _SHIFT] = 1


def presence_matrix(texts: list[str]) -> np.ndarray:
    """A row of unit length for each text."""
    rows = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(rows, texts, strict=True):
        presence(text, row)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def train_languages(rows: list[tuple[str, str]]) -> LanguageModel:
    """Fit on ``(text, language)`` rows; no rows give a model without languages."""
    languages = tuple(sorted({language for _, language in rows}))
    if not rows:
        return LanguageModel((), np.zeros((DIMENSIONS, 0), np.float32), np.zeros(0))
    truth = np.array([languages.index(language) for _, language in rows])
    features = presence_matrix([text for text, _ in rows])
    marks = features[np.concatenate([np.flatnonzero(truth == k)[:LANDMARKS] for k in range(len(languages))])]
    targets = np.eye(len(languages))[truth]
    offsets = targets.mean(axis=0)
    to_marks = (features @ marks.T).astype(float)
    between = (marks @ marks.T).astype(float)
    system = to_marks.T @ to_marks + RIDGE * len(rows) * between + 1e-6 * np.eye(len(marks))
    coefficients = np.linalg.solve(system, to_marks.T @ (targets - offsets))
    return LanguageModel(languages, (marks.T @ coefficients).astype(np.float32), offsets)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs``, from its whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text when the
    model knows no language. ``score`` is the regression value of the language found, held
    to 0 to 1. Ties go to the first language in alphabetical order. Other columns are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            rows = np.flatnonzero(batch.column("lettered").to_numpy(zero_copy_only=False))
            for start in range(0, len(rows) if model.languages else 0, ROWS):
                part = rows[start:start + ROWS]
                values = presence_matrix(batch.column("text").take(pa.array(part)).to_pylist()) \
                    @ model.weights + model.offsets
                for row, best, value in zip(part, values.argmax(axis=1), values.max(axis=1), strict=True):
                    names[row] = model.languages[best]
                    scores[row] = min(max(value, 0.0), 1.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                names=["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col("doc_id").cast("long"), "text", lettered).mapInArrow(
        scored, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three of four folds of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    learned = docs.where(fold("doc_id", 4) != 2)
    model = train_languages(labelled_sample(learned, learned, "lang", TRAIN_TEXTS))
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
