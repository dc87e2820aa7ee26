"""Language identification with error-correcting output codes over byte n-grams.

Each language has a codeword. For every bit of it, a binary classifier learns
from hashed trigrams whether a text belongs to the languages with that bit set.
Decoding weighs each bit's loss by how well that classifier tells the language
apart, and takes the language with the nearest codeword. Two codewords about
equally near mark the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import byte_classes, pieces, text_bytes

UNKNOWN = "und"
BUCKETS = 1 << 14
AMBIGUOUS = 0.05  # nearest and second codeword differ by less than this share of the loss
_PIECE = 1 << 20
# Letters keep their byte; digits, blanks and punctuation all become one word border.
_LETTERS = byte_classes("".join(chr(c) for c in range(128) if not chr(c).isalpha()))


def codewords(classes: int) -> np.ndarray:
    """One row of -1 and 1 for each class, far apart from each other.

    Up to six classes get every way to divide them in two; more get rows of a Hadamard matrix.
    """
    if classes <= 6:
        columns = [[1] + [1 if n >> k & 1 else -1 for k in range(classes - 1)] for n in range(2 ** (classes - 1) - 1)]
        return np.array(columns, np.float64).reshape(-1, max(classes, 1)).T
    rows = np.ones((1, 1))
    while len(rows) < classes:
        rows = np.block([[rows, rows], [rows, -rows]])
    own = rows[:classes, 1:]
    return own[:, np.abs(own.sum(axis=0)) < classes]  # a column that divides nothing teaches nothing


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of consecutive texts with letters in them, and where each text's begin (n + 1 bounds)."""
    data, offsets = text_bytes(column)
    own = _LETTERS[data].astype(np.uint32)
    n = len(own)
    if n < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    codes = ((own[:-2] * 0x9E3779B1 ^ own[1:-1] * 0x85EBCA6B ^ own[2:] * 0xC2B2AE35) * np.uint32(0x27D4EB2F)) >> np.uint32(18)
    keep = own[1:-1] != 0
    inner = offsets[1:-1]  # trigrams across two texts belong to neither
    for back in (1, 2):
        keep[inner[(inner >= back) & (inner - back < n - 2)] - back] = False
    total = np.concatenate(([0], np.cumsum(keep)))
    return codes[keep].astype(np.int64), total[np.minimum(offsets, n - 2)]


@dataclass
class LanguageModel:
    """Codewords, the weight of each trigram for each bit, and each bit's weight for each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliance: np.ndarray
    expected: np.ndarray

    @classmethod
    def from_counts(cls, counts: dict[str, np.ndarray]) -> LanguageModel:
        languages = sorted(counts)
        code = codewords(len(languages))
        shares = np.array([(counts[x] + 0.5) / (counts[x].sum() + 0.5 * BUCKETS) for x in languages])
        weights = np.zeros((BUCKETS, code.shape[1]), np.float32)
        for bit in range(code.shape[1]):
            one, other = shares[code[:, bit] > 0].mean(axis=0), shares[code[:, bit] < 0].mean(axis=0)
            weights[:, bit] = np.log(one / other)
        typical = np.abs(shares @ weights) + 1e-9  # how far each bit's classifier sets each language apart
        return cls(languages, code, weights, typical / typical.sum(axis=1, keepdims=True) if code.shape[1] else typical,
                   typical)

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """For each text, its language, a score from 0 to 1, and whether it is ambiguous."""
        codes, bounds = trigrams(column)
        sizes = np.diff(bounds)
        margins = np.zeros((len(sizes), self.weights.shape[1]))
        if len(codes):
            filled = np.flatnonzero(sizes)
            margins[filled] = np.add.reduceat(self.weights[codes], bounds[filled], axis=0) / sizes[filled, None]
        # Loss of bit b for language l: a hinge on the margin relative to what the language usually gets.
        relative = margins[:, None, :] * self.code / self.expected
        losses = (np.clip(1 - relative, 0, 4) * self.reliance).sum(axis=2)
        order = np.argsort(losses, axis=1, kind="stable")
        rows = np.arange(len(sizes))
        best = losses[rows, order[:, 0]]
        second = losses[rows, order[:, 1]] if losses.shape[1] > 1 else np.full(len(sizes), 1.0)
        score = np.clip((second - best) / (second + best + 1e-9), 0, 1)
        names = [self.languages[i] if any_letter(text) else UNKNOWN for i, text in zip(order[:, 0], column)]
        unknown = np.array([n == UNKNOWN for n in names], bool)
        score[unknown] = 0
        return names, score, unknown | (score < AMBIGUOUS)


def any_letter(text: pa.Scalar) -> bool:
    return text.is_valid and any(map(str.isalpha, text.as_py()))


def learn_languages(labelled: DataFrame) -> LanguageModel | None:
    """Learn from every row with a text and a lang; None if there is none. Memory grows with the number of languages."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for piece in pieces(batch, limit=_PIECE):
                codes, bounds = trigrams(piece["text"])
                for lang, a, b in zip(piece["lang"].to_pylist(), bounds[:-1], bounds[1:]):
                    if lang not in counts:
                        counts[lang] = np.zeros(BUCKETS, np.int64)
                    counts[lang] += np.bincount(codes[a:b], minlength=BUCKETS)
        for lang, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()),
                                              pa.array(own[at], pa.int64())], names=["lang", "bucket", "n"])

    found: dict[str, np.ndarray] = {}
    rows = (labelled.where("text is not null and lang is not null").select("text", "lang")
            .mapInArrow(of, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    for r in rows.toLocalIterator():
        found.setdefault(r["lang"], np.zeros(BUCKETS, np.int64))[r["bucket"]] = r["n"]
    return LanguageModel.from_counts(found) if found else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of every text: doc_id, lang_pred, score and ambiguous.

    Only the text counts. A text that is null or has no letters is ``und`` with
    score 0; so is every text if there is no model. Rows stay as many as they were.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, limit=_PIECE):
                n = piece.num_rows
                names, score, ambiguous = (sent.value.predict(piece["text"]) if sent.value is not None else
                                           ([UNKNOWN] * n, np.zeros(n), np.ones(n, bool)))
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(ambiguous)],
                    names=["doc_id", "lang_pred", "score", "ambiguous"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(of, "doc_id long, lang_pred string, score double, ambiguous boolean"))
