"""Language identification with error-correcting output codes.

Every language has a code word of bits.  Each bit has its own binary classifier, a
naive Bayes model over byte trigrams that tells the languages with the bit set from
the others.  A text's bits are decoded to the language whose code word costs least
under a logistic loss, so a few wrong or unsure bits do no harm; a text for which the
second-best language costs hardly more is flagged as ambiguous.

Decoding always names the nearest language, also for noise.  ``fit`` tells how well the
text's trigrams suit that language: the mean of their log likelihood ratios against
evenly spread trigrams.  Texts below ``FIT_AT_LEAST`` are in none of the languages learnt.

Training only sums trigram counts per language, so it covers every labelled text given
and its result is bounded by languages times trigram slots.

Defined cases: a text that is null or has no letter gets ``und``, score and fit 0.  Rows
without a label are not learnt from; repeated rows count as often as they occur.  Without
any label every text gets ``und``.  The fit of a text with letters is null if there were no
labelled texts, or so few that most trigrams were never seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import documents
from footfall.llm.words import byte_blocks

UNKNOWN = "und"
SLOTS = 1 << 14
# Scores below this mean that two languages fit about equally well.
AMBIGUOUS_BELOW = 0.6
# Twice, on tables of 51,282 labelled texts of which a third was held out, the lowest fit of
# the held-out texts was 1.39 and 1.08, and that of all texts 0.85: short ones, half of them
# numbers and addresses.  Thirty or more symbols with one letter stay below 0.5, random letters
# below 0; hexadecimal digits reach 0.6, so some of them pass.
FIT_AT_LEAST = 0.5
# One odd trigram, as in keys and addresses, counts against a text by no more than this.
_WORST_FIT = -1.0

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[:ord("A")] = 32  # digits, punctuation and controls only separate
_LOWER[ord("["):ord("a")] = 32


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, +1 or -1
    weights: np.ndarray  # slots x bits, log likelihood ratio of a trigram
    fits: np.ndarray  # languages x slots, log likelihood ratio against even shares; NaN if too little was learnt


def code_words(languages: int) -> np.ndarray:
    """Code words that differ in at least half of their bits, as +1 and -1.

    Up to 5 languages use every way to split them in two, more use the rows of a
    Hadamard matrix.
    """
    if languages <= 5:
        bits = [(1, *rest) for rest in product((1, -1), repeat=languages - 1) if -1 in rest] or [(1,) * languages]
        return np.array(bits).T
    rows = np.array([[1]])
    while len(rows) < languages:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[:languages, 1:]


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The slot of the trigram that begins at each byte; after the end of its text come spaces."""
    first = _LOWER[data]
    second, third = np.append(first[1:], 32), np.append(first[2:], [32, 32])[:len(first)]
    ends = offsets[1:][offsets[1:] > 0]
    second[ends - 1] = third[ends - 1] = 32
    third[ends[ends > 1] - 2] = 32
    mixed = (first << 16 | second.astype(np.uint32) << 8 | third.astype(np.uint32)) * np.uint32(0x9E3779B1)
    return mixed >> np.uint32(32 - SLOTS.bit_length() + 1)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = np.array(batch.column("lang").to_pylist(), object)
        for first, data, offsets in byte_blocks(batch.column("text")):
            slots = _trigrams(data, offsets)
            for row in range(len(offsets) - 1):
                part = np.bincount(slots[offsets[row]:offsets[row + 1]], minlength=SLOTS)
                label = labels[first + row]
                totals[label] = totals[label] + part if label in totals else part
    for label, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([label] * len(used)), pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())],
            ["lang", "slot", "n"],
        )


def train(docs: DataFrame) -> Model:
    """Learn from ``text`` and ``lang`` of every row that has both."""
    rows = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = rows.mapInArrow(_counts, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    if not languages:
        return Model([], np.zeros((0, 1), int), np.zeros((SLOTS, 1), np.float32), np.full((1, SLOTS), np.nan, np.float32))
    table = np.full((len(languages), SLOTS), 0.5)
    table[np.searchsorted(languages, found["lang"].to_pylist()), found["slot"].to_numpy()] += found["n"].to_numpy()
    shares = table / table.sum(1, keepdims=True)
    codes = code_words(len(languages))
    ones, others = (codes > 0).astype(float), (codes < 0).astype(float)
    mean = lambda chosen: (shares.T @ chosen) / np.maximum(chosen.sum(0), 1) + 1e-9
    fits = np.maximum(np.log(shares * SLOTS), _WORST_FIT)
    fits[:, _trigrams(np.array([32], np.uint8), np.array([0, 1]))] = 0  # separators alone are no sign of a language
    if found["n"].to_numpy().sum() < SLOTS:
        fits[:] = np.nan
    return Model(languages, codes, np.log(mean(ones) / mean(others)).astype(np.float32), fits.astype(np.float32))


def decoded(model: Model, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest language of each row of bit margins, and its share of the belief."""
    losses = np.logaddexp(0, -margins[:, None, :] * model.codes[None]).sum(2)
    belief = np.exp(losses.min(1, keepdims=True) - losses)
    best = losses.argmin(1)
    return best, belief[np.arange(len(best)), best] / belief.sum(1)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, text_key, lang_pred, score, ambiguous, fit`` for every row, from its text alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_blocks(batch.column("text")):
                rows = slice(first, first + len(offsets) - 1)
                letters = batch.column("letters")[rows].to_numpy(zero_copy_only=False)
                lengths, slots = np.diff(offsets), _trigrams(data, offsets)
                filled = np.flatnonzero(lengths)
                margins = np.zeros((len(offsets) - 1, model.codes.shape[1]))
                if len(filled):
                    margins[filled] = np.add.reduceat(model.weights[slots], offsets[filled], 0, dtype=np.float64)
                # The evidence of long texts is damped: trigrams of one text are not independent.
                margins /= np.sqrt(np.maximum(lengths, 1))[:, None]
                if model.languages:
                    named, (best, score) = letters, decoded(model, margins)
                else:
                    named, best, score = letters & False, np.zeros(len(margins), int), np.zeros(len(margins))
                fit = np.zeros(len(margins))
                if len(filled):
                    fits = model.fits[np.repeat(best, lengths), slots]
                    fit[filled] = np.add.reduceat(fits, offsets[filled], dtype=np.float64) / lengths[filled]
                fit = np.where(letters, fit, 0.0)
                names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, named)]
                score = np.where(named, score, 0.0)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[rows], batch.column("text_key")[rows], pa.array(names, pa.string()),
                    pa.array(score), pa.array(named & (score < AMBIGUOUS_BELOW)),
                    pa.array(fit, mask=np.isnan(fit)),
                ], ["doc_id", "text_key", "lang_pred", "score", "ambiguous", "fit"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text", letters).mapInArrow(
        run, "doc_id long, text_key long, lang_pred string, score double, ambiguous boolean, fit double"
    )


def held_out() -> Column:
    """A fixed third of all documents, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from those not held out."""
    docs = documents(spark, folder)
    found = predict(docs, train(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
