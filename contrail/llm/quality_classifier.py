"""A quality classifier on learned subword vectors.

Every word, word pair and character n-gram inside a word hashes to a slot of
one table of vectors.  A document is the mean of its vectors, and a softmax over
two classes reads that mean.  The fit runs in numpy on a bounded sample of
labelled documents; scoring covers every whole text in parallel.

For scoring, the output weights fold into the table: the class score is linear
in the mean vector, so each slot needs one number only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLOT_BITS = 18
NGRAMS = (3, 4)
GROUP_CHARS = 1 << 19


def _features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Feature slots by kind: slots, whether each is used, and where each text begins.

    Texts are joined with line feeds, so no n-gram spans two of them.  A pair of
    neighbouring words hashes to the exclusive-or of both, so any word that
    follows itself lands in one shared slot: repetition is learned once for all words.
    """
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n\n\n\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    codes = np.where(space, np.uint32(32), codes)
    size = len(codes) - 3
    shift = np.uint32(32 - SLOT_BITS)
    for n in NGRAMS:
        total, inner = np.full(size, n, np.uint32), np.zeros(size, bool)
        for i in range(n):
            total = (total ^ codes[i:i + size]) * np.uint32(0x9E3779B1)
            total ^= total >> np.uint32(15)
            if 0 < i < n - 1:
                inner |= space[i:i + size]
        used = ~inner & ~(space[:size] & space[n - 1:n - 1 + size])
        yield (total * np.uint32(0x85EBCA6B)) >> shift, used, starts
    first = np.flatnonzero(~space[1:] & space[:-1]) + 1
    if len(first):
        place = np.arange(len(codes), dtype=np.uint32)
        begun = np.zeros(len(codes), np.uint32)
        begun[first] = first
        place -= np.maximum.accumulate(begun)
        mixed = (codes + np.uint32(77)) * (place * np.uint32(2) + np.uint32(1)) * np.uint32(0x9E3779B1)
        mixed = np.where(space, np.uint32(0), mixed ^ (mixed >> np.uint32(13)) * np.uint32(0xC2B2AE35))
        words = np.add.reduceat(mixed, first, dtype=np.uint32) * np.uint32(0x85EBCA6B)
        begins = np.searchsorted(first, starts + 1)
        yield words >> shift, np.ones(len(first), bool), begins
        paired = np.ones(len(first), bool)
        paired[begins[begins < len(first)]] = False
        yield (words ^ np.roll(words, 1)) >> shift, paired, begins


def _slot_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct slots of one text and each one's share of its features."""
    slots, counts = np.unique(np.concatenate([s[used] for s, used, _ in _features([text])]), return_counts=True)
    return slots, (counts / max(1, counts.sum())).astype(np.float32)


@dataclass
class QualityModel:
    """Class-1 minus class-0 score of every slot, and the same difference of the biases."""

    slot_scores: np.ndarray
    bias: float

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """The softmax probability of class 1 for every text; an empty text gets the bias alone."""
        out, row = [], 0
        while row < len(texts):
            last, chars = row, 0
            while last < len(texts) and (last == row or chars + len(texts[last]) <= GROUP_CHARS):
                chars += len(texts[last])
                last += 1
            total, count = np.zeros(last - row), np.zeros(last - row)
            for slots, used, starts in _features(texts[row:last]):
                sums = np.concatenate([[0.0], np.cumsum(np.where(used, self.slot_scores[slots], 0), dtype=np.float64)])
                seen = np.concatenate([[0], np.cumsum(used)])
                starts = np.minimum(starts, len(slots))
                total += np.diff(sums[starts])
                count += np.diff(seen[starts])
            out.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias))))
            row = last
        return np.concatenate(out) if out else np.zeros(0)


def fit_quality_model(texts: list[str], labels: list[int], dim: int = 8, epochs: int = 8,
                      rate: float = 0.5, seed: int = 3) -> QualityModel:
    """Fit slot vectors and a two-class softmax by stochastic gradient descent.

    Steps are divided by the squared length of a text's feature shares, so long
    and short texts move the model alike.  The biases stay at the label shares, so
    a text without features scores as the average document; with no texts at all,
    every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    vectors = np.zeros((1 << SLOT_BITS, dim), np.float32)
    output = rng.normal(0, dim ** -0.5, (dim, 2)).astype(np.float32)
    seen = np.bincount(labels, minlength=2) + 1 if labels else np.ones(2)
    bias = np.log(seen / seen.sum()).astype(np.float32)
    examples = [(*_slot_counts(text), label) for text, label in zip(texts, labels)]
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            slots, shares, label = examples[i]
            step = rate * (1 - done / steps)
            done += 1
            hidden = shares @ vectors[slots]
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            pull = output @ error
            output -= step * 0.1 * np.outer(hidden, error)
            if len(slots):
                vectors[slots] -= np.outer(shares * (step / (shares @ shares)), pull)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train_quality_model(documents: DataFrame, labels: DataFrame, sample_rows: int = 3000,
                        sample_chars: int = 20_000) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents of up to ``sample_chars`` characters.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 bad).  The sample is the labelled documents with the
    smallest id hashes, so reruns agree.  Labels without id or value, and ids
    with contradicting labels, are left out; null texts count as empty.
    """
    known = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
             .where("quality = other")
             .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .where(F.length("text") <= sample_chars)
            .join(F.broadcast(known), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(sample_rows).collect())
    return fit_quality_model([r.text for r in rows], [r.quality for r in rows])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row, from its whole text.

    Null texts count as empty; null and repeated ids pass through; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probabilities([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    doc_id = documents.schema["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        score, T.StructType([T.StructField("doc_id", doc_id.dataType), T.StructField("score", T.DoubleType())]))


def keep_good_documents(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``documents`` whose score reaches ``threshold``, with all their columns."""
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probabilities([t or "" for t in batch.column(place).to_pylist()])
            yield batch.filter(pa.array(scores >= threshold))

    return documents.mapInArrow(keep, documents.schema)
