"""Score documents by the masked pseudo-likelihood of their words.

A small network reads the words on both sides of a position and predicts the word
in it.  The sum of the log-probabilities of all words of a text, each given its
neighbours, says how usual the text is for the corpus.

Words are compared with A-Z lower-cased.  The commonest ones have an id of their
own, the others share ids by hash.  An id is predicted in two steps, its group and
its place in the group, so that each prediction needs two small softmaxes.  A word
that shares its id gets the part of the id's probability that it has of the id's
occurrences; a join with the counts of all words finds it.

Training covers every word of the corpus: in every round each Spark task trains a copy
of the network on its part, and the copies are averaged by the words they have seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.scratch import ScratchTables
from contrail.llm.word_arrays import LOWER, NOT_SPACE, span_hashes, text_chunks, word_spans
from contrail.session import work_root

GROUPS = 64
WORD_IDS = GROUPS * GROUPS
OWN_IDS = WORD_IDS - 512
#: The id that stands beyond the ends of a text.
OUTSIDE = WORD_IDS
#: A word that the network was not fitted on counts as so many occurrences.
UNSEEN = 0.5
REACH = 2
#: Places looked at in one step of scoring and of training.
SCORED, TRAINED = 1024, 256
#: Training cuts logits to the first and adds the second to the sums of their exponentials, so that quotients stay finite.
LARGEST, LEAST = np.float32(60), np.float32(1e-30)
ONES = np.ones(GROUPS, np.float32)


def _subtract_rows(table: np.ndarray, rows: np.ndarray, changes: np.ndarray) -> None:
    """``np.subtract.at(table, rows, changes)`` for an even number of float columns.

    numpy is several times faster at single cells than at rows, and takes two floats at once as a complex number.
    """
    width = table.shape[1] // 2
    cells = (rows[:, None] * width + np.arange(width)).ravel()
    np.subtract.at(table.view(np.complex64).reshape(-1), cells, changes.reshape(-1).view(np.complex64))


@dataclass
class MaskedModel:
    """Hashes of the words with own ids, ascending, with their ids; occurrences of each shared id; and the weights of the network."""

    known: np.ndarray
    ids: np.ndarray
    shared: np.ndarray
    weights: dict[str, np.ndarray]

    @staticmethod
    def new(known: list[int], times: list[int], shared: np.ndarray, dim: int = 16, seed: int = 17) -> MaskedModel:
        """An untrained network for the given word hashes, commonest first.

        ``times`` says how often each occurs and ``shared`` how often the words of each
        shared id do, so the network starts from the plain frequencies.
        """
        rng = np.random.default_rng(seed)
        share = np.full(WORD_IDS, 0.5)
        share[:len(times)] += times
        share[OWN_IDS:] += shared
        share = share.reshape(GROUPS, GROUPS)
        in_group = share.sum(axis=1, keepdims=True)
        order = np.argsort(np.array(known, np.uint64))
        weights = rng.normal(0, 0.1, (2, WORD_IDS + 1, dim)).astype(np.float32)
        silent = np.zeros((dim, GROUPS))
        return MaskedModel(np.array(known, np.uint64)[order], order, shared, {
            "sides": weights.reshape(-1, dim),
            "group": np.vstack([silent, np.log(in_group / share.sum()).T]).astype(np.float32),
            "member": np.vstack([silent, np.log(share / in_group)]).astype(np.float32)})

    def word_ids(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For groups of texts: ids with ``REACH`` outside marks around every text, the number of words of each, and all words' hashes."""
        for _, data, bounds in text_chunks(texts):
            data = LOWER[data]
            starts, ends, first = word_spans(data, bounds, NOT_SPACE)
            hashes = span_hashes(data, starts, ends)
            found = (OWN_IDS + hashes % np.uint64(WORD_IDS - OWN_IDS)).astype(np.int64)
            if len(self.known):
                place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
                found = np.where(self.known[place] == hashes, self.ids[place], found)
            counts = np.diff(first)
            padded = np.full(len(found) + REACH * (len(counts) + 1), OUTSIDE, np.int64)
            padded[np.arange(len(found)) + REACH * (1 + np.repeat(np.arange(len(counts)), counts))] = found
            yield padded, counts, hashes

    def _predict(self, near: np.ndarray) -> tuple[np.ndarray, ...]:
        """For a run of ids: which have ``REACH`` others on both sides and are words; their groups and places; inputs and both logits.

        The inputs of a word are its hidden values and a mark at its group; the group is predicted from
        the hidden values and a constant, the place from all inputs.
        """
        w, size = self.weights, len(near) - 2 * REACH
        left, right = w["sides"][near], w["sides"][near + (WORD_IDS + 1)]
        hidden = np.tanh(sum((left[REACH - i:][:size] + right[REACH + i:][:size]) / np.float32(i) for i in range(1, REACH + 1)))
        inner = near[REACH:REACH + size]
        at = np.flatnonzero(inner != OUTSIDE)
        group, member = np.divmod(inner[at], GROUPS)
        dim = hidden.shape[1]
        inputs = np.zeros((len(at), dim + GROUPS), np.float32)
        inputs[:, :dim] = hidden[at]
        inputs[np.arange(len(at)), dim + group] = 1
        hidden = inputs[:, :dim]
        by_group, by_member = hidden @ w["group"][:dim], hidden @ w["member"][:dim]
        by_group += w["group"][dim]
        by_member += w["member"][dim + group]
        return at, group, member, inputs, by_group, by_member

    def log_probabilities(self, ids: np.ndarray) -> np.ndarray:
        """The log-probability of every word in a padded sequence, given its neighbours."""
        out = [np.zeros(0, np.float32)]
        for i in range(0, len(ids) - 2 * REACH, SCORED):
            at, group, member, _, *logits = self._predict(ids[i:i + SCORED + 2 * REACH])
            row = np.arange(len(at))
            chosen = logits[0][row, group] + logits[1][row, member]
            out.append(chosen - sum(np.log(np.exp(each, out=each) @ ONES) for each in logits))
        return np.concatenate(out)

    def train(self, ids: np.ndarray, rate: float) -> int:
        """One pass of gradient descent over every word of a padded sequence; returns how many."""
        w, seen = self.weights, 0
        dim = w["sides"].shape[1]
        for i in range(0, len(ids) - 2 * REACH, TRAINED):
            near = ids[i:i + TRAINED + 2 * REACH]
            at, group, member, inputs, *errors = self._predict(near)
            row = np.arange(len(at))
            for each, right in zip(errors, (group, member)):
                np.exp(np.minimum(each, LARGEST, out=each), out=each)
                each *= (np.float32(rate) / (each @ ONES + LEAST))[:, None]
                each[row, right] -= np.float32(rate)
            hidden = inputs[:, :dim]
            back = np.zeros((len(near) - 2 * REACH, dim), np.float32)
            back[at] = (errors[0] @ w["group"][:dim].T + errors[1] @ w["member"][:dim].T) * (1 - hidden * hidden)
            w["group"][:dim] -= hidden.T @ errors[0]
            w["group"][dim] -= np.ones(len(at), np.float32) @ errors[0]
            w["member"] -= inputs.T @ errors[1]
            sides = np.zeros((2, len(near), dim), np.float32)
            for step in range(1, REACH + 1):
                sides[0, REACH - step:][:len(back)] += back / np.float32(step)
                sides[1, REACH + step:][:len(back)] += back / np.float32(step)
            _subtract_rows(w["sides"], np.concatenate([near, near + (WORD_IDS + 1)]), sides)
            seen += len(at)
        return seen


@dataclass
class FittedModel:
    """A trained network and the ``word_counts`` of all texts that it was fitted on."""

    network: MaskedModel
    counts: DataFrame


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``times`` over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for _, data, bounds in text_chunks(batch.column("text")):
                data = LOWER[data]
                found.append(span_hashes(data, *word_spans(data, bounds, NOT_SPACE)[:2]))
            words, times = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times, pa.int64())], ["word", "times"])

    return documents.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def train_masked_model(documents: DataFrame, rounds: int = 1, rate: float = 0.01) -> FittedModel:
    """Fit the network on all documents.

    Each round trains on every word of every text.  The averaged weights, whose number is fixed, pass through the driver
    between rounds; texts, counts and the copies of the tasks do not.
    """
    work_root(documents.sparkSession)
    counts = word_counts(documents).checkpoint()
    top = counts.orderBy(F.desc("times"), "word").limit(OWN_IDS).collect()
    shared = np.zeros(WORD_IDS - OWN_IDS)
    for row in counts.groupBy(F.pmod("word", F.lit(len(shared))).alias("place")).agg(F.sum("times").alias("times")).collect():
        shared[row.place] = row.times
    for row in top:
        shared[row.word % len(shared)] -= row.times
    model = MaskedModel.new([r.word % 2**64 for r in top], [r.times for r in top], shared)
    names, shapes = list(model.weights), [w.shape for w in model.weights.values()]
    for turn in range(rounds):
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = MaskedModel(model.known, model.ids, model.shared, {k: v.copy() for k, v in model.weights.items()}), 0
            for batch in batches:
                for ids, _, _ in own.word_ids(batch.column("text")):
                    seen += own.train(ids, rate / (turn + 1))
            if seen:
                flat = np.concatenate([own.weights[name].ravel() for name in names]).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * seen), pa.array(np.full(len(flat), float(seen)))],
                    ["place", "total", "seen"])

        mean = (documents.select("text").mapInArrow(learn, "place int, total double, seen double")
                .groupBy("place").agg((F.sum("total") / F.sum("seen")).cast("float").alias("mean")).toPandas())
        if len(mean):
            flat = np.zeros(len(mean), np.float32)
            flat[mean["place"].to_numpy()] = mean["mean"].to_numpy()
            parts = np.split(flat, np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
            model.weights = {name: part.reshape(shape) for name, part, shape in zip(names, parts, shapes)}
    return FittedModel(model, counts)


def score_documents(documents: DataFrame, model: FittedModel) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (the sum over all words) and ``score`` (the mean).

    A null text or one without words has a sum of 0 and a null score.  Other columns are ignored.
    """
    network = model.network

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, ends, words = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
            for ids, counts, hashes in network.word_ids(batch.column("text")):
                found, bounds = ids[ids != OUTSIDE], np.concatenate([[0], np.cumsum(counts)])
                sharing = np.flatnonzero(found >= OWN_IDS)
                each = network.log_probabilities(ids).astype(np.float64)
                each[sharing] -= np.log(network.shared[found[sharing] - OWN_IDS] + UNSEEN)
                sizes.append(counts)
                sums.append(np.diff(np.concatenate([[0.0], np.cumsum(each)])[bounds]))
                ends.append(ends[-1][-1] + np.searchsorted(sharing, bounds[1:]))
                words.append(hashes[sharing])
            sharing_words = pa.ListArray.from_arrays(
                pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(words).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(sums)), sharing_words],
                ["row", "doc_id", "n_words", "by_network", "sharing"])

    scratch, kept = ScratchTables(documents.sparkSession), ScratchTables(documents.sparkSession)
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = scratch.table(rows.mapInArrow(
        score, "row long, doc_id long, n_words long, by_network double, sharing array<long>"), "network-scores")
    times = F.coalesce(F.col("times").cast("double"), F.lit(UNSEEN))
    parts = (scored.select("row", F.explode("sharing").alias("word")).join(model.counts, "word", "left")
             .groupBy("row").agg(F.sum(F.log(times)).alias("by_count")))
    result = (scored.drop("sharing").join(parts, "row", "left")
              .withColumn("log_likelihood", F.col("by_network") + F.coalesce("by_count", F.lit(0.0)))
              .select("doc_id", "n_words", "log_likelihood", F.expr("log_likelihood / nullif(n_words, 0)").alias("score")))
    result = kept.table(result, "word-likelihoods")
    scratch.drop()
    return result
