"""Line-first cleaning: judge every line, drop the bad ones, then reject gutted documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.word_arrays import NOT_SPACE, span_hashes, text_chunks, window_hashes, word_spans

SIGNS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?:;\"')]"))
#: Phrases of site furniture; only lines of up to ``FURNITURE_WORDS`` words are searched for them.
BOILERPLATE = re.compile(
    rb"all rights reserved|copyright|licen[sc]ed? under|released under|cookie|privacy policy|terms of (use|service)"
    rb"|subscribe|newsletter|click here|read more|sign (in|up)|log ?in|javascript|powered by", re.IGNORECASE)
FURNITURE_WORDS = 15


@dataclass(frozen=True)
class Limits:
    """``min_words`` and ``max_repeated`` reject outright; the others belong to the line rules."""

    min_words: int = 50
    max_repeated: float = 0.5
    signed_words: float = 0.3
    separators: int = 3
    heading_words: int = 6
    max_lost: float = 0.5


def _judge(texts: pa.Array, limits: Limits) -> Iterator[tuple[tuple, np.ndarray]]:
    """For every text its measures, in the order of ``MEASURES``, and which lines stay."""
    for _, data, bounds in text_chunks(texts):
        starts, ends, first = word_spans(data, bounds, NOT_SPACE)
        count = lambda flags, at: np.concatenate([[0], np.cumsum(flags)])[at]
        letters = np.diff(count(NOT_SPACE[data] & ((data & 0xC0) != 0x80), bounds))
        signs = count(SIGNS[data], np.arange(len(data) + 1))
        hashes = span_hashes(data, starts, ends)

        breaks = np.flatnonzero(data == 10) + 1
        lines = np.sort(np.concatenate([breaks, bounds[:-1]]), kind="stable")
        line_ends = np.concatenate([lines[1:], bounds[-1:]])
        ended_by_break = np.isin(line_ends, breaks)
        words_at = np.searchsorted(starts, lines)
        words_end = np.searchsorted(starts, line_ends)
        words = words_end - words_at
        loud = np.zeros(len(data) + 1, np.int64)
        if len(data) > 1:
            loud[2:] = np.cumsum((data[1:] == 33) & (data[:-1] == 33))
        marked = count((signs[ends] > signs[starts]) | (loud[ends] > loud[np.minimum(starts + 1, ends)]), np.arange(len(starts) + 1))
        bars = count((data == 124) | (data == 62), np.arange(len(data) + 1))
        closed = np.zeros(len(lines), bool)
        full = words > 0
        closed[full] = SENTENCE_ENDS[data[ends[words_end[full] - 1] - 1]]
        bad_signs = marked[words_end] - marked[words_at] > limits.signed_words * words
        navigation = (bars[line_ends] - bars[lines] >= limits.separators) & ~closed
        heading = ~closed & (words <= limits.heading_words)
        stays = ~(full & (bad_signs | navigation | heading))
        for i in np.flatnonzero(stays & full & (words <= FURNITURE_WORDS)).tolist():
            if BOILERPLATE.search(data[lines[i]:line_ends[i]].tobytes()):
                stays[i] = False
        lost = count(np.where(stays, 0, words), np.arange(len(lines) + 1))
        line_hashes = span_hashes(data, lines, line_ends - ended_by_break)

        # An empty text begins where the next one does, so lines are counted rather than searched for.
        in_text = 1 + count(data == 10, bounds[1:]) - count(data == 10, bounds[:-1])
        last_line = np.cumsum(in_text)
        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            to = int(last_line[i])
            own = slice(to - int(in_text[i]), to)
            repeated = 0
            if b - a > 3:
                _, which, times = np.unique(window_hashes(hashes[a:b], 3), return_inverse=True, return_counts=True)
                again = times[which] > 1
                covered = np.zeros(b - a, bool)
                for shift in range(3):
                    covered[shift:shift + len(again)] |= again
                repeated = int(covered.sum())
            with_words = line_hashes[own][full[own]]
            size, removed = b - a, int(lost[own.stop] - lost[own.start])
            failed = size < limits.min_words or repeated > limits.max_repeated * size
            yield (size, int(letters[i]), int(signs[bounds[i + 1]] - signs[bounds[i]]), len(with_words) - len(set(with_words.tolist())),
                   repeated, removed, failed, not failed and removed <= limits.max_lost * size), stays[own]


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_removed_words long, base_failed boolean, kept boolean")


def judge_documents(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``doc_id`` and the measures and verdict of every row, from its whole text.

    ``base_failed`` is true for texts of too few words or with too many of them in
    repeated runs of three.  ``kept`` also needs most words to be in good lines.  A null
    text has no words and fails.  Other columns are ignored.
    """
    names = ["doc_id", *(m.split()[0] for m in MEASURES.split(", "))]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(measures for measures, _ in _judge(batch.column("text"), limits)))
            arrays = [pa.array(c) for c in columns]
            if arrays:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judge, f"doc_id long, {MEASURES}")


def clean_documents(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The kept rows of ``documents`` with bad lines cut from ``text``, all columns kept."""
    place = documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, texts = [], []
            for text, (measures, stays) in zip(batch.column(place).to_pylist(), _judge(batch.column(place), limits)):
                kept.append(measures[-1])
                texts.append("\n".join(line for line, stay in zip((text or "").split("\n"), stays.tolist()) if stay))
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type)).filter(
                pa.array(kept, pa.bool_()))

    return documents.mapInArrow(clean, documents.schema)
