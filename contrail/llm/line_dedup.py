"""Drop lines that an earlier document already has, without moving any text.

Tasks hash the lines of their documents.  Of documents in the same batch that
share a line, all but the one with the smallest id lose it at once, so a line
found everywhere leaves each batch as one row.  The rest is range-partitioned by
hash and sorted by hash, document and position; a single pass over that order
keeps the first document of every line.  The result is one compressed bitmap of
kept lines for each document that loses some.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.scratch import ScratchTables

BLANK = b" \t\n\v\f\r"
MIN_CHARS = 10


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """What lines are compared by: trimmed, A-Z lower-cased; None if shorter than ``min_chars``."""
    key = line.strip(BLANK).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return key


def _line_rows(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct line: ``hash``, ``doc_id``, ``copy``, ``n_lines``, ``lines``, ``settled``.

    ``settled`` marks lines that a smaller id of the same batch has too.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = batch.column("doc_id").to_pylist(), batch.column("copy").to_pylist()
            least, rows = {}, []
            for doc_id, copy, text in zip(ids, copies, batch.column("text")):
                lines = (text.as_buffer().to_pybytes() if text.is_valid else b"").split(b"\n")
                own: dict[bytes, list[int]] = {}
                for place, line in enumerate(lines):
                    if (key := line_key(line, min_chars)) is not None:
                        own.setdefault(blake2b(key, digest_size=16).digest(), []).append(place)
                for key, places in own.items():
                    least[key] = min(doc_id, least.get(key, doc_id))
                    rows.append((key, doc_id, copy, len(lines), places))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                 pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.list_(pa.int32())),
                 pa.array([least[r[0]] < r[1] for r in rows], pa.bool_())],
                ["hash", "doc_id", "copy", "n_lines", "lines", "settled"])

    return documents.mapInArrow(scan, "hash binary, doc_id long, copy long, n_lines int, lines array<int>, settled boolean")


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, ordered by hash and document, that are not of the first document of their hash."""
    line, first = None, None
    for batch in batches:
        later = []
        for key, doc_id in zip(batch.column("hash").to_pylist(), batch.column("doc_id").to_pylist()):
            if key != line:
                line, first = key, doc_id
            later.append(doc_id != first)
        yield batch.select(["doc_id", "copy", "n_lines", "lines"]).filter(pa.array(later, pa.bool_()))


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = []
        for size, lines in zip(batch.column("n_lines").to_pylist(), batch.column("lines")):
            kept = np.ones(size, bool)
            kept[lines.values.flatten().to_numpy()] = False
            bitmaps.append(zlib.compress(np.packbits(kept).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("copy"), pa.array(bitmaps, pa.binary())], ["doc_id", "copy", "kept"])


def _keyed(documents: DataFrame) -> DataFrame:
    """``id``, ``text``, and what tells documents and their texts apart: ``doc_id``, the last one for rows without, and ``copy``."""
    own = F.col("doc_id").cast("long")
    return documents.select(own.alias("id"), "text", F.coalesce(own, F.lit(2**63 - 1)).alias("doc_id"),
                            F.xxhash64("text").alias("copy"))


def kept_line_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id``, ``copy`` (hash of the text) and ``kept`` for every document that loses lines.

    ``kept`` is a zlib-compressed bitmap with a bit per line, most significant
    bit first, 1 where the line stays.  Lines with equal keys in two or more
    documents stay in the one with the smallest id only.
    """
    rows = ScratchTables(documents.sparkSession).table(_line_rows(_keyed(documents), min_chars), "line-hashes")
    open_rows = (rows.where("not settled").select("hash", "doc_id", "copy", "n_lines", "lines")
                 .repartitionByRange("hash").sortWithinPartitions("hash", "doc_id", "copy"))
    dropped = open_rows.mapInArrow(_later, "doc_id long, copy long, n_lines int, lines array<int>").union(
        rows.where("settled").select("doc_id", "copy", "n_lines", "lines"))
    return (dropped.groupBy("doc_id", "copy").agg(F.max("n_lines").alias("n_lines"), F.collect_list("lines").alias("lines"))
            .mapInArrow(_bitmaps, "doc_id long, copy long, kept binary"))


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id``, ``n_lines`` (before), ``n_dropped`` and the kept ``text`` of every row.

    A null text is one empty line.  Rows that repeat an id are one document; rows
    without id count as the last document.  Other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, drops, texts = [], [], []
            for text, kept in zip(batch.column("text").to_pylist(), batch.column("kept").to_pylist()):
                lines = (text or "").split("\n")
                sizes.append(len(lines))
                if kept is not None:
                    stays = np.unpackbits(np.frombuffer(zlib.decompress(kept), np.uint8), count=len(lines))
                    lines = [line for line, stay in zip(lines, stays.tolist()) if stay]
                drops.append(sizes[-1] - len(lines))
                texts.append("\n".join(lines))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(drops, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "text"])

    return (_keyed(documents).join(kept_line_bitmaps(documents, min_chars), ["doc_id", "copy"], "left")
            .select(F.col("id").alias("doc_id"), "text", "kept")
            .mapInArrow(cut, "doc_id long, n_lines long, n_dropped long, text string"))
