"""Token ids of a corpus in compact files, and back.

Ids are replaced by their rank in the corpus, so that the commonest 256 tokens
need one byte.  A rank takes one to four bytes; how many is kept apart from the
data, in control bytes that each hold the lengths of four ranks (two bits each).
The reader takes lengths from a table with one row per control byte, which
decodes a whole document with a few numpy operations.

The files are a Parquet folder ``documents``, in ascending order of ``doc_id``, and
a small one, ``ranks``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.scratch import ScratchTables
from contrail.llm.word_arrays import LOWER, span_hashes, text_chunks

#: Bytes of the four ranks behind each control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
#: 0 white space, 1 letters a-z, 2 ASCII signs without the apostrophe, 3 everything else.
KINDS = np.full(256, 3, np.uint8)
KINDS[[9, 10, 11, 12, 13, 32]] = 0
KINDS[97:123] = 1
KINDS[[i for i in range(33, 127) if not chr(i).isalnum() and chr(i) != "'"]] = 2
#: Distinct pieces of text that a process remembers before it starts afresh.
REMEMBERED = 1_000_000


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of ``ranks``."""
    ranks = ranks.astype("<u4")
    size = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= size[:, None]]
    fours = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    fours[:len(ranks)] = size
    fours = fours.reshape(-1, 4)
    return (fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``pack`` was given."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    start = np.cumsum(length) - length
    data = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = data[start].astype(np.uint32)
    for i in (1, 2, 3):
        longer = np.flatnonzero(length > i)
        if len(longer):
            ranks[longer] |= data[start[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return ranks


class WordwiseEncoder:
    """Encodes texts piece by piece and remembers the ids of every piece.

    Only for tokenizers that lower-case, drop white space and never join a letter
    with a sign; others get whole texts.  A text that contains one of the
    tokenizer's special tokens is always encoded whole.  Pieces of the letters a-z
    need no normalizing or splitting, so they go to the tokenizer's model directly.
    """

    def __init__(self, tokenizer_json: str):
        # Spark runs one task per core already; set before the library starts its threads.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        parts = [i for part in ("ab", ",", "c", "d'e") for i in self._encode([part])[0]]
        self.model = self.tokenizer.model
        self.wordwise = (self._encode(["Ab,c \n d'E"])[0] == parts
                         and [token.id for token in self.model.tokenize("ab")] == self._encode(["ab"])[0])
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.begin, self.length, self.ids = (np.zeros(0, np.int32) for _ in range(3))

    def _learn(self, hashes: list[int], pieces: list[bytes]) -> None:
        encoded: list[list[int]] = [[]] * len(pieces)
        other = []
        for i, piece in enumerate(pieces):
            if piece.isalpha():
                encoded[i] = [token.id for token in self.model.tokenize(piece.decode())]
            else:
                other.append(i)
        for i in range(0, len(other), 4096):
            part = other[i:i + 4096]
            for place, ids in zip(part, self._encode([pieces[j].decode() for j in part])):
                encoded[place] = ids
        length = np.fromiter(map(len, encoded), np.int32, len(encoded))
        self.known.update(zip(hashes, range(len(self.begin), len(self.begin) + len(hashes))))
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(length, dtype=np.int32) - length])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.int32, int(length.sum()))])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text in turn; a null text has none."""
        for _, data, bounds in text_chunks(texts):
            whole = data.tobytes()
            if not self.wordwise or any(s in whole for s in self.special):
                for ids in self._encode([whole[a:b].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]):
                    yield np.array(ids, np.int64)
                continue
            data = LOWER[data]
            kinds = np.concatenate([[0], KINDS[data], [0]])
            cut = (kinds[1:] == 0) | (kinds[:-1] == 0) | (kinds[1:] + kinds[:-1] == 3) & (kinds[1:] != 3) & (kinds[:-1] != 3)
            cut[bounds] = True
            edges = np.flatnonzero(cut)
            starts, ends = edges[:-1], edges[1:]
            used = kinds[starts + 1] != 0
            starts, ends = starts[used], ends[used]
            if len(self.known) > REMEMBERED:
                self._forget()
            distinct, first, piece = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            keys = distinct.tolist()
            new = [i for i, key in enumerate(keys) if key not in self.known]
            if new:
                lowered = data.tobytes()
                at = first[new]
                self._learn([keys[i] for i in new],
                            [lowered[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            piece = np.fromiter(map(self.known.__getitem__, keys), np.int32, len(keys))[piece]
            length = self.length[piece]
            total = np.concatenate([[0], np.cumsum(length)])
            ids = self.ids[np.repeat(self.begin[piece] - total[:-1], length) + np.arange(total[-1])]
            texts_at = total[np.searchsorted(starts, bounds)]
            for a, b in zip(texts_at[:-1].tolist(), texts_at[1:].tolist()):
                yield ids[a:b]


@lru_cache(maxsize=1)
def _process_encoder(tokenizer_json: str) -> WordwiseEncoder:
    """The encoder of this Python process; later tasks in it know the pieces of earlier ones."""
    return WordwiseEncoder(tokenizer_json)


def _encoded(documents: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _process_encoder(tokenizer_json)
        for batch in batches:
            sizes, stored = [], []
            for ids in encoder.encode(batch.column("text")):
                ids = np.append(ids, end_id)
                sizes.append(len(ids))
                stored.append(ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(stored, pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary")


def _ids(n_tokens: int, ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * n_tokens else "<u4")


def _rank_table(encoded: DataFrame) -> DataFrame:
    """``token`` and ``rank``, most frequent first; one row per vocabulary entry in use."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for n, ids in zip(batch.column("n_tokens").to_pylist(), batch.column("ids").to_pylist()):
                seen = np.bincount(_ids(n, ids), minlength=len(total))
                seen[:len(total)] += total
                total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["token", "times"])

    counts = encoded.select("n_tokens", "ids").mapInArrow(count, "token long, times long").groupBy("token").agg(F.sum("times").alias("times"))
    return counts.select("token", (F.row_number().over(Window.orderBy(F.desc("times"), "token")) - 1).cast("long").alias("rank"))


def _ranks(table: DataFrame) -> np.ndarray:
    """Tokens by rank; at most as many as the vocabulary has."""
    rows = table.orderBy("rank").select("token").toPandas()
    return rows["token"].to_numpy(np.int64)


def write_token_files(documents: DataFrame, tokenizer_json: str, folder: str, end_id: int = 1) -> None:
    """Encode every whole text, append ``end_id``, and write the files to a new ``folder``.

    ``tokenizer_json`` is the text of a file of the tokenizers library.  Texts that
    are null or empty consist of the end id.  Rows without id come first; rows that
    repeat an id stand together.  Other columns are ignored.
    """
    spark = documents.sparkSession
    scratch = ScratchTables(spark)
    encoded = scratch.table(_encoded(documents, tokenizer_json, end_id), "encoded-documents")
    _rank_table(encoded).write.parquet(f"{folder}/ranks")
    tokens = _ranks(spark.read.parquet(f"{folder}/ranks"))
    rank_of = np.zeros(int(tokens.max(initial=0)) + 1, np.uint32)
    rank_of[tokens] = np.arange(len(tokens))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            sizes = batch.column("n_tokens").to_pylist()
            packed = [pack(rank_of[_ids(n, ids)]) for n, ids in zip(sizes, batch.column("ids").to_pylist())]
            starts = start + np.cumsum([0, *sizes])
            start = int(starts[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("doc_id"), pa.array(starts[:-1], pa.int64()), batch.column("n_tokens"),
                 pa.array([p[0] for p in packed], pa.binary()), pa.array([p[1] for p in packed], pa.binary())],
                ["part", "doc_id", "start_in_part", "n_tokens", "control", "data"])

    (encoded.withColumn("tie", F.xxhash64("ids")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .select(F.spark_partition_id().alias("part"), "doc_id", "n_tokens", "ids")
     .mapInArrow(compress, "part int, doc_id long, start_in_part long, n_tokens long, control binary, data binary")
     .write.parquet(f"{folder}/documents"))
    scratch.drop()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    tokens = _ranks(spark.read.parquet(f"{folder}/ranks")).astype("<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("control", "data", "n_tokens"))
            ids = [tokens[unpack(*row)].tobytes() for row in zip(*columns)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(ids, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])

    stored = spark.read.parquet(f"{folder}/documents")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
             .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    return (stored.join(parts, "part")
            .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "control", "data")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))
