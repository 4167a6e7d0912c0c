"""Pack documents into token sequences of one length, leaving as little room as possible.

Every task packs the pieces it holds by best fit: the longest first, each into the
fullest sequence that still takes it.  Sequences that are nearly full then are done.
The others go on as single items to fewer tasks, which pack them together in the same
way, until one task has seen all that is left or another pass would join hardly any.
So no task ever holds more than ``TASK_ITEMS`` items, and texts move only once, at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.scratch import ScratchTables
from contrail.llm.token_files import WordwiseEncoder

SEQUENCE_TOKENS = 2048
#: Pieces or sequences that one task packs together.
TASK_ITEMS = 500_000
#: A sequence is done once at most this share of it is free.
FREE_SHARE = 1 / 256
#: Passes end when one leaves more than this share of the sequences it was given.
LITTLE_GAIN = 0.95

BINS = "size int, pieces array<long>, offsets array<int>"


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The number of the bin of every item, in bins of ``capacity``."""
    bins = np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0  # bit r of ``rooms`` is set while a bin has room for r
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, opened
            opened += 1
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << room - size
        bins[item] = chosen
    return bins


def _joined(items: pa.Table, capacity: int) -> pa.RecordBatch:
    """Bins of the given items, each with its pieces and their places in it."""
    bins = best_fit(items["size"].to_numpy(), capacity)
    order = np.argsort(bins, kind="stable")
    items, bins = items.take(order).combine_chunks(), bins[order]
    sizes = items["size"].to_numpy().astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    before = np.cumsum(sizes) - sizes
    shift = before - np.repeat(before[first], np.diff(first, append=len(bins)))
    held = pc.list_value_length(items["pieces"]).to_numpy()
    offsets = pc.list_flatten(items["offsets"]).to_numpy() + np.repeat(shift, held)
    pieces = pc.list_flatten(items["pieces"]).combine_chunks()
    bounds = pa.array(np.append((np.cumsum(held) - held)[first], len(offsets)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(np.add.reduceat(sizes, first), pa.int32()), pa.ListArray.from_arrays(bounds, pieces),
         pa.ListArray.from_arrays(bounds, pa.array(offsets, pa.int32()))], ["size", "pieces", "offsets"])


def _pass(items: DataFrame, capacity: int) -> DataFrame:
    """Each task's items packed into bins."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= TASK_ITEMS:
                yield _joined(pa.Table.from_batches(held), capacity)
                held, count = [], 0
        if count:
            yield _joined(pa.Table.from_batches(held), capacity)

    return items.mapInArrow(pack, BINS)


def _pieces(documents: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """The token ids of every document, cut where they exceed ``capacity``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordwiseEncoder(tokenizer_json)
        for batch in batches:
            rows, numbers, starts, lengths, stored = [], [], [], [], []
            for row, ids in enumerate(encoder.encode(batch.column("text"))):
                ids = np.append(ids, end_id).astype("<u4")
                for number, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start)
                    lengths.append(len(part))
                    stored.append(part.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(stored, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Encode every whole text, append ``end_id``, and place it in a sequence of at most ``capacity`` tokens.

    ``tokenizer_json`` is the text of a file of the tokenizers library.  Only longer
    documents are cut, into pieces of ``capacity`` tokens and a rest.  Returns a row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (tokens of its document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``, its place there.

    A null or empty text is the end id alone.  Every row is a document of its own, also one that
    repeats an id or has none.  Ids keep their type, and other columns are ignored.
    """
    spark = documents.sparkSession
    kept, scratch = ScratchTables(spark), ScratchTables(spark)
    pieces = kept.table(_pieces(documents, tokenizer_json, capacity, end_id)
                        .withColumn("place", F.monotonically_increasing_id()), "document-pieces")
    items = pieces.select(F.col("length").cast("int").alias("size"), F.array("place").alias("pieces"), F.array(F.lit(0)).alias("offsets"))
    full = int(capacity * (1 - FREE_SHARE))
    done, given, tasks = [], None, None
    while True:
        bins = scratch.table(_pass(items, capacity), "sequence-pass")
        done.append(bins.where(F.col("size") >= full))
        items = bins.where(F.col("size") < full)
        left = items.count()
        if left < 2 or tasks == 1 or given is not None and left > LITTLE_GAIN * given:
            break
        given, tasks = left, -(-left // TASK_ITEMS)
        items = items.repartition(tasks)
    sequences = items
    for bins in done:
        sequences = sequences.unionByName(bins)
    places = (sequences.select(F.monotonically_increasing_id().alias("sequence_id"), F.arrays_zip("pieces", "offsets").alias("held"))
              .select("sequence_id", F.inline("held").alias("place", "offset")))
    places = kept.table(places.select("place", "sequence_id", F.col("offset").cast("long").alias("offset")), "sequence-places")
    scratch.drop()
    return pieces.join(places, "place").drop("place")


def token_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id``, ``length`` and ``ids`` of whole sequences, from the rows of ``pack_documents``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
