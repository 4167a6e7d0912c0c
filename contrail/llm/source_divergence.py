"""How far the sources of every language differ in the terms they use.

Every group of documents (a language's source) is a column of counts over the terms of
its language.  The terms are ordered so that equal counts stand together, commonest first,
and each column is stored as runs of equal counts.  Two columns are compared run by run:
where the runs of both overlap, the difference of the shares is the same for all terms, so it
is computed once and multiplied by the length.  Blocks of terms and tiles of sources
keep every task small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.scratch import ScratchTables
from contrail.llm.word_arrays import LOWER, text_chunks, word_spans

#: Terms are runs of ASCII letters and all non-ASCII characters.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Added to every count, so that a term that a source lacks has a share too.
SMOOTHING = 5
#: About so many terms in a block, and so many sources in a tile.
BLOCK_TERMS = 32_768
TILE_SOURCES = 32
COUNTED_BYTES = 1 << 23

RUNS = "lang string, source string, tile int, block int, size long, ends array<int>, times array<long>"


def shares(times: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (times + SMOOTHING) / size)``, exact for sizes below 9 * 10**15."""
    rest, share = times + SMOOTHING, np.zeros(len(times), np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        share = share * 1000 + digits
    return share + 1


def overlaps(ends: np.ndarray, other_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ends of the stretches that lie in one run of both columns, and the run of each in either column."""
    both = np.union1d(ends, other_ends)
    return both, np.searchsorted(ends, both), np.searchsorted(other_ends, both)


def _term_counts(texts: DataFrame) -> DataFrame:
    """``times`` and ``docs`` of every ``lang``, ``source`` and ``term``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            group_of = langs.indices.to_numpy() * np.int64(len(sources.dictionary)) + sources.indices.to_numpy()
            for row, data, bounds in text_chunks(batch.column("text"), COUNTED_BYTES):
                starts, ends, first = word_spans(data, bounds, LETTERS)
                offsets = np.append(0, np.cumsum(ends - starts))
                letters = LOWER[data[LETTERS[data]]]
                found = pa.LargeStringArray.from_buffers(
                    len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).dictionary_encode()
                n_terms = np.int64(max(1, len(found.dictionary)))
                document = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
                in_document, times = np.unique(document * n_terms + found.indices.to_numpy(), return_counts=True)
                document, term = np.divmod(in_document, n_terms)
                keys, at, docs = np.unique(group_of[row + document] * n_terms + term, return_inverse=True, return_counts=True)
                times = np.bincount(at, times, len(keys)).astype(np.int64)
                group, term = np.divmod(keys, n_terms)
                lang, source = np.divmod(group, max(1, len(sources.dictionary)))
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
                     found.dictionary.take(pa.array(term)).cast(pa.string()), pa.array(times), pa.array(docs.astype(np.int64))],
                    ["lang", "source", "term", "times", "docs"])

    return (texts.mapInArrow(count, "lang string, source string, term string, times long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs")))


def _run_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by place (``found``) in columns of ``width`` places, as the ends and counts of runs."""
    for batch in batches:
        ends, times = [], []
        for width, found in zip(batch.column("width").to_pylist(), batch.column("found")):
            column = np.zeros(width, np.int64)
            if found.is_valid and len(found.values):
                column[found.values.field("place").to_numpy()] = found.values.field("times").to_numpy()
            last = np.flatnonzero(np.diff(column, append=-1))
            ends.append(last + 1)
            times.append(column[last])
        kept = [batch.column(c) for c in ("lang", "source", "tile", "block", "size")]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(ends, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
            ["lang", "source", "tile", "block", "size", "ends", "times"])


def _distances(key: tuple[pa.Scalar, ...], columns: pa.Table) -> pa.Table:
    """The distance of every two sources of two tiles (or of one) within a block of terms."""
    lang, _, low, high = (k.as_py() for k in key)
    rows = []
    for row in range(columns.num_rows):
        source, tile, size, ends, times = (columns[c][row] for c in ("source", "tile", "size", "ends", "times"))
        times = times.values.to_numpy()
        rows.append((source.as_py(), tile.as_py(), ends.values.to_numpy(), shares(times, size.as_py())))
    found = []
    for one, one_tile, ends, own in rows:
        for two, two_tile, other_ends, other in rows:
            if one_tile == low and two_tile == high and (low < high or one < two):
                both, at, other_at = overlaps(ends, other_ends)
                found.append((lang, one, two, int(np.abs(own[at] - other[other_at]) @ np.diff(both, prepend=0))))
    columns = list(zip(*found)) or [()] * 4
    return pa.table([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string()),
                     pa.array(columns[3], pa.int64())], ["lang", "one", "two", "value"])


def _typical_places(limit: int):
    """For columns beside that of their language: the places that can be among the ``limit`` most overused terms."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row in range(batch.num_rows):
                ends, times, all_ends, all_times = (batch.column(c)[row].values.to_numpy() for c in ("ends", "times", "all_ends", "all_times"))
                both, at, all_at = overlaps(ends, all_ends)
                more = shares(times, batch.column("size")[row].as_py())[at] - shares(all_times, batch.column("all_size")[row].as_py())[all_at]
                starts = np.append(0, both[:-1])
                used = np.flatnonzero((times[at] > 0) & (more > 0))
                used = used[np.argsort(-more[used], kind="stable")]
                # Terms of one stretch are in order, so only its first ones can be listed.
                length = np.minimum(both - starts, limit)[used]
                if len(used):
                    least = more[used[min(int(np.searchsorted(np.cumsum(length), limit)), len(used) - 1)]]
                    used, length = used[more[used] >= least], length[more[used] >= least]
                inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                places.append(np.repeat(starts[used], length) + inside)
                values.append(np.repeat(more[used], length))
                rows.append(np.full(len(inside), row))
            kept = [batch.column(c).take(pa.array(np.concatenate(rows))) for c in ("lang", "source", "block")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(np.concatenate(places), pa.int32()), pa.array(np.concatenate(values), pa.int64())],
                ["lang", "source", "block", "place", "value"])

    return find


def source_divergence(documents: DataFrame, min_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """Compare the sources of every language by their terms.

    Terms are lower-cased (A-Z) runs of letters; those in at least ``min_documents`` documents of
    a language count there.  A term's share in a group is ``shares`` of its count, where the size is the
    sum of all counts and smoothing.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: every other source of the language, with the summed differences of all shares;
    * part ``term``: the ``most_terms`` terms whose share exceeds that in the whole language most.

    Ranks go by falling value, then by item.  A null text, language or source counts as empty text.  Every row is
    a document, also one that repeats an id.  A source without terms is compared too; a
    language without terms has distances of 0.  Other columns are ignored.
    """
    scratch, kept = ScratchTables(documents.sparkSession), ScratchTables(documents.sparkSession)
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = scratch.table(_term_counts(texts), "term-counts")
    terms = scratch.table(counts.groupBy("lang", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
                          .where(F.col("docs") >= min_documents).select("lang", "term", "times"), "kept-terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("times").alias("n_times"))
    ordered = Window.partitionBy("lang", "block").orderBy(F.desc("times"), "term")
    terms = kept.table(
        terms.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.ceil(F.col("n_terms") / BLOCK_TERMS)).cast("int"))
        .repartition("lang", "block")  # else the join's partitioning would order a whole language in one task
        .select("lang", "term", "times", "block", (F.row_number().over(ordered) - 1).alias("place")), "ordered-terms")

    entries = F.collect_list(F.struct("place", "times")).alias("found")
    blocks = terms.groupBy("lang", "block").agg(F.count("*").cast("int").alias("width"), entries)
    whole = blocks.join(langs, "lang").select(
        "lang", F.lit("").alias("source"), F.lit(0).alias("tile"), "block", (F.col("n_times") + SMOOTHING * F.col("n_terms")).alias("size"), "width", "found")
    found = scratch.table(counts.select("lang", "source", "term", "times").join(terms.drop("times"), ["lang", "term"])
                          .groupBy("lang", "source", "block").agg(F.sum("times").alias("in_block"), entries), "group-counts")
    sizes = found.groupBy("lang", "source").agg(F.sum("in_block").alias("n_times"))
    # Stored first, so that the few groups, not all rows of a language, reach the task that numbers them.
    groups = (scratch.table(texts.select("lang", "source").distinct(), "document-groups")
              .withColumn("tile", F.floor((F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1) / TILE_SOURCES).cast("int"))
              .join(langs.select("lang", "n_terms"), "lang", "left").join(sizes, ["lang", "source"], "left")
              .withColumn("size", F.coalesce("n_times", F.lit(0)) + SMOOTHING * F.coalesce("n_terms", F.lit(0))))
    columns = (groups.join(blocks.select("lang", "block", "width"), "lang", "left").join(found, ["lang", "source", "block"], "left")
               .select("lang", "source", "tile", F.coalesce("block", F.lit(0)).alias("block"), "size", F.coalesce("width", F.lit(0)).alias("width"), "found"))
    columns = kept.table(columns.mapInArrow(_run_lengths, RUNS), "source-runs")
    whole = kept.table(whole.mapInArrow(_run_lengths, RUNS), "language-runs")
    scratch.drop()

    tiles = columns.groupBy("lang").agg(F.max("tile").alias("last_tile"))
    facing = columns.join(tiles, "lang").withColumn("facing", F.explode(F.sequence(F.lit(0), "last_tile")))
    distances = (facing.withColumn("low", F.least("tile", "facing")).withColumn("high", F.greatest("tile", "facing"))
                 .groupBy("lang", "block", "low", "high").applyInArrow(_distances, "lang string, one string, two string, value long")
                 .groupBy("lang", "one", "two").agg(F.sum("value").alias("value")))
    both_ways = F.array(F.struct(F.col("one").alias("source"), F.col("two").alias("item")), F.struct(F.col("two").alias("source"), F.col("one").alias("item")))
    pairs = distances.select("lang", F.inline(both_ways), "value").select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    beside = whole.select("lang", "block", *[F.col(c).alias(f"all_{c}") for c in ("size", "ends", "times")])
    typical = (columns.join(beside, ["lang", "block"])
               .mapInArrow(_typical_places(most_terms), "lang string, source string, block int, place int, value long")
               .join(terms.select("lang", "block", "place", "term"), ["lang", "block", "place"])
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= most_terms)))
