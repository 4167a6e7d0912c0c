"""Near-duplicate documents: many universal hash minima, banding, full verification, components.

The work is linear in the texts and in the number of different word sets:

1. One pass over the texts gives each document the minima of ``BANDS * BAND_ROWS``
   universal hashes over its shingles, and an id of its shingle set.  Documents
   with equal sets are one class from here on, however many copies there are.
2. Classes that agree on all minima of a band meet in a bucket.  Every member is
   compared with one of them only, on the full shingle sets.
3. Where a bucket still holds several components, the members outside its largest
   component are compared with all others, by signature and then on full sets, in
   blocks of bounded size.  Only links that join components come out.  So no link
   inside a bucket is lost, and no bucket is expanded into pairs.
4. Verified links become components by large-star and small-star rounds.

Two documents with a similarity of 0.8 share no bucket with a probability of
about 6e-5, those with a higher similarity less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.scratch import ScratchTables
from contrail.llm.sql_text import unused_name
from contrail.llm.word_arrays import LOWER, NOT_SPACE, span_hashes, text_chunks, window_hashes, word_spans

BANDS, BAND_ROWS = 32, 6
_rng = np.random.default_rng(11)
FACTORS = _rng.integers(1, 2**31, (BANDS * BAND_ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
TERMS = _rng.integers(0, 2**32, (BANDS * BAND_ROWS, 1), dtype=np.uint32)
BAND_FACTORS = _rng.integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: About as many members of one bucket as a single comparison block holds on either side.
BLOCK = 4096


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    Words are separated by ASCII white space and compared with A-Z lower-cased.
    A text of fewer than ``words`` words has its whole sequence as one shingle.
    """
    for _, data, bounds in text_chunks(texts):
        data = LOWER[data]
        starts, ends, first = word_spans(data, bounds, NOT_SPACE)
        hashes = span_hashes(data, starts, ends)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield np.unique(window_hashes(hashes[a:b], min(words, max(1, b - a))))


def hash_minima(shingles: np.ndarray) -> np.ndarray:
    """The minimum of every universal hash over a non-empty shingle set."""
    shingles = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), 2**32 - 1, np.uint32)
    for i in range(0, len(shingles), 1024):
        values = FACTORS * shingles[i:i + 1024]
        values += TERMS
        np.minimum(least, values.min(axis=1), out=least)
    return least


def set_id(shingles: np.ndarray) -> bytes:
    """128 bits that tell shingle sets apart."""
    halves = [int((shingles * np.uint64(f) ^ (shingles >> np.uint64(s))).sum(dtype=np.uint64))
              for f, s in ((0x9E3779B97F4A7C15, 29), (0xC2B2AE3D27D4EB4F, 31))]
    return b"".join(h.to_bytes(8, "little") for h in halves)


def sign_documents(documents: DataFrame, words: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``set_id``, ``bands`` and ``signature``; null without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, bands, signatures = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                if not len(shingles):
                    ids.append(None), bands.append(None), signatures.append(None)
                    continue
                least = hash_minima(shingles)
                ids.append(set_id(shingles))
                bands.append((least.reshape(BANDS, BAND_ROWS) * BAND_FACTORS).sum(axis=1, dtype=np.uint64).view(np.int64))
                signatures.append(least.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "bands", "signature"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_id binary, bands array<long>, signature binary")


def _candidate_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``set_id`` and sorted ``shingles`` of the documents whose id is in ``wanted``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for s in shingle_sets(batch.column("text"), words) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(set_id, found), pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())],
                ["set_id", "shingles"])

    # Hashing the ids of a partition lets the texts stream by unsorted.
    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        wanted.hint("shuffle_hash"), "doc_id", "left_semi")
    return chosen.mapInArrow(sets, "set_id binary, shingles binary")


def similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two sorted shingle sets share at least ``percent`` of their union."""
    if 100 * min(len(one), len(two)) < percent * max(len(one), len(two)):
        return False
    both = np.sort(np.concatenate([one, two]), kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(one) + len(two) - shared)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The node pairs ``a``, ``b`` whose full sets are similar."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [similar(np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64), percent)
                    for one, two in zip(batch.column("left_set"), batch.column("right_set"))]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return (pairs
            .join(sets.select(F.col("set_id").alias("a_set"), F.col("shingles").alias("left_set")), "a_set")
            .join(sets.select(F.col("set_id").alias("b_set"), F.col("shingles").alias("right_set")), "b_set")
            .select("a", "b", "left_set", "right_set").mapInArrow(check, "a long, b long"))


def _joining_links(labelled: DataFrame, details: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between components that meet in a bucket.

    ``labelled`` has ``bucket``, ``node``, ``set_id`` and ``component``; ``details`` has
    the signature, bands and shingles of every set.
    """
    least = BANDS * BAND_ROWS * (percent / 100 - 0.12)

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        node = group.column("node").to_numpy()
        part = np.unique(group.column("component").to_numpy(), return_inverse=True)[1]
        outside = group.column("outside").to_numpy(zero_copy_only=False)
        signature = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(len(group), -1)
        bands = group.column("bands").combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        bands = bands[:, :np.flatnonzero(bands[0] == group.column("bucket")[0].as_py())[0]]
        shingles = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
        others, left, right = np.flatnonzero(~outside), [], []
        for i in np.flatnonzero(outside).tolist():
            apart = others[part[others] != part[i]]
            # A pair that already met in an earlier band is compared there.
            apart = apart[~(bands[apart] == bands[i]).any(axis=1)]
            alike = (signature[apart] == signature[i]).sum(axis=1)
            for j in apart[np.argsort(-alike, kind="stable")[:np.count_nonzero(alike >= least)]].tolist():
                if part[i] != part[j] and similar(shingles[i], shingles[j], percent):
                    part[part == part[j]] = part[i]
                    left.append(node[i])
                    right.append(node[j])
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    parts = labelled.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    mixed = (parts.groupBy("bucket")
             .agg(F.sum("size").alias("members"), F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("parts"))
             .where("parts > 1")
             .select("bucket", F.col("main.component").alias("main"), F.ceil(F.col("members") / BLOCK).cast("int").alias("all_blocks"),
                     F.ceil((F.col("members") - F.col("main.size")) / BLOCK).cast("int").alias("outside_blocks")))
    members = labelled.join(mixed, "bucket")
    place = F.xxhash64("set_id")
    inner = (members.withColumn("outside", F.lit(False))
             .withColumn("all_block", F.pmod(place, "all_blocks").cast("int"))
             .withColumn("outside_block", F.explode(F.sequence(F.lit(0), F.col("outside_blocks") - 1))))
    outer = (members.where("component <> main").withColumn("outside", F.lit(True))
             .withColumn("all_block", F.explode(F.sequence(F.lit(0), F.col("all_blocks") - 1)))
             .withColumn("outside_block", F.pmod(place, "outside_blocks").cast("int")))
    return (inner.unionByName(outer)
            .select("bucket", "all_block", "outside_block", "outside", "node", "component", "set_id")
            .join(details, "set_id")
            .groupBy("bucket", "all_block", "outside_block").applyInArrow(compare, "a long, b long"))


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Documents are linked if their sets of ``words``-word shingles share at least
    ``percent`` of their union; ``component_id`` is the smallest id reachable.

    Texts that are null or hold no word have no shingles and stay alone.  Rows
    that repeat an id are one document with several texts.  A row without an id
    is linked with nothing and has a null component.  Other columns are ignored.
    """
    scratch = ScratchTables(documents.sparkSession)
    signed = scratch.table(sign_documents(documents, words), "signed-documents")
    classes = scratch.table(
        signed.where("set_id is not null and doc_id is not null").groupBy("set_id")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("signature").alias("signature")),
        "shingle-classes")
    # Buckets only carry a short class number, which is resolved for classes that meet another one.
    short = F.xxhash64("set_id")
    in_bands = classes.select(short.alias("class"), F.explode("bands").alias("bucket"))
    shared = in_bands.groupBy("bucket").agg(F.count("*").alias("members"), F.min("class").alias("head")).where("members > 1")
    bucketed = scratch.table(in_bands.join(shared, "bucket"), "shared-buckets")
    met = scratch.table(
        classes.select(short.alias("class"), "node", "set_id").join(bucketed.select("class").distinct(), "class"), "met-classes")
    sets = scratch.table(
        _candidate_sets(documents, met.select(F.col("node").alias("doc_id")).distinct(), words).dropDuplicates(["set_id"]),
        "candidate-sets")
    stars = (bucketed.where("class <> head").select("head", "class").distinct()
             .join(met.select("class", F.col("node").alias("b"), F.col("set_id").alias("b_set")), "class")
             .join(met.select(F.col("class").alias("head"), F.col("node").alias("a"), F.col("set_id").alias("a_set")), "head")
             .select("a", "a_set", "b", "b_set"))
    carried = signed.select("doc_id", "set_id").join(classes.select("set_id", "node"), "set_id").select("doc_id", "node").distinct()
    repeated = carried.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    same_id = carried.join(repeated.select("doc_id", "a"), "doc_id").select("a", F.col("node").alias("b"))
    links = scratch.table(_verified(stars, sets, percent).union(same_id), "verified-links")
    labels = scratch.table(connected_components(links), "first-components")

    labelled = scratch.table(
        bucketed.where("members > 2").select("bucket", "class")
        .join(met.join(labels, "node", "left").select("class", "node", "set_id", F.coalesce("component", "node").alias("component")), "class")
        .drop("class"), "labelled-buckets")
    more = _joining_links(labelled, classes.select("set_id", "signature", "bands").join(sets, "set_id"), percent)
    # What was found so far are stars, so only components that a new link joins take further rounds.
    labels = connected_components(labels.toDF("a", "b").union(more))

    nodes = classes.select("set_id", "node").join(labels, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component"))
    own = signed.select("doc_id", "n_shingles", "set_id").join(nodes, "set_id", "left")
    result = ScratchTables(documents.sparkSession).table(
        own.select("doc_id", "n_shingles",
                   F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")),
        "near-duplicate-groups")
    scratch.drop()
    return result


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row left of every near-duplicate group, all columns kept.

    The row with the group's smallest id stays.  Rows without an id all stay.  Rows
    that repeat an id are one document, so one of them stays and the other texts of
    that id go, however different.  Which one does not depend on the order of the
    rows: one with a text comes first, then the smallest hash of the text decides.
    """
    groups = near_duplicate_groups(documents, words, percent)
    name = unused_name(documents, "near_duplicate_id")
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(name)).distinct()
    order = F.struct(F.col("text").isNull(), F.xxhash64("text"), F.to_json(F.struct(*(c for c in documents.columns if c != "text"))))
    kept = (documents.where("doc_id is not null").join(gone, F.col("doc_id") == F.col(name), "left_anti")
            .groupBy("doc_id").agg(F.min_by(F.struct("*"), order).alias("first")).select("first.*"))
    return kept.unionByName(documents.where("doc_id is null"))
