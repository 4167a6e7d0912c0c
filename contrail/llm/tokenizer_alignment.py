"""Align the tokens of two tokenizers over a corpus, working on every distinct text once.

Equal texts meet in a shuffle by their full text; one task then encodes each distinct text
with both tokenizers and notes where tokens of both overlap (links).  A link between two ids
counts once for every document that has it, so the links of a text weigh as much as
the text has copies.  Texts are kept in chunks; each chunk fetches the corpus-wide counts of
the id pairs it needs by a join, and the results go back to all documents with the text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.scratch import ScratchTables

#: How byte-level vocabularies are split into words before merging.
BYTE_LEVEL_WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Different links of the texts in a chunk, about.
CHUNK_LINKS = 1 << 20
ALIGNED_BYTES = 1 << 20
#: Texts with more than this share of all documents are joined apart; there are fewer than 1 / share.
COMMON_SHARE = 0.001

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def byte_level_alphabet() -> dict[str, int]:
    """The byte behind every character of a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all other bytes for the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BothTokenizers:
    """Encodes texts with a byte-level BPE (A) and a sentencepiece model (B), without special tokens.

    ``byte_json`` is the text of a file of the tokenizers library whose merges stand in the
    order of their ids; ``piece_model`` is the content of a sentencepiece model that puts a space before texts.
    """

    def __init__(self, byte_json: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        alphabet, model = byte_level_alphabet(), json.loads(byte_json)["model"]
        merges = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merges != sorted(merges):
            raise ValueError("the merges of the byte-level tokenizer do not stand in the order of their ids")
        added = {t["content"] for t in json.loads(byte_json).get("added_tokens", [])}
        ranks = {bytes(alphabet[c] for c in entry): i for entry, i in model["vocab"].items() if entry not in added}
        self.a = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORD, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, table)), np.int64) for table in (self.a_bytes, self.b_bytes))
        self.labels = [f"{i}{end}".encode() for table, ends in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for i in range(len(table)) for end in ends]

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """The ids of either tokenizer for every text; none where the tokens do not spell a space and the text."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            a, spelled = self.a.encode_ordinary(" " + text), b" " + text.encode()
            same = all(b"".join(map(table.__getitem__, ids)) == spelled for table, ids in ((self.a_bytes, a), (self.b_bytes, b)))
            yield (a, b) if text and same else ([], [])

    def align(self, texts: list[str]) -> dict[str, object]:
        """Measures, groups and different links (with their uses) of every text."""
        encoded = list(self.encode(texts))
        a_counts, b_counts = (np.array([len(e[side]) for e in encoded], np.int64) for side in (0, 1))
        a, b = (np.fromiter((i for e in encoded for i in e[side]), np.int64) for side in (0, 1))
        # Both cover the same bytes, so positions in all texts together are comparable.
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ending, beginning = np.searchsorted(b_ends, a_ends), np.searchsorted(b_ends, a_ends - self.a_sizes[a], "right")
        a_last = b_ends[ending] == a_ends if len(b) else np.zeros(0, bool)
        b_last = np.zeros(len(b), bool)
        b_last[ending[a_last]] = True
        text_of = np.repeat(np.arange(len(texts)), a_counts)

        linked = ending - beginning + 1
        partner = np.arange(linked.sum()) - np.repeat(np.cumsum(linked) - linked, linked) + np.repeat(beginning, linked)
        links = np.repeat(a, linked) * len(self.b_bytes) + b[partner]
        order = np.lexsort((links, np.repeat(text_of, linked)))
        links, owner = links[order], np.repeat(text_of, linked)[order]
        first = np.flatnonzero((np.diff(links, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))

        # In the listing, the A tokens of a group stand before its B tokens.
        b_until, a_until = (np.append(0, np.flatnonzero(last) + 1) for last in (b_last, a_last))
        listing = np.zeros(len(a) + len(b), np.int64)
        listing[np.arange(len(a)) + b_until[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        listing[np.arange(len(b)) + a_until[np.cumsum(b_last) - b_last + 1]] = 2 * (len(self.a_bytes) + b) + b_last
        bounds = np.append(0, np.cumsum(a_counts + b_counts)).tolist()
        groups = [b"".join(map(self.labels.__getitem__, listing[i:j].tolist()))[:-1].decode() for i, j in zip(bounds, bounds[1:])]
        return {"n_a": a_counts, "n_b": b_counts, "n_groups": np.bincount(text_of, a_last, len(texts)).astype(np.int64),
                "n_links": np.bincount(text_of, linked, len(texts)).astype(np.int64), "groups": groups,
                "links": links[first], "uses": np.diff(first, append=len(links)),
                "bounds": np.searchsorted(owner[first], np.arange(len(texts) + 1))}


def _aligned(texts: DataFrame, byte_json: str, piece_model: bytes) -> DataFrame:
    """Every distinct text's measures, groups and links, in chunks."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = BothTokenizers(byte_json, piece_model)
        chunk, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
            # Align about a megabyte of whole texts at a time.
            cuts = np.unique(np.append(np.searchsorted(ends, np.arange(ALIGNED_BYTES, ends[-1], ALIGNED_BYTES)) + 1, len(ends))).tolist()
            for i, j in zip([0, *cuts], cuts):
                part = batch.slice(i, j - i)
                found = tokenizers.align(part.column("text").to_pylist())
                bounds = pa.array(found["bounds"], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_key"), part.column("times"), pa.array(np.full(part.num_rows, chunk)),
                     *[pa.array(found[m]) for m in MEASURES], pa.array(found["groups"], pa.string()),
                     pa.ListArray.from_arrays(bounds, pa.array(found["links"], pa.int64())),
                     pa.ListArray.from_arrays(bounds, pa.array(found["uses"], pa.int32()))],
                    ["text_key", "times", "chunk", *MEASURES, "groups", "links", "uses"])
                held += len(found["links"])
                if held >= CHUNK_LINKS:
                    chunk, held = chunk + 1, 0

    return texts.mapInArrow(align, "text_key binary, times long, chunk long, n_a long, n_b long, n_groups long, n_links long, "
                                   "groups string, links array<long>, uses array<int>")


def _links_of_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's different links, with the number of documents that have them.

    A chunk that lies in two batches may give a link twice.
    """
    for batch in batches:
        held = batch.column("links")
        links, n_links = held.flatten().to_numpy(), pc.list_value_length(held).to_numpy()
        chunks, times = (np.repeat(batch.column(c).to_numpy(), n_links) for c in ("chunk", "times"))
        for chunk in np.unique(chunks):
            inside = chunks == chunk
            different, place = np.unique(links[inside], return_inverse=True)
            documents = np.bincount(place, times[inside], len(different)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(different), chunk)), pa.array(different), pa.array(documents)], ["chunk", "link", "n_docs"])


def _weighed(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Replace the links of a chunk's texts by ``n_best`` and ``count_sum``."""
    counts = counts.sort_by("link")
    texts = texts.combine_chunks()
    links, uses = (pc.list_flatten(texts[c]).to_numpy() for c in ("links", "uses"))
    place = np.searchsorted(counts["link"].to_numpy(), links)
    owner = pc.list_parent_indices(texts["links"]).to_numpy()
    sums = []
    for weight in (counts["best"].to_numpy().astype(np.int64), counts["n_docs"].to_numpy()):
        total = np.append(0, np.cumsum(weight[place] * uses))
        bounds = np.searchsorted(owner, np.arange(texts.num_rows + 1))
        sums.append(pa.array(np.diff(total[bounds]), pa.int64()))
    return texts.drop_columns(["chunk", "links", "uses"]).append_column("n_best", sums[0]).append_column("count_sum", sums[1])


@dataclass
class Alignment:
    """``documents``: measures of every row.  ``pairs``: how often ids of both tokenizers are linked."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(documents: DataFrame, byte_json: str, piece_model: bytes, groups: Column | None = None) -> Alignment:
    """Align the tokens of a byte-level BPE (A) and a sentencepiece model (B) in all documents.

    See ``BothTokenizers`` for the arguments.  ``documents`` of the result has for every row ``doc_id``;
    ``n_a`` and ``n_b``, its tokens; ``groups``, the shortest stretches that begin and end with tokens of both, as
    ``a1,a2|b1;a3|b2,b3`` with ids in order; their number ``n_groups``; ``n_links``, the overlapping pairs of tokens;
    ``n_best``, those whose ids are linked in more documents than the A id is with any other (or as many);
    and ``count_sum``, the documents behind every link, added up.  ``pairs`` has ``a``, ``b``, ``n_docs`` and ``best``.

    Pass an expression of ``groups`` to get that instead of the whole listing, which is longer than the text.
    Null and empty texts, and those that the tokens of one side do not spell exactly, have no
    tokens: all measures are 0 and ``groups`` is empty.  Every row is a document, also one that repeats an
    id.  Ids keep their type, and other columns are ignored.
    """
    scratch, kept = ScratchTables(documents.sparkSession), ScratchTables(documents.sparkSession)
    groups = F.col("groups") if groups is None else groups
    key = F.unhex(F.sha2("text", 256))
    texts = documents.where("text <> ''").groupBy("text").agg(F.count("*").alias("times"))
    aligned = scratch.table(_aligned(texts.select(key.alias("text_key"), "text", "times"), byte_json, piece_model), "aligned-texts")
    links = scratch.table(aligned.select("chunk", "times", "links").mapInArrow(_links_of_chunks, "chunk long, link long, n_docs long"), "chunk-links")

    n_pieces = len(BothTokenizers(byte_json, piece_model).b_bytes)
    pairs = links.groupBy("link").agg(F.sum("n_docs").alias("n_docs")).withColumn("a", F.expr(f"link div {n_pieces}"))
    highest = pairs.groupBy("a").agg(F.max("n_docs").alias("highest"))
    pairs = kept.table(pairs.join(highest, "a").select(
        "link", "a", F.expr(f"link % {n_pieces}").alias("b"), "n_docs", (F.col("n_docs") == F.col("highest")).alias("best")), "linked-ids")

    wanted = links.select("chunk", "link").join(pairs.select("link", "n_docs", "best"), "link")
    held = aligned.select("text_key", "times", *MEASURES, groups.cast("string").alias("groups"), "chunk", "links", "uses")
    measures = kept.table(held.groupBy("chunk").cogroup(wanted.groupBy("chunk")).applyInArrow(
        _weighed, "text_key binary, times long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"),
        "text-measures")

    scratch.drop()

    rows = kept.table(documents.select("doc_id", F.when(F.col("text") != "", key).alias("text_key")), "text-keys")
    columns = ["doc_id", *MEASURES, "n_best", "count_sum", "groups"]
    common = F.broadcast(measures.where(F.col("times") > COMMON_SHARE * rows.count()))
    without = rows.where("text_key is null").select("doc_id", *[F.lit(0).cast("long").alias(c) for c in columns[1:-1]], F.lit("").alias("groups"))
    found = (rows.join(common, "text_key").select(columns)
             .union(rows.join(common, "text_key", "left_anti").where("text_key is not null").join(measures, "text_key").select(columns))
             .union(without.withColumn("groups", groups.cast("string"))))
    return Alignment(found, pairs.drop("link"))
