"""Mix sources to target weights by a low-discrepancy schedule of equal blocks.

The documents of a source, in shuffled order, form one stream of words that is
cut into blocks of ``BLOCK_WORDS``.  The schedule is a row of slots.  Slot ``i``
falls on the van der Corput point of ``i`` (its binary digits mirrored), and the
cumulative block counts of the sources map that point to a source.  So every
stretch of the schedule holds the sources in nearly their target shares.  The
n-th slot of a source takes the n-th block of its stream, and begins the stream
again when it is used up.  The last block is cut so that each source gives
exactly its target, rounded to a word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.scratch import ScratchTables
from contrail.llm.sql_text import broadcast_up_to, unused_name, word_count

BLOCK_WORDS = 1024
#: Running totals handle about so many rows of one group in one task.
CHUNK_ROWS = 50_000
BROADCAST_ROWS = 100_000


def running_total(rows: DataFrame, group: str, chunk: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same group.

    ``chunk`` must rise with ``order``.  Totals run over chunks first and inside
    each chunk then, so a group that holds most of the rows is still spread out.
    """
    chunks = rows.groupBy(group, chunk).agg(F.sum(value).alias("in_chunk"))
    before = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(group, chunk, F.coalesce(F.sum("in_chunk").over(before), F.lit(0)).alias("before_chunk"))
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(chunks, [group, chunk])
            .withColumn(name, F.col(name) + F.col("before_chunk")).drop("before_chunk"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``source_no`` and ``target`` to a table of ``source`` and ``source_size``.

    The sources, ordered by code point with null last, take the weights in turn
    and share ``share`` times the total size.  No target exceeds ``most`` times its
    source's size; what that cuts off goes to the others by weight.  There is one
    row per source, so the ordering over all of them is a small step.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    rows = (sizes.withColumn("source_no", F.row_number().over(turn) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int")))
            .withColumn("most", F.col("source_size") * float(most)).withColumn("full_at", F.col("most") / F.col("weight")))
    every = Window.partitionBy()
    filled = Window.orderBy("full_at", "source_no")
    rows = (rows.withColumn("left", F.sum("source_size").over(every) * float(share)
                            - F.coalesce(F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("place", F.row_number().over(filled)))
    level = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("place", "level"))).over(every)["level"]
    return rows.withColumn("target", F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))).select(
        "source", "source_size", "source_no", "target")


@dataclass
class Mix:
    """``documents``: words taken of every row.  ``schedule``: the block behind every slot."""

    documents: DataFrame
    schedule: DataFrame


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, block_words: int = BLOCK_WORDS) -> Mix:
    """Plan a mix of all ``documents``; see the module's text for the method.

    ``documents`` of the result has one row per input row: ``copy`` (hash of id and
    text), ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its source),
    ``source_no``, ``start`` (its first word's place in the stream of its source; null
    without words) and ``taken``, the words that the mix takes of it, repeats counted.
    ``schedule`` has ``slot``, ``source_no``, ``epoch``, ``block`` and ``words``.  A slot holds
    the words of its source's stream from ``block * block_words`` on.

    A null text has no words, and a row without words is never taken.  A null source
    is a source of its own.  Equal input gives an equal mix.  Other columns are ignored.
    """
    spark = documents.sparkSession
    scratch, kept = ScratchTables(spark), ScratchTables(spark)
    sized = scratch.table(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                           F.xxhash64("doc_id", "text").alias("copy")), "document-sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    sources = (sources.withColumn("words", F.round("target").cast("long"))
               .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
               .withColumn("passes", F.expr("coalesce(words div nullif(source_size, 0), 0)"))
               .withColumn("rest", F.col("words") - F.col("passes") * F.col("source_size"))
               .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
               .withColumn("first_slot", F.sum("slots").over(Window.orderBy("source_no")) - F.col("slots")))
    sources = scratch.table(sources, "source-targets")
    slots = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]

    digits = max(1, math.ceil(math.log2(max(2, slots))))
    cell = 4096
    covered = (sources.where("slots > 0")
               .withColumn("cell", F.explode(F.expr(f"sequence(first_slot div {cell}, (first_slot + slots - 1) div {cell})"))))
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), digits, "0")), 2, 10).cast("long")
    schedule = (spark.range(2 ** digits if slots else 0).select(F.col("id").alias("slot"))
                .withColumn("point", point).where(F.col("point") < slots)
                .withColumn("cell", F.expr(f"point div {cell}"))
                .join(covered, "cell").where("point >= first_slot and point < first_slot + slots")
                .withColumn("chunk", F.expr(f"slot div {CHUNK_ROWS}")))
    schedule = running_total(schedule, "source_no", "chunk", ["slot"], F.lit(1), "turn")
    left = F.when(F.expr("turn div blocks") < F.col("passes"), F.col("source_size")).otherwise(F.col("rest"))
    schedule = (schedule.withColumn("epoch", F.expr("turn div blocks")).withColumn("block", F.expr("turn % blocks"))
                .withColumn("words", F.least(F.lit(block_words), left - F.col("block") * block_words))
                .withColumn("whole", F.least(F.lit(block_words), F.col("source_size") - F.col("block") * block_words))
                .select("slot", "source_no", "epoch", "block", "words", "whole"))
    schedule = kept.table(schedule, "mix-schedule")

    rows = sized.join(broadcast_up_to(sources.select("source", "source_size", "source_no", "target"), BROADCAST_ROWS)
                      .withColumnRenamed("source", "known"), F.col("source").eqNullSafe(F.col("known"))).drop("known")
    chunks = max(1, sized.count() // CHUNK_ROWS)
    rows = rows.withColumn("chunk", F.floor((F.shiftright("copy", 32) + 2.0 ** 31) / 2.0 ** 32 * chunks))
    placed = running_total(rows.where("size > 0"), "source_no", "chunk", ["copy", "doc_id"], F.col("size"), "start")
    taken = schedule.groupBy("source_no", "block").agg(
        F.count_if(F.expr("words = whole")).alias("times"),
        F.max(F.expr("if(words < whole, words, 0)")).alias("part"))
    pieces = (placed.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
              .withColumn("from", F.greatest(F.lit(0), F.col("start") - F.col("block") * block_words))
              .withColumn("to", F.least(F.lit(block_words), F.col("start") + F.col("size") - F.col("block") * block_words))
              .join(taken, ["source_no", "block"], "left"))
    used = F.coalesce(F.col("times") * (F.col("to") - F.col("from"))
                      + F.greatest(F.lit(0), F.least("to", "part") - F.col("from")), F.lit(0))
    columns = ["copy", "doc_id", "size", "source_size", "target", "source_no"]
    result = (pieces.groupBy(*columns, "start").agg(F.sum(used).cast("long").alias("taken"))
              .union(rows.where("size = 0").select(*columns, F.lit(None).cast("long").alias("start"), F.lit(0).cast("long").alias("taken"))))
    result = kept.table(result, "mixed-documents")
    scratch.drop()
    return Mix(result, schedule.drop("whole"))


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                    most: float = 2.0) -> DataFrame:
    """``documents`` in the numbers that the mix wants, all columns kept.

    Each document comes as often as the words taken of it fill it, rounded; the
    rounding concerns one document per source, where the source's target ends.
    """
    copy, mixed_copy, mixed_id, times = (unused_name(documents, name) for name in ("copy", "mixed_copy", "mixed_id", "times"))
    mixed = (mix_sources(documents, weights, share, most).documents.where("taken > 0")
             .groupBy(F.col("copy").alias(mixed_copy), F.col("doc_id").alias(mixed_id))
             .agg(F.sum(F.round(F.col("taken") / F.col("size"))).cast("int").alias(times)).where(F.col(times) > 0))
    # In a very large corpus, two documents may share the hash alone.
    same = (F.col(copy) == F.col(mixed_copy)) & F.col("doc_id").eqNullSafe(F.col(mixed_id))
    return (documents.withColumn(copy, F.xxhash64("doc_id", "text")).dropDuplicates([copy, "doc_id"]).join(mixed, same)
            .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times))))
            .select(*documents.columns))
