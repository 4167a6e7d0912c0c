"""Find licence texts and phrases by diagonal voting.

All runs of ``GRAM`` words of the documents are joined with the positions of the
same runs in the templates.  A match votes for the diagonal "place in the document
minus place in the template", on which all matches of one copy of a template lie.
Diagonals close to each other belong to one copy with a few words added or lost.
What they cover of the template, and how tightly, decides whether it is there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.scratch import ScratchTables
from contrail.llm.word_arrays import ALPHANUMERIC, LOWER, span_hashes, text_chunks, window_hashes, word_spans

GRAM = 3


@dataclass(frozen=True)
class Template:
    """A text to find.  ``exact`` ones count where all their words stand in a row."""

    label: str
    text: str
    exact: bool = False


#: Opening sentences of common licences.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files, to deal in the Software without restriction, including without limitation "
             "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met"),
    Template("gpl-3", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
             "published by the Free Software Foundation, either version 3 of the License, or any later version"),
    Template("gpl-3", "GNU General Public License, version 3", exact=True),
    Template("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0", exact=True),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", exact=True),
    Template("all-rights-reserved", "All rights reserved", exact=True),
)


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words of every text and the hashes of its runs of ``GRAM`` words."""
    for _, data, bounds in text_chunks(texts):
        data = LOWER[data]
        starts, ends, first = word_spans(data, bounds, ALPHANUMERIC)
        hashes = span_hashes(data, starts, ends)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield b - a, window_hashes(hashes[a:b], GRAM).view(np.int64)


def template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """``gram``, ``template`` (its place in ``templates``), ``offset``, ``grams``, ``exact``."""
    rows = []
    for number, (template, (words, grams)) in enumerate(zip(templates, _grams(pa.array([t.text for t in templates])))):
        if words < GRAM:
            raise ValueError(f"a template needs {GRAM} words: {template.text!r}")
        rows += [(int(g), number, i, len(grams), template.exact) for i, g in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template int, offset int, grams int, exact boolean")


def find_templates(documents: DataFrame, templates: tuple[Template, ...], covered: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """All rows as ``copy`` (hash of id and text), ``doc_id``, ``n_words``; and all finds.

    Finds have ``copy``, ``template``, ``start`` (word where it begins) and ``share``, the part
    of the template's runs that is there.  Texts that are null have no words.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, grams = zip(*_grams(batch.column("text"))) if len(batch) else ((), ())
            # A zero before the runs of each document gives it one row of its own.
            ends = np.cumsum([0, *(len(g) + 1 for g in grams)])
            grams = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
                np.concatenate([*(a for g in grams for a in (np.zeros(1, np.int64), g)), np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("copy"), batch.column("doc_id"), pa.array(sizes, pa.int64()), grams], ["copy", "doc_id", "n_words", "grams"])

    # The templates are a parameter of a few hundred runs, so their broadcast is small.
    known = F.broadcast(template_grams(documents.sparkSession, templates))
    hashed = documents.select(F.xxhash64("doc_id", "text").alias("copy"), F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "copy long, doc_id long, n_words long, grams array<long>")
    votes = (hashed.select("copy", "doc_id", "n_words", F.posexplode("grams").alias("position", "run"))
             .join(known, F.col("run") == F.col("gram"), "left")
             .where("template is not null or position = 0")
             .select("copy", "doc_id", "n_words", (F.col("position") - 1).alias("position"), "template", "offset", "grams", "exact"))
    votes = ScratchTables(documents.sparkSession).table(votes, "template-votes")

    slack = F.when(F.col("exact"), 0).otherwise(F.greatest(F.lit(2), F.expr("grams div 8")))
    along = Window.partitionBy("copy", "template").orderBy("diagonal")
    spans = (votes.where("template is not null").withColumn("diagonal", F.col("position") - F.col("offset"))
             .withColumn("apart", F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > slack, F.lit(True)).cast("int"))
             .withColumn("find", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("copy", "template", "find", "grams", "exact")
             .agg(F.count_distinct("offset").alias("votes"), F.min("position").alias("start"), F.max("position").alias("end"))
             .withColumn("share", F.col("votes") / F.greatest(F.col("grams"), F.col("end") - F.col("start") + 1)))
    finds = spans.where(F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(covered))
    return votes.where("position = -1").select("copy", "doc_id", "n_words"), finds.select("copy", "template", "start", "share")


def scan_licences(documents: DataFrame, phrases: tuple[Template, ...], notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Licences named or quoted in every row of ``documents``.

    Columns: ``doc_id``, ``n_words``; for ``phrases`` the number of places ``n_base``, the
    smallest and largest start ``first_word`` and ``last_word``, and ``base_labels``; the
    ``labels`` of phrases and notices; ``score``, the best share of a template.  Labels are
    distinct, sorted and comma-joined.
    """
    templates = phrases + notices
    rows, finds = find_templates(documents, templates)
    label = F.element_at(F.array(*(F.lit(t.label) for t in templates)), F.col("template") + 1)
    base = F.col("template") < len(phrases)
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    found = finds.groupBy("copy").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"), joined(F.when(base, label)).alias("base_labels"),
        joined(label).alias("labels"), F.max("share").alias("score"))
    return rows.join(found, "copy", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
