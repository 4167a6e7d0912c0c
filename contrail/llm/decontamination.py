"""Find benchmark passages in training documents with a positional inverted index.

The index stores, for every word that occurs in a benchmark, its positions in all
documents.  A benchmark item counts as found where ``PHRASE_WORDS`` of its words
stand in a row.  Each such phrase is looked up by its rarest words first: their
position lists, shifted by the word's offset in the phrase, are intersected, and
only the few places left are compared with the lists of the other words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.scratch import ScratchTables
from contrail.llm.sql_text import ascii_lower, broadcast_up_to, unused_name, words

PHRASE_WORDS = 10
#: A benchmark table is broadcast up to so many rows (about 50 MB), else shuffled.
BROADCAST_ROWS = 500_000


def benchmark_phrases(benchmark: DataFrame, size: int = PHRASE_WORDS) -> tuple[DataFrame, DataFrame]:
    """The phrases of all items and the words of every phrase.

    First table: ``phrase``, ``item_id``.  Second: ``phrase``, ``length``, ``offset``, ``term``.
    An item of fewer than ``size`` words is one phrase; one without words has none.
    """
    items = benchmark.select("item_id", F.transform(words(F.col("text")), ascii_lower).alias("words")).where("size(words) > 0")
    runs = (items.select("item_id", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))).alias("first"))
            .select("item_id", F.slice("words", F.col("first"), size).alias("run")))
    runs = runs.select("item_id", F.xxhash64("run").alias("phrase"), "run")
    terms = (runs.dropDuplicates(["phrase"]).select("phrase", F.size("run").alias("length"), F.posexplode("run").alias("offset", "word"))
             .select("phrase", "length", "offset", F.xxhash64("word").alias("term")))
    return runs.select("phrase", "item_id").distinct(), terms


def build_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Positions of every benchmark term: ``copy``, ``doc_id``, ``n_words``, ``position``, ``term``.

    ``copy`` names a row by its id and text, so repeated ids do not mix.  Each
    document also has a row for its first word, or one without position if it
    has no words, so ``n_words`` is there for all.
    """
    wanted = broadcast_up_to(terms.select("term").distinct(), BROADCAST_ROWS)
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("copy"), words(F.col("text")).alias("words"))
    placed = (rows.select("copy", "doc_id", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("position", "word"))
              .select("copy", "doc_id", "n_words", "position", F.xxhash64(ascii_lower(F.col("word"))).alias("word")))
    return (placed.join(wanted, F.col("word") == F.col("term"), "left")
            .where("term is not null or position is null or position = 0")
            .select("copy", "doc_id", "n_words", "position", "term"))


def find_phrases(index: DataFrame, terms: DataFrame, scratch: ScratchTables, slop: int = 3) -> DataFrame:
    """Every place of a phrase: ``copy``, ``phrase``, ``start``, ``length``, ``exact``.

    ``exact`` is true where all words stand in a row.  Otherwise the place is a
    proximity match: the two rarest words of the phrase stand at most ``slop``
    words further apart or closer than in the phrase.
    """
    postings = index.where("term is not null")
    counts = postings.groupBy("term").agg(F.count("*").alias("places"))
    rarest = Window.partitionBy("phrase").orderBy("places", "offset")
    ranked = (terms.join(counts, "term")
              .withColumn("found", F.count("*").over(Window.partitionBy("phrase")))
              .where("found = length")
              .withColumn("rank", F.row_number().over(rarest))
              .select("phrase", "length", "offset", "term", "rank"))
    ranked = scratch.table(ranked, "ranked-terms")

    def starts(rank: int) -> DataFrame:
        chosen = broadcast_up_to(ranked.where((F.col("rank") == rank) | ((F.col("length") == 1) & (F.lit(rank) == 2))), BROADCAST_ROWS)
        return (postings.join(chosen, "term")
                .select("copy", "phrase", "length", "n_words", "position", (F.col("position") - F.col("offset")).alias("start")))

    cell = F.floor(F.col("start") / (slop + 1))
    first = starts(1).where("start >= 0 and start + length <= n_words").withColumn("cell", cell)
    second = starts(2).select("copy", "phrase", F.col("start").alias("other"), F.col("position").alias("other_position"),
                              F.explode(F.array(*(F.floor(F.col("start") / (slop + 1)) + i for i in (-1, 0, 1)))).alias("cell"))
    near = (first.join(second, ["copy", "phrase", "cell"])
            .where(f"abs(start - other) <= {slop} and (start = other or position <> other_position)")
            .groupBy("copy", "phrase", "length", "start").agg(F.max(F.expr("start = other")).alias("aligned")))
    near = scratch.table(near, "phrase-candidates")

    rest = broadcast_up_to(ranked.where("rank > 2").select("phrase", "offset", "term"), BROADCAST_ROWS)
    due = near.where("aligned").join(rest, "phrase").select(
        "copy", "phrase", "start", (F.col("start") + F.col("offset")).alias("position"), "term")
    seen = (due.join(postings.select("copy", "position", "term"), ["copy", "position", "term"], "left_semi")
            .groupBy("copy", "phrase", "start").agg(F.count("*").alias("seen")))
    return (near.join(seen, ["copy", "phrase", "start"], "left")
            .select("copy", "phrase", "start", "length",
                    (F.col("aligned") & (F.coalesce("seen", F.lit(0)) + 2 >= F.col("length"))).alias("exact")))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS, slop: int = 3) -> DataFrame:
    """Per row of ``documents``: what it shares with the items of ``benchmark``.

    Columns: ``copy`` (hash of id and text), ``doc_id``, ``n_words``, ``n_hit`` (words inside an exact phrase),
    ``items`` (sorted ids, as strings, of items with an exact phrase) and ``n_near``
    (places of proximity matches).  Texts that are null or empty have no words.
    Items without id mark words but are not listed.  Other columns are ignored.
    """
    scratch = ScratchTables(documents.sparkSession)
    phrases, terms = (scratch.table(t, "benchmark-phrases") for t in benchmark_phrases(benchmark, size))
    index = scratch.table(build_index(documents, terms), "positional-index")
    places = scratch.table(find_phrases(index, terms, scratch, slop), "phrase-places")
    exact = places.where("exact")
    hit = (exact.select("copy", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)).alias("position"))
           .distinct().groupBy("copy").agg(F.count("*").alias("n_hit")))
    items = (exact.select("copy", "phrase").distinct().join(phrases, "phrase")
             .groupBy("copy").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    near = places.where("not exact").groupBy("copy").agg(F.count("*").alias("n_near"))
    rows = index.where("position is null or position = 0").select("copy", "doc_id", F.col("n_words").cast("long").alias("n_words"))
    result = (rows.join(hit, "copy", "left").join(items, "copy", "left").join(near, "copy", "left")
              .select("copy", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                      F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                      F.coalesce("n_near", F.lit(0)).alias("n_near")))
    result = ScratchTables(documents.sparkSession).table(result, "benchmark-overlap")
    scratch.drop()
    return result


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """``documents`` without the rows that hold an exact benchmark phrase, all columns kept."""
    name = unused_name(documents, "copy")
    found = (benchmark_overlap(documents, benchmark, size).where("n_hit > 0")
             .select(F.col("copy").alias(name)).distinct())
    return documents.withColumn(name, F.xxhash64("doc_id", "text")).join(found, name, "left_anti").drop(name)
