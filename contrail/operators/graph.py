"""Iterative graph algorithms over edge DataFrames.

Each round is a join of the current state with the edges and an aggregate;
the state is checkpointed to the session's checkpoint folder every round, so
the plan (and the recovery path after a lost executor) stays one round long
instead of growing with the number of rounds.  Only scalars (a count, a sum)
come back to the driver, to decide whether to stop.
"""

from __future__ import annotations

import itertools

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import work_root


def materialise(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and continue from there."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bfs_hops(edges: DataFrame, start: str) -> DataFrame:
    """Fewest edges from ``start`` to every reachable node: (node, hops).

    ``edges`` has columns ``src`` and ``dst``.  Each round expands the
    frontier by one edge and removes nodes already reached.
    """
    spark = edges.sparkSession
    links = edges.select("src", "dst").distinct()
    reached = materialise(spark.createDataFrame([(start, 0)], "node string, hops int"))
    frontier = reached
    for hops in itertools.count(1):
        step = (frontier.join(links, frontier["node"] == links["src"])
                .select(F.col("dst").alias("node")).distinct()
                .join(reached, "node", "left_anti"))
        frontier = materialise(step.select("node", F.lit(hops).alias("hops")))
        if frontier.isEmpty():
            break
        reached = materialise(reached.unionByName(frontier))
    return reached


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its undirected component.

    Labels spread one edge per round (min-label propagation); the loop stops
    when a round changes no label.
    """
    links = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    links = materialise(links.where(F.col("src") != F.col("dst")))
    labels = materialise(nodes.select("node", F.col("node").alias("label")))
    while True:
        offered = links.join(labels, links["src"] == labels["node"]).select(
            F.col("dst").alias("node"), F.col("label"))
        best = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        compared = best.join(labels.withColumnRenamed("label", "old"), "node")
        nxt = materialise(compared.select("node", "label", (F.col("label") != F.col("old")).alias("moved")))
        labels = nxt.select("node", "label")
        if nxt.where("moved").isEmpty():
            break
    return labels


def shortest_path_trees(labels: DataFrame, links: DataFrame) -> DataFrame:
    """A breadth-first tree for every component: (node, path), the nodes from the root to ``node``.

    ``labels`` is a result of ``connected_components``; the node that names a component is its root.
    ``links`` (src, dst) has both directions.
    """
    frontier = reached = materialise(labels.where("node = label").select("node", F.array("node").alias("path")))
    while not frontier.isEmpty():
        step = (frontier.join(links, frontier["node"] == links["src"]).groupBy("dst").agg(F.min("path").alias("path"))
                .select(F.col("dst").alias("node"), F.concat("path", F.array("dst")).alias("path")))
        frontier = materialise(step.join(reached, "node", "left_anti"))
        reached = materialise(reached.unionByName(frontier))
    return reached


def removal_impact(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """What removing each node does to its undirected component: (node, cut_off).

    ``cut_off`` counts the other nodes outside the largest part that remains; it is 0 where they stay together.

    All nodes are judged at once, from one breadth-first tree.  Every link outside the tree closes a
    ring with it, and tree links in overlapping rings hold together.  So the subtrees below a node
    stay connected exactly if their links to it hold together, and keep their way to the rest if
    these also hold together with its own link upwards.  The rows grow with the links times the
    depth of the tree, and so do the rounds with the depth: right for networks of few hops.
    """
    links = edges.where("src <> dst").select("src", "dst")
    links = materialise(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    tree = shortest_path_trees(connected_components(nodes, links), links)
    below = materialise(tree.select(F.explode("path").alias("node")).groupBy("node").agg(F.count("*").alias("size")))

    ends = tree.select(F.col("node").alias("dst"), F.col("path").alias("other"))
    rings = (links.where("src < dst").join(tree.withColumnRenamed("node", "src"), "src").join(ends, "dst")
             .withColumn("shared", F.size(F.array_intersect("path", "other")))
             # A tree link joins a node with its parent, whose whole path it shares.
             .where("shared < size(path) and shared < size(other)")
             .select(F.get("path", F.col("shared")).alias("src"), F.explode(F.expr(
                 "concat(slice(path, shared + 1, size(path)), slice(other, shared + 1, size(other)))")).alias("dst")))
    # A tree link goes by its lower node.
    held = connected_components(tree.where("size(path) > 1").select("node"), rings.distinct())

    upwards = held.select(F.col("node").alias("parent"), F.col("label").alias("own"))
    parts = (tree.where("size(path) > 1").select("node", F.element_at("path", -2).alias("parent"))
             .join(held, "node").join(below, "node").groupBy("parent", "label").agg(F.sum("size").alias("size"))
             .join(upwards, "parent", "left").where("own is null or own <> label")
             .groupBy(F.col("parent").alias("node")).agg(F.sum("size").alias("hanging"), F.max("size").alias("largest")))
    whole = below.select(F.col("node").alias("root"), (F.col("size") - 1).alias("others"))
    return (tree.select("node", F.get("path", F.lit(0)).alias("root")).join(whole, "root").join(parts, "node", "left")
            .select("node", F.coalesce(F.expr("others - greatest(others - hanging, largest)"), F.lit(0)).alias("cut_off")))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_rounds: int = 500, checkpoint_every: int = 1) -> DataFrame:
    """Weighted PageRank: (node, rank), ranks summing to 1.

    ``edges`` has ``src``, ``dst`` and a positive ``weight``.  A node without
    outgoing weight spreads its rank evenly over all nodes.  Stops when the
    total absolute change of a round falls below ``tol``.

    One join and one aggregate per round: every node also gets a carry edge to
    itself (share 0), so the aggregate returns each node's previous rank and
    flag beside its new inflow and the ranks are read once per round.  Rounds
    are cached; every ``checkpoint_every`` rounds the ranks are checkpointed,
    which bounds the plan and the work redone after a lost executor.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    links = edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("out")).alias("share"), F.lit(0).alias("carry"))
    carries = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                           F.lit(0.0).alias("share"), F.lit(1).alias("carry"))
    shares = materialise(links.unionByName(carries))
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = materialise(nodes.select("node").join(has_out, "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")))
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()[0] or 0.0
    cached = None
    for round_no in range(1, max_rounds + 1):
        base = (1.0 - damping) / n + damping * dangling / n
        own = F.col("carry") == 1
        new = (shares.join(ranks, shares["src"] == ranks["node"])
               .groupBy(F.col("dst").alias("node"))
               .agg(F.max(F.when(own, F.col("has_out"))).alias("has_out"),
                    (F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("share"))).alias("rank"),
                    F.sum(F.when(own, F.col("rank"))).alias("old")))
        if round_no % checkpoint_every == 0:
            new = materialise(new)
        else:
            new = new.persist(StorageLevel.MEMORY_AND_DISK)
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("change"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")).first()
        if cached is not None:
            cached.unpersist()
        cached = new if round_no % checkpoint_every else None
        ranks = new.select("node", "has_out", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["change"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['change']} after {max_rounds} rounds")
    if cached is not None:
        ranks = materialise(ranks)
        cached.unpersist()
    return ranks.select("node", "rank")
