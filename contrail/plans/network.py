"""The route network: airports as nodes, flown routes as edges.

Edges come from the distinct (Origin, Dest) pairs of the flights, so the
graph is as large as the route map, not as the flight table; the aggregate
that builds it folds the flights map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import graph
from contrail.sources import stored


def route_edges(flights: DataFrame) -> DataFrame:
    """Directed edges (src, dst) with ``weight``, the number of flights on them."""
    return flights.groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))


def busiest_origin(flights: DataFrame) -> str | None:
    """The origin with the most flights, ties to the least code."""
    top = (flights.groupBy("Origin").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("Origin").asc()).limit(1).first())
    return None if top is None else top["Origin"]


def hops_from_airport(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """Fewest legs from a start airport (default: the busiest origin) to each airport."""
    flights = stored.ontime(spark, data_dir)
    edges = _cut_edges(route_edges(flights))
    start = start if start is not None else busiest_origin(flights)
    if start is None:
        return spark.createDataFrame([], "code string, hops int")
    return graph.bfs_hops(edges, start).select(F.col("node").alias("code"), "hops")


def airport_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's connected part of the route network, named by its least code."""
    flights = stored.ontime(spark, data_dir)
    edges = _cut_edges(route_edges(flights))
    nodes = edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))).distinct()
    labels = graph.connected_components(nodes, edges)
    return labels.select(F.col("node").alias("code"), F.col("label").alias("component"))


def airport_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many airports each airport's closure would cut off from the route network, with its flights.

    ``nb_flights`` counts the flights that start or end there, repeated records included.
    """
    edges = _cut_edges(route_edges(stored.ontime(spark, data_dir)))
    traffic = (edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("node"), "weight")
               .groupBy("node").agg(F.sum("weight").alias("nb_flights")))
    return (graph.removal_impact(traffic.select("node"), edges).join(traffic, "node")
            .select(F.col("node").alias("code"), F.col("cut_off").alias("n_cut_off"), "nb_flights"))


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic-weighted PageRank of every airport in the route network."""
    flights = stored.ontime(spark, data_dir)
    edges = _cut_edges(route_edges(flights))
    nodes = edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))).distinct()
    weighted = edges.where(F.col("src") != F.col("dst"))
    ranks = graph.pagerank(nodes, weighted)
    return ranks.select(F.col("node").alias("code"), "rank")


def _cut_edges(edges: DataFrame) -> DataFrame:
    """Build the edge table once, so every round reads it instead of the flights."""
    return graph.materialise(edges)


# --------------------------------------------------------------------------- leg chains

def leg_chains(flights: DataFrame) -> DataFrame:
    """Order the distinct legs of each (carrier, flight number) into stops.

    ``is_path`` is true when the legs form one simple chain: every airport
    starts and ends at most one leg, exactly one airport starts a leg without
    ending one, and walking from it uses every leg.  The walk runs on the
    group's small array of distinct legs with built-in array functions.
    """
    legs = flights.select("UniqueCarrier", "FlightNum", "Origin", "Dest").distinct()
    grouped = legs.groupBy("UniqueCarrier", "FlightNum").agg(
        F.collect_list(F.struct("Origin", "Dest")).alias("legs"))
    n = F.size("legs")
    origins = F.transform("legs", lambda leg: leg["Origin"])
    dests = F.transform("legs", lambda leg: leg["Dest"])
    starts = F.array_except(origins, dests)
    simple = ((F.size(F.array_distinct(origins)) == n) & (F.size(F.array_distinct(dests)) == n)
              & (F.size(starts) == 1))
    first = F.get(starts, 0)

    def step(acc, _):
        nxt = F.get(F.filter(F.col("legs"), lambda leg: leg["Origin"] == F.element_at(acc, -1)), 0)
        return F.when(nxt.isNull(), acc).otherwise(F.concat(acc, F.array(nxt["Dest"])))

    walk = F.aggregate(F.sequence(F.lit(1), n), F.array(first), step)
    staged = grouped.select("UniqueCarrier", "FlightNum", n.cast("int").alias("n_legs"),
                            F.when(simple, walk).alias("walk"))
    is_path = F.coalesce(F.size("walk") == F.col("n_legs") + 1, F.lit(False))
    return staged.select("UniqueCarrier", "FlightNum", "n_legs", is_path.alias("is_path"),
                         F.when(is_path, F.col("walk")).alias("stops"))


def route_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stops of every flight number in travel order, when its legs form one chain."""
    return leg_chains(stored.ontime(spark, data_dir))


# --------------------------------------------------------------------------- SQL statements
# Breadth-first search and connectivity as recursive SQL over ``ontime``.  They
# enumerate (node, depth) or (node, reachable node) pairs, which is fine for a
# check on a route map of a few thousand airports but not a way to run them.

HOPS_FROM_AIRPORT_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT Origin AS s, Dest AS d FROM ontime),
n AS (SELECT count(*) AS k FROM (SELECT Origin FROM ontime UNION SELECT Dest FROM ontime)),
start AS (SELECT Origin AS code FROM ontime GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 1),
r(code, hops) AS (
  SELECT code, 0 FROM start
  UNION
  SELECT e.d, r.hops + 1 FROM r JOIN e ON e.s = r.code WHERE r.hops < (SELECT k FROM n)
)
SELECT code, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY code
"""

AIRPORT_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT Origin AS s, Dest AS d FROM ontime
                     UNION SELECT DISTINCT Dest, Origin FROM ontime),
nodes AS (SELECT Origin AS code FROM ontime UNION SELECT Dest FROM ontime),
r(code, seen) AS (
  SELECT code, code FROM nodes
  UNION
  SELECT e.d, r.seen FROM r JOIN e ON e.s = r.code
)
SELECT code, min(seen) AS component FROM r GROUP BY code
"""
