"""Replaying logged lookup requests on the data before and after a delivery."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import ingest, lookups, merges
from contrail.plans.lookups import AIRPORT_FIELDS
from contrail.sinks.tables import ensure_database, save_table
from contrail.sources import stored
from contrail.sources.stored import AIRPORT_NAMES, ONTIME_NAMES


def _airport_answers(airports: DataFrame, side: str) -> DataFrame:
    """Per code, the airport fields that answer it: the least row, missing values last."""
    least = F.min(F.struct(*[c for f in AIRPORT_FIELDS for c in (F.col(f).isNull().alias(f"no_{f}"), F.col(f))]))
    return (airports.groupBy(F.col("iata").alias("code")).agg(least.alias("row"))
            .select("code", F.struct(*[F.col(f"row.{f}") for f in AIRPORT_FIELDS]).alias(side)))


def changed_airport_answers(requests: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The valid airport requests that ``after`` answers otherwise than ``before``."""
    codes = _airport_answers(after, "new").join(_airport_answers(before, "old"), "code", "left")
    fields = F.array_compact(F.array(*[F.when(~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")), F.lit(f))
                                       for f in sorted(AIRPORT_FIELDS)]))
    changed = codes.select("code", F.when(F.col("old").isNotNull(), fields).alias("differs")).where("differs is null or size(differs) > 0")
    return requests.where("service = 'airport' and valid").join(changed, "code").select("request_id", "service", "differs")


def changed_flight_answers(requests: DataFrame, routes: tuple[DataFrame, DataFrame],
                           airports: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The valid flight requests whose routes, or asked-for origin names, differ between the two sides.

    The sides are compared once per flight number, so a flight asked for often costs no more.
    """
    keys = lookups.ROUTE_KEYS
    sides = routes[0].select(*keys, F.lit(True).alias("old"), F.lit(False).alias("new")).unionByName(
        routes[1].select(*keys, F.lit(False).alias("old"), F.lit(True).alias("new")))
    both = sides.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    for side, table in zip(("old", "new"), airports):
        names = lookups.airport_names(table).select(F.col("iata").alias(f"{side}_code"), F.col("airport").alias(f"{side}_name"))
        both = both.join(names, F.upper("origin") == F.col(f"{side}_code"), "left")
    renamed = F.col("old") & F.col("new") & ~F.col("old_name").eqNullSafe(F.col("new_name"))
    flights = both.groupBy(F.col("UniqueCarrier").alias("carrier"), F.col("FlightNum").alias("flight_num")).agg(
        F.bool_or("old").alias("known"), F.bool_or(F.col("old") != F.col("new")).alias("rerouted"), F.bool_or(renamed).alias("renamed"))
    differs = F.array_compact(F.array(F.when(F.col("lookup_name") & F.col("renamed"), F.lit("airport_name")),
                                      F.when(F.col("rerouted"), F.lit("routes"))))
    return (requests.where("service = 'flight' and valid")
            .join(flights.where("rerouted or renamed"), ["carrier", "flight_num"])
            .select("request_id", "service", F.when(F.col("known"), differs).alias("differs"))
            .where("differs is null or size(differs) > 0"))


def replay_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request whose answer the delivered flights and airports change.

    Both sides' routes and airports are saved as tables first, and answers come from those.
    ``change`` is 'gained' if nothing answered the request before, else 'changed'.
    """
    db = ensure_database(spark, f"replay_{uuid.uuid4().hex[:10]}")
    lines = stored.landing_lines(spark, data_dir)
    ingest.check_headers(ingest.file_lines(lines, path_prefix=ingest.FLIGHT_PREFIX), ONTIME_NAMES, False)
    ingest.check_headers(ingest.file_lines(lines, path=ingest.AIRPORTS_FILE), AIRPORT_NAMES, True)
    airports = stored.airports(spark, data_dir)
    save_table(lookups.distinct_routes(stored.ontime(spark, data_dir)), f"{db}.routes_before", "parquet")
    save_table(spark.table(f"{db}.routes_before").union(lookups.distinct_routes(ingest.parse_flight_rows(lines))).distinct(),
               f"{db}.routes_after", "parquet")
    save_table(airports, f"{db}.airports_before", "parquet")
    save_table(merges.upsert_rows(airports, ingest.parse_airport_rows(lines), "iata").drop("change"), f"{db}.airports_after", "parquet")

    requests = lookups.parse_lookup_requests(spark, data_dir)
    routes, places = [tuple(spark.table(f"{db}.{name}_{side}") for side in ("before", "after")) for name in ("routes", "airports")]
    changed = changed_airport_answers(requests, *places).unionByName(changed_flight_answers(requests, routes, places))
    change = F.when(F.col("differs").isNull(), F.lit("gained")).otherwise(F.lit("changed"))
    return changed.select("request_id", "service", change.alias("change"), "differs")


_BEST_AIRPORTS = "SELECT * FROM {} QUALIFY row_number() OVER (PARTITION BY iata ORDER BY " + ", ".join(
    f"{f} NULLS LAST" for f in AIRPORT_FIELDS) + ") = 1"

REPLAY_LOOKUP_REQUESTS_SQL = f"""
WITH r AS MATERIALIZED ({lookups.PARSE_LOOKUP_REQUESTS_SQL}),
old_airports AS (SELECT * FROM airports),
new_airports AS MATERIALIZED (SELECT * EXCLUDE (change) FROM ({merges.UPSERT_AIRPORTS_SQL})),
old_routes AS (SELECT DISTINCT UniqueCarrier, FlightNum, Origin, Dest FROM ontime),
new_routes AS MATERIALIZED (SELECT * FROM old_routes UNION
                            SELECT UniqueCarrier, FlightNum, Origin, Dest FROM ({ingest.LOAD_FLIGHTS_TABLE_SQL})),
a AS (
  SELECT r.request_id, r.service, o.iata IS NULL AS gained,
         list_filter([{', '.join(f"CASE WHEN o.{f} IS DISTINCT FROM n.{f} THEN '{f}' END" for f in sorted(AIRPORT_FIELDS))}], lambda x: x IS NOT NULL) AS differs
  FROM r JOIN ({_BEST_AIRPORTS.format('new_airports')}) n ON r.code = n.iata LEFT JOIN ({_BEST_AIRPORTS.format('old_airports')}) o ON r.code = o.iata
  WHERE r.valid AND r.service = 'airport'
), f AS (
  SELECT r.request_id, r.service, bool_and(o.UniqueCarrier IS NULL) AS gained,
         list_filter([CASE WHEN bool_or(r.lookup_name AND o.UniqueCarrier IS NOT NULL AND x.name IS DISTINCT FROM y.name) THEN 'airport_name' END,
                      CASE WHEN bool_or(o.UniqueCarrier IS NULL) THEN 'routes' END], lambda x: x IS NOT NULL) AS differs
  FROM r JOIN new_routes n ON r.carrier = n.UniqueCarrier AND r.flight_num = n.FlightNum
  LEFT JOIN old_routes o ON n.UniqueCarrier = o.UniqueCarrier AND n.FlightNum = o.FlightNum
    AND n.Origin IS NOT DISTINCT FROM o.Origin AND n.Dest IS NOT DISTINCT FROM o.Dest
  LEFT JOIN (SELECT iata, min(airport) AS name FROM old_airports GROUP BY iata) x ON x.iata = upper(n.Origin)
  LEFT JOIN (SELECT iata, min(airport) AS name FROM new_airports GROUP BY iata) y ON y.iata = upper(n.Origin)
  WHERE r.valid AND r.service = 'flight' GROUP BY r.request_id, r.service
)
SELECT request_id, service, CASE WHEN gained THEN 'gained' ELSE 'changed' END AS change, CASE WHEN NOT gained THEN differs END AS differs
FROM (SELECT * FROM a UNION ALL SELECT * FROM f) WHERE gained OR len(differs) > 0
"""
