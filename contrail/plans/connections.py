"""Itineraries from the flight schedule: connections with one change, and waits after a cancellation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.sources import stored

DAY = 24 * 60


def minutes(hhmm: str) -> Column:
    """Minutes after midnight of an ``hhmm`` number."""
    return F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100


# --------------------------------------------------------------------------- one stop

def fastest_connections(flights: DataFrame, min_layover: int = 30) -> DataFrame:
    """The fastest connection with one change for every pair of airports without a nonstop flight.

    Every scheduled leg is taken to run daily, so a passenger waits for its next departure
    at least ``min_layover`` minutes after landing.  Only the quickest leg per route and
    minute of the day matters.  The best way on is worked out once per destination and
    minute of arrival, so the legs into a hub are not paired with all the legs out of it.
    """
    legs = flights.select("Origin", "Dest", minutes("CRSDepTime").alias("dep"), minutes("CRSArrTime").alias("arr"),
                          F.col("CRSElapsedTime").cast("long").alias("elapsed")).dropna()
    first = legs.groupBy("Origin", F.col("Dest").alias("via"), "arr").agg(F.min("elapsed").alias("elapsed"))
    second = (legs.groupBy(F.col("Origin").alias("via"), "Dest", "dep").agg(F.min("elapsed").alias("elapsed"))
              .groupBy("via", "Dest").agg(F.collect_list(F.struct("dep", "elapsed")).alias("departures")))
    onward = F.array_min(F.transform("departures", lambda leg: leg["elapsed"] + min_layover + F.pmod(
        leg["dep"] - F.col("arr") - min_layover, F.lit(DAY))))
    ways_on = first.select("via", "arr").distinct().join(second, "via").select("via", "arr", "Dest", onward.alias("onward"))
    nonstop = flights.select("Origin", "Dest").distinct()
    return (first.join(ways_on, ["via", "arr"]).where("Origin <> Dest")
            .groupBy("Origin", "Dest").agg(F.min(F.struct((F.col("elapsed") + F.col("onward")).alias("total"), "via")).alias("best"))
            .join(nonstop, ["Origin", "Dest"], "left_anti")
            .select(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
                    F.col("best.total").alias("total_minutes"), F.col("best.via").alias("via")))


def one_stop_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fastest one-stop connection between airports that no nonstop flight joins."""
    return fastest_connections(stored.ontime(spark, data_dir))


ONE_STOP_CONNECTIONS_SQL = """
WITH legs AS (
  SELECT DISTINCT Origin, Dest, CRSDepTime // 100 * 60 + CRSDepTime % 100 AS dep,
         CRSArrTime // 100 * 60 + CRSArrTime % 100 AS arr, CRSElapsedTime AS elapsed
  FROM ontime
  WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL AND CRSElapsedTime IS NOT NULL
), ways AS (
  SELECT a.Origin AS origin, b.Dest AS dest, a.Dest AS via,
         min(a.elapsed + b.elapsed + 30 + ((b.dep - a.arr - 30) % 1440 + 1440) % 1440) AS total_minutes
  FROM legs a JOIN legs b ON a.Dest = b.Origin AND b.Dest <> a.Origin GROUP BY ALL
)
SELECT origin, dest, total_minutes, via FROM ways w
WHERE NOT EXISTS (SELECT 1 FROM ontime o WHERE o.Origin = w.origin AND o.Dest = w.dest)
QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY total_minutes, via) = 1
"""


# --------------------------------------------------------------------------- rebooking

CANCELLED_KEY = ["Year", "Month", "DayofMonth", "CRSDepTime", "UniqueCarrier", "FlightNum", "Origin", "Dest"]


def waits_after_cancellation(flights: DataFrame) -> DataFrame:
    """For every cancelled flight, the next flight that operated on its route and the wait for it.

    The search runs per route and month, which bounds what one task sorts however busy a
    route is; when a month has no later flight, the first one of the next month with any
    counts.  Of flights that leave together, the least carrier, then flight number, is named.
    Flights on a date that does not exist are left out.
    """
    date = F.to_date(F.try_make_timestamp("Year", "Month", "DayofMonth", F.lit(0), F.lit(0), F.lit(0)))
    dated = (flights.select(*CANCELLED_KEY, "Cancelled", date.alias("date")).where("date is not null")
             .withColumn("at", F.unix_date("date").cast("long") * DAY + minutes("CRSDepTime"))
             .withColumn("period", F.floor(F.col("at") / (31 * DAY))))
    cancelled = dated.where("Cancelled = 1").select(*CANCELLED_KEY, "at", "period").distinct()
    name = F.struct(F.col("UniqueCarrier").isNull().alias("no_carrier"), "UniqueCarrier",
                    F.col("FlightNum").isNull().alias("no_number"), "FlightNum")
    departures = (dated.where("Cancelled = 0 and at is not null and Origin is not null and Dest is not null")
                  .groupBy("Origin", "Dest", "period", "at").agg(F.min(name).alias("name")))

    route = ["Origin", "Dest"]
    # Latest first, so that the rows before the current one are the later departures.
    later = Window.partitionBy(*route, "period").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    moments = (departures.select(*route, "period", "at", F.struct("at", "name").alias("flight"))
               .unionByName(cancelled.select(*route, "period", "at").distinct(), allowMissingColumns=True))
    same_period = (moments.withColumn("next", F.last("flight", ignorenulls=True).over(later))
                   .groupBy(*route, "period", "at").agg(F.first("next", ignorenulls=True).alias("next")))
    following = Window.partitionBy(*route).orderBy(F.col("period").desc()).rowsBetween(Window.unboundedPreceding, -1)
    next_period = (moments.groupBy(*route, "period").agg(F.min("flight").alias("flight"))
                   .select(*route, "period", F.last("flight", ignorenulls=True).over(following).alias("first_after")))
    found = F.coalesce("next", "first_after")
    return (cancelled.join(same_period, [*route, "period", "at"], "left").join(next_period, [*route, "period"], "left")
            .select(*CANCELLED_KEY, (found["at"] - F.col("at")).alias("wait_minutes"),
                    found["name"]["UniqueCarrier"].alias("next_carrier"), found["name"]["FlightNum"].alias("next_flight_num")))


def rebooking_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long passengers of every cancelled flight wait for the next one on their route."""
    return waits_after_cancellation(stored.ontime(spark, data_dir))


REBOOKING_WAITS_SQL = """
WITH f AS (
  SELECT Year, Month, DayofMonth, CRSDepTime, UniqueCarrier, FlightNum, Origin, Dest, Cancelled,
         datediff('day', DATE '1970-01-01', TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE)) * 1440
           + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS at
  FROM ontime WHERE TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) IS NOT NULL
), c AS (SELECT DISTINCT * FROM f WHERE Cancelled = 1)
SELECT c.Year, c.Month, c.DayofMonth, c.CRSDepTime, c.UniqueCarrier, c.FlightNum, c.Origin, c.Dest,
       n.at - c.at AS wait_minutes, n.UniqueCarrier AS next_carrier, n.FlightNum AS next_flight_num
FROM c LEFT JOIN f n ON n.Origin = c.Origin AND n.Dest = c.Dest AND n.Cancelled = 0 AND n.at > c.at
QUALIFY row_number() OVER (
  PARTITION BY c.Year, c.Month, c.DayofMonth, c.CRSDepTime, c.UniqueCarrier, c.FlightNum, c.Origin, c.Dest
  ORDER BY n.at NULLS LAST, n.UniqueCarrier NULLS LAST, n.FlightNum NULLS LAST) = 1
"""
