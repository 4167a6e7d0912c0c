"""Questions of daily operations: fair cancellation figures, knock-on delays and the last run of a flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans import lookups
from contrail.sources import stored

DAY = ["Year", "Month", "DayofMonth", "TailNum"]
#: Minutes from which a departure counts as late.
LATE = 15


def adjusted_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers' cancellations beside those that are usual at their airports in the same months.

    ``expected_cancelled`` is what the carrier would have with the usual rates of all carriers, so a
    ``ratio`` above 1 means more cancellations than usual.  The flights are counted once,
    per carrier, origin and month; everything else works on those counts.
    """
    place = ["Origin", "Year", "Month"]
    counts = stored.ontime(spark, data_dir).where("Cancelled is not null").groupBy("UniqueCarrier", *place).agg(
        F.count(F.lit(1)).alias("n"), F.sum("Cancelled").alias("cancelled"))
    usual = counts.groupBy(*place).agg((F.sum("cancelled") / F.sum("n")).alias("usual"))
    carriers = counts.join(usual, place).groupBy(F.col("UniqueCarrier").alias("code")).agg(
        F.sum("n").alias("nb_flights"), F.sum("cancelled").alias("nb_cancelled"), F.sum(F.col("n") * F.col("usual")).alias("expected_cancelled"))
    names = stored.carriers(spark, data_dir).select(F.col("Code").alias("listed"), F.col("Description").alias("airline"))
    return carriers.join(names, F.col("code") == F.col("listed"), "left").select(
        "code", "airline", "nb_flights", "nb_cancelled", "expected_cancelled",
        F.expr("nb_cancelled / nullif(expected_cancelled, 0)").alias("ratio"))


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of late departures of one aircraft on one day: where each began, its flights and their delays.

    A run has at least two successive flights that each left ``LATE`` minutes late or more.
    """
    order = ["CRSDepTime", "UniqueCarrier", "FlightNum", "Origin", "Dest"]
    flights = (stored.ontime(spark, data_dir).where("Cancelled = 0 and TailNum <> ''")
               .groupBy(*DAY, *order).agg(F.max("DepDelay").alias("delay")))
    day = Window.partitionBy(*DAY).orderBy(*order)
    late = F.coalesce(F.col("delay") >= LATE, F.lit(False))
    # Successive late flights have the same number of punctual ones before them.
    numbered = flights.select("*", late.alias("late"), F.count_if(~late).over(day).alias("punctual"), F.row_number().over(day).alias("place"))
    runs = numbered.where("late").groupBy(*DAY, "punctual").agg(
        F.min(F.struct("place", "Origin", "CRSDepTime")).alias("first"), F.count(F.lit(1)).alias("n_flights"),
        F.sum("delay").alias("total_delay")).where("n_flights > 1")
    run_no = F.row_number().over(Window.partitionBy(*DAY).orderBy("punctual"))
    return runs.select(*DAY, run_no.alias("run_no"), F.col("first.Origin").alias("start_origin"),
                       F.col("first.CRSDepTime").alias("start_dep"), "n_flights", "total_delay")


def flight_status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every valid flight request, how the flight ran on its last day before the request (UTC).

    Flights are reduced to one row per day and requests to distinct days asked for; both are
    then read in order of date, so no request is compared with more than the latest day.
    """
    asked = F.expr("date_from_unix_date(cast(floor(unix_micros(received_at) / 86400000000) as int))")
    asks = lookups.parse_lookup_requests(spark, data_dir).where("service = 'flight' and valid").select(
        "request_id", "carrier", "flight_num", asked.alias("day"))
    date = F.expr("try_cast(format_string('%04d-%02d-%02d', Year, Month, DayofMonth) as date)")
    legs = (stored.ontime(spark, data_dir).withColumn("day", date).where("day is not null")
            .groupBy(F.col("UniqueCarrier").alias("carrier"), F.col("FlightNum").alias("flight_num"), "day", "Origin", "Dest", "CRSDepTime")
            .agg(F.max(F.when(F.col("Cancelled") == 1, 1).otherwise(0)).alias("cancelled"), F.max(F.when(F.col("Cancelled") == 0, F.col("DepDelay"))).alias("delay")))
    days = legs.groupBy("carrier", "flight_num", "day").agg(
        F.struct(F.col("day").alias("last_date"), F.count(F.lit(1)).alias("n_legs"), F.sum("cancelled").alias("n_cancelled"),
                 F.max("delay").alias("max_delay")).alias("status"))
    keys = ["carrier", "flight_num", "day"]
    both = days.select(*keys, "status").unionByName(asks.select(*keys).distinct(), allowMissingColumns=True)
    # On equal days a request stands before the flights, which it must not see.
    earlier = Window.partitionBy("carrier", "flight_num").orderBy("day", F.col("status").isNotNull())
    found = both.select(*keys, F.col("status").isNull().alias("asks"), F.last("status", ignorenulls=True).over(earlier).alias("last")).where("asks")
    return asks.join(found, keys).select(
        "request_id", "last.last_date", F.coalesce("last.n_legs", F.lit(0)).alias("n_legs"),
        F.coalesce("last.n_cancelled", F.lit(0)).alias("n_cancelled"), "last.max_delay")


# The same results in plain SQL over the stored tables.

ADJUSTED_CANCELLATIONS_SQL = """
WITH f AS (SELECT *, avg(Cancelled) OVER (PARTITION BY Origin, Year, Month) AS usual FROM ontime WHERE Cancelled IS NOT NULL),
c AS (SELECT UniqueCarrier AS code, count(*) AS nb_flights, sum(Cancelled)::BIGINT AS nb_cancelled, sum(usual) AS expected_cancelled FROM f GROUP BY 1)
SELECT c.code, Description AS airline, nb_flights, nb_cancelled, expected_cancelled, nb_cancelled / nullif(expected_cancelled, 0) AS ratio
FROM c LEFT JOIN carriers ON carriers.Code = c.code
"""

KNOCK_ON_DELAYS_SQL = f"""
WITH f AS (
  SELECT Year, Month, DayofMonth, TailNum, CRSDepTime, UniqueCarrier, FlightNum, Origin, Dest, coalesce(max(DepDelay), -1) AS delay
  FROM ontime WHERE Cancelled = 0 AND TailNum <> '' GROUP BY ALL
), d AS (
  SELECT Year, Month, DayofMonth, TailNum,
         list({{'o': Origin, 't': CRSDepTime, 'd': delay}} ORDER BY CRSDepTime, UniqueCarrier, FlightNum, Origin, Dest) AS l
  FROM f GROUP BY ALL
), s AS (
  SELECT *, unnest(list_filter(range(1, len(l) + 1), lambda i: l[i].d >= {LATE} AND (i = 1 OR l[i - 1].d < {LATE}))) AS first FROM d
), e AS (
  SELECT *, coalesce(list_min(list_filter(range(first, len(l) + 1), lambda i: l[i].d < {LATE})), len(l) + 1) AS stop FROM s
)
SELECT Year, Month, DayofMonth, TailNum, row_number() OVER (PARTITION BY Year, Month, DayofMonth, TailNum ORDER BY first)::INTEGER AS run_no,
       l[first].o AS start_origin, l[first].t AS start_dep, stop - first AS n_flights,
       list_sum(list_transform(l[first:stop - 1], lambda x: x.d))::BIGINT AS total_delay
FROM e WHERE stop - first > 1
"""

FLIGHT_STATUS_LOOKUP_SQL = f"""
WITH a AS (
  SELECT request_id, carrier, flight_num, CAST(timezone('UTC', received_at) AS DATE) AS asked
  FROM ({lookups.PARSE_LOOKUP_REQUESTS_SQL}) WHERE service = 'flight' AND valid
), f AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) AS day FROM ontime
), l AS (
  SELECT a.request_id, max(day) AS last_date FROM a LEFT JOIN f ON UniqueCarrier = carrier AND FlightNum = flight_num AND day < asked GROUP BY 1
)
SELECT request_id, last_date, count(DISTINCT CASE WHEN day IS NOT NULL THEN (Origin, Dest, CRSDepTime) END) AS n_legs,
       count(DISTINCT CASE WHEN Cancelled = 1 THEN (Origin, Dest, CRSDepTime) END) AS n_cancelled,
       max(CASE WHEN Cancelled = 0 THEN DepDelay END) AS max_delay
FROM l JOIN a USING (request_id) LEFT JOIN f ON UniqueCarrier = carrier AND FlightNum = flight_num AND day = last_date
GROUP BY request_id, last_date
"""
