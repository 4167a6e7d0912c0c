"""Delay and cancellation reports over the flights fact.

Each report is one aggregate plan: Spark computes partial aggregates inside
every scan task and shuffles only one row per group and task, so a carrier or
airport that holds a large share of the rows does not overload one task.
Dimension names are attached after aggregating, to far fewer rows.

Every report has two forms: a function over DataFrames, for use inside larger
jobs, and a function of ``(spark, data_dir)`` that reads the stored tables.
The ``*_SQL`` constants state the same results in plain SQL over tables of the
same names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.flight_expressions import operated, rate_columns, rounded_hour
from contrail.operators.joins import attach_name, least_per_key
from contrail.sources import stored


# --------------------------------------------------------------------------- rates

def cancellation_rates(flights: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, cancelled rows and cancelled share in percent per group of ``keys``."""
    return flights.groupBy(*keys).agg(*rate_columns("Cancelled"))


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier code: flights, cancelled flights and the cancelled share."""
    return cancellation_rates(stored.ontime(spark, data_dir), ["UniqueCarrier"])


CANCELLATION_RATE_SQL = """
SELECT UniqueCarrier, count(*) AS nb_flights, CAST(sum(Cancelled) AS BIGINT) AS nb_cancelled,
       (CAST(sum(Cancelled) AS DOUBLE) / count(*)) * 100 AS avg_cancel
FROM ontime GROUP BY UniqueCarrier
"""


def named_rates(rates: DataFrame, carriers: DataFrame) -> DataFrame:
    """Carrier figures joined to carrier names; unlisted codes drop out."""
    names = carriers.select(F.col("Code").alias("code"), F.col("Description").alias("airline"))
    joined = rates.join(names, F.col("UniqueCarrier") == F.col("code"), "inner")
    return joined.select("airline", "code", "avg_cancel", "nb_flights", "nb_cancelled")


def named_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation figures of every carrier with both flights and a name."""
    rates = cancellation_rates(stored.ontime(spark, data_dir), ["UniqueCarrier"])
    return named_rates(rates, stored.carriers(spark, data_dir))


NAMED_CANCELLATION_RATES_SQL = """
SELECT c.Description AS airline, c.Code AS code,
       (CAST(f.nb_cancelled AS DOUBLE) / f.nb_flights) * 100 AS avg_cancel,
       f.nb_flights, f.nb_cancelled
FROM (SELECT UniqueCarrier, count(*) AS nb_flights, CAST(sum(Cancelled) AS BIGINT) AS nb_cancelled
      FROM ontime GROUP BY UniqueCarrier) f
JOIN carriers c ON c.Code = f.UniqueCarrier
"""


def top_by_rate(named: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest share, ties broken by code.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task
    keeps its best ``k`` rows and only those reach the final merge.
    """
    return named.orderBy(F.col("avg_cancel").desc_nulls_last(), F.col("code").asc()).limit(k)


def top_cancelling_carriers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten named carriers that cancel the largest share of their flights.

    Aggregates first, then joins the per-carrier rows to the carrier names, and
    sorts after the join so the limit sees only named carriers.
    """
    return top_by_rate(named_cancellation_rates(spark, data_dir), k)


TOP_CANCELLING_CARRIERS_SQL = NAMED_CANCELLATION_RATES_SQL + """
ORDER BY avg_cancel DESC NULLS LAST, code ASC LIMIT 10
"""


def cancellation_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations and cancelled share per month, in month order."""
    rates = cancellation_rates(stored.ontime(spark, data_dir), ["Year", "Month"])
    return rates.orderBy("Year", "Month")


CANCELLATION_RATE_BY_MONTH_SQL = """
SELECT Year, Month, count(*) AS nb_flights, CAST(sum(Cancelled) AS BIGINT) AS nb_cancelled,
       (CAST(sum(Cancelled) AS DOUBLE) / count(*)) * 100 AS avg_cancel
FROM ontime GROUP BY Year, Month ORDER BY Year, Month
"""


def cancellation_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled share per rounded scheduled departure hour, in hour order."""
    flights = stored.ontime(spark, data_dir)
    rates = flights.groupBy(rounded_hour("CRSDepTime").alias("hour")).agg(*rate_columns())
    return rates.orderBy("hour")


CANCELLATION_RATE_BY_HOUR_SQL = """
SELECT round(CRSDepTime / 100, 0) AS hour, count(*) AS nb_flights,
       CAST(sum(Cancelled) AS BIGINT) AS nb_cancelled,
       (CAST(sum(Cancelled) AS DOUBLE) / count(*)) * 100 AS avg_cancel
FROM ontime GROUP BY round(CRSDepTime / 100, 0) ORDER BY hour
"""


def cancellation_rate_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, cancellations and cancelled share per origin airport code."""
    return cancellation_rates(stored.ontime(spark, data_dir), ["Origin"])


CANCELLATION_RATE_BY_ORIGIN_SQL = """
SELECT Origin, count(*) AS nb_flights, CAST(sum(Cancelled) AS BIGINT) AS nb_cancelled,
       (CAST(sum(Cancelled) AS DOUBLE) / count(*)) * 100 AS avg_cancel
FROM ontime GROUP BY Origin
"""


# --------------------------------------------------------------------------- delays

def delay_by_hour_of(flights: DataFrame) -> DataFrame:
    """Mean departure delay of operated flights per rounded scheduled hour."""
    kept = flights.where(operated("DepDelay", "Cancelled"))
    # Group by the expression, not a column named hour, so an input column of
    # that name cannot shadow it.
    return (kept.groupBy(rounded_hour("CRSDepTime").alias("hour"))
                .agg(F.avg("DepDelay").alias("avg_delay")))


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average departure delay of operated flights per rounded hour, in hour order."""
    return delay_by_hour_of(stored.ontime(spark, data_dir)).orderBy("hour")


DELAY_BY_HOUR_SQL = """
SELECT round(CRSDepTime / 100, 0) AS hour, avg(DepDelay) AS avg_delay
FROM ontime WHERE DepDelay IS NOT NULL AND Cancelled = 0
GROUP BY round(CRSDepTime / 100, 0) ORDER BY hour
"""


def delay_by_hour_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay of operated flights per carrier and rounded hour."""
    flights = stored.ontime(spark, data_dir).where(operated())
    return (flights.groupBy("UniqueCarrier", rounded_hour("CRSDepTime").alias("hour"))
                   .agg(F.count(F.lit(1)).alias("nb_flights"),
                        F.avg("DepDelay").alias("avg_delay")))


DELAY_BY_HOUR_BY_CARRIER_SQL = """
SELECT UniqueCarrier, round(CRSDepTime / 100, 0) AS hour, count(*) AS nb_flights,
       avg(DepDelay) AS avg_delay
FROM ontime WHERE DepDelay IS NOT NULL AND Cancelled = 0
GROUP BY UniqueCarrier, round(CRSDepTime / 100, 0)
"""


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin and destination: flights, cancelled share and mean operated delay."""
    flights = stored.ontime(spark, data_dir)
    delay_if_operated = F.when(operated(), F.col("DepDelay"))
    return (flights.groupBy("Origin", "Dest")
                   .agg(*rate_columns(), F.avg(delay_if_operated).alias("avg_delay")))


ROUTE_TRAFFIC_SQL = """
SELECT Origin, Dest, count(*) AS nb_flights, CAST(sum(Cancelled) AS BIGINT) AS nb_cancelled,
       (CAST(sum(Cancelled) AS DOUBLE) / count(*)) * 100 AS avg_cancel,
       avg(CASE WHEN DepDelay IS NOT NULL AND Cancelled = 0 THEN DepDelay END) AS avg_delay
FROM ontime GROUP BY Origin, Dest
"""


# --------------------------------------------------------------------------- airports

def airport_names(airports: DataFrame) -> DataFrame:
    """One name per exact airport code: the least when a code is listed twice."""
    return least_per_key(airports, "iata", "airport")


def busiest_origins(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten origins with the most departures, with their names when listed."""
    counts = (stored.ontime(spark, data_dir).groupBy("Origin")
              .agg(F.count(F.lit(1)).alias("nb_flights")))
    top = counts.orderBy(F.col("nb_flights").desc(), F.col("Origin").asc()).limit(k)
    names = airport_names(stored.airports(spark, data_dir))
    named = attach_name(top, names, "Origin", "iata", "airport", "airport")
    return (named.select("Origin", "airport", "nb_flights")
                 .orderBy(F.col("nb_flights").desc(), F.col("Origin").asc()))


BUSIEST_ORIGINS_SQL = """
SELECT o.Origin, n.airport, o.nb_flights
FROM (SELECT Origin, count(*) AS nb_flights FROM ontime GROUP BY Origin
      ORDER BY nb_flights DESC, Origin ASC LIMIT 10) o
LEFT JOIN (SELECT iata, min(airport) AS airport FROM airports GROUP BY iata) n ON n.iata = o.Origin
ORDER BY o.nb_flights DESC, o.Origin ASC
"""


def with_airport_names(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight row with ``origin_name`` and ``dest_name``; rows never multiply.

    The names are deduplicated per code before the join, so both joins are
    many-to-one.  The small name table is broadcast, so the fact is not
    shuffled and the busiest airport costs nothing extra.
    """
    names = airport_names(airports)
    out = attach_name(flights, names, "Origin", "iata", "airport", "origin_name")
    return attach_name(out, names, "Dest", "iata", "airport", "dest_name")


def flights_with_airport_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach origin and destination airport names to every flight row."""
    return with_airport_names(stored.ontime(spark, data_dir), stored.airports(spark, data_dir))


FLIGHTS_WITH_AIRPORT_NAMES_SQL = """
WITH n AS (SELECT iata, min(airport) AS airport FROM airports GROUP BY iata)
SELECT f.*, o.airport AS origin_name, d.airport AS dest_name
FROM ontime f LEFT JOIN n o ON o.iata = f.Origin LEFT JOIN n d ON d.iata = f.Dest
"""


def orphan_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes used by flights that the airports table does not list."""
    flights = stored.ontime(spark, data_dir)
    uses = flights.select(
        F.explode(F.array(
            F.struct(F.col("Origin").alias("code"), F.lit(1).alias("o"), F.lit(0).alias("d")),
            F.struct(F.col("Dest").alias("code"), F.lit(0).alias("o"), F.lit(1).alias("d")),
        )).alias("u")).select("u.*")
    counts = uses.groupBy("code").agg(F.sum("o").cast("bigint").alias("n_origin"),
                                      F.sum("d").cast("bigint").alias("n_dest"))
    listed = stored.airports(spark, data_dir).select(F.col("iata").alias("code")).distinct()
    return counts.join(listed, "code", "left_anti")


ORPHAN_AIRPORT_CODES_SQL = """
WITH uses AS (SELECT Origin AS code, 1 AS o, 0 AS d FROM ontime
              UNION ALL SELECT Dest AS code, 0 AS o, 1 AS d FROM ontime)
SELECT code, CAST(sum(o) AS BIGINT) AS n_origin, CAST(sum(d) AS BIGINT) AS n_dest
FROM uses WHERE code NOT IN (SELECT iata FROM airports) GROUP BY code
"""


def orphan_carrier_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier codes used by flights that the carriers table does not list."""
    counts = (stored.ontime(spark, data_dir)
              .groupBy(F.col("UniqueCarrier").alias("code"))
              .agg(F.count(F.lit(1)).alias("nb_flights")))
    listed = stored.carriers(spark, data_dir).select(F.col("Code").alias("code"))
    return counts.join(listed, "code", "left_anti")


ORPHAN_CARRIER_CODES_SQL = """
SELECT UniqueCarrier AS code, count(*) AS nb_flights FROM ontime
WHERE UniqueCarrier NOT IN (SELECT Code FROM carriers) GROUP BY UniqueCarrier
"""


def duplicate_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airport code held by more than one airports row, with its names."""
    airports = stored.airports(spark, data_dir)
    grouped = airports.groupBy("iata").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.collect_list(F.coalesce(F.col("airport"), F.lit(None))).alias("_names"),
        F.count_if(F.col("airport").isNull()).alias("_nulls"))
    dupes = grouped.where(F.col("n_rows") > 1)
    # collect_list skips nulls: sort the names, then append one null per null row.
    names = F.concat(F.array_sort(F.col("_names")),
                     F.array_repeat(F.lit(None).cast("string"), F.col("_nulls").cast("int")))
    return dupes.select("iata", "n_rows", names.alias("names"))


DUPLICATE_AIRPORT_CODES_SQL = """
SELECT iata, count(*) AS n_rows, list(airport ORDER BY airport ASC NULLS LAST) AS names
FROM airports GROUP BY iata HAVING count(*) > 1
"""


# --------------------------------------------------------------------------- causes and rollups

CAUSE_COLUMNS = [("CarrierDelay", "carrier"), ("WeatherDelay", "weather"), ("NASDelay", "nas"),
                 ("SecurityDelay", "security"), ("LateAircraftDelay", "late_aircraft")]


def carrier_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, minutes of arrival delay by cause and each cause's share.

    Cause minutes are reported for flights that arrived 15 or more minutes
    late; ``n_delayed`` counts those flights, each ``*_min`` sums one cause
    (nulls ignored) and each ``*_share`` is that sum over all cause minutes,
    in percent (null when the carrier has no cause minutes).
    """
    late = stored.ontime(spark, data_dir).where(F.col("ArrDelay") >= 15)
    sums = [F.sum(c).cast("bigint").alias(f"{name}_min") for c, name in CAUSE_COLUMNS]
    agg = late.groupBy("UniqueCarrier").agg(F.count(F.lit(1)).alias("n_delayed"), *sums)
    total = sum((F.coalesce(F.col(f"{name}_min"), F.lit(0)) for _, name in CAUSE_COLUMNS), F.lit(0))
    shares = [F.when(total > 0, F.coalesce(F.col(f"{name}_min"), F.lit(0)) / total * 100)
              .alias(f"{name}_share") for _, name in CAUSE_COLUMNS]
    return agg.select("*", *shares)


CARRIER_DELAY_CAUSES_SQL = f"""
WITH a AS (
  SELECT UniqueCarrier, count(*) AS n_delayed,
         {', '.join(f'CAST(sum({c}) AS BIGINT) AS {n}_min' for c, n in CAUSE_COLUMNS)}
  FROM ontime WHERE ArrDelay >= 15 GROUP BY UniqueCarrier
)
SELECT *, {', '.join(
    f"CASE WHEN ({' + '.join(f'coalesce({m}_min, 0)' for _, m in CAUSE_COLUMNS)}) > 0 "
    f"THEN coalesce({n}_min, 0) / ({' + '.join(f'coalesce({m}_min, 0)' for _, m in CAUSE_COLUMNS)}) * 100 END "
    f"AS {n}_share" for _, n in CAUSE_COLUMNS)}
FROM a
"""


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per carrier and cancellation code, with the code's share.

    Codes are A (carrier), B (weather), C (national air system) and D
    (security); a cancelled flight without a code counts under null.  The
    share is of the carrier's cancelled flights, in percent.
    """
    cancelled = stored.ontime(spark, data_dir).where(F.col("Cancelled") == 1)
    counts = cancelled.groupBy("UniqueCarrier", "CancellationCode").agg(
        F.count(F.lit(1)).alias("n_cancelled"))
    # The window runs over the aggregated rows, a handful per carrier.
    per_carrier = F.sum("n_cancelled").over(Window.partitionBy("UniqueCarrier"))
    return counts.select("*", (F.col("n_cancelled") / per_carrier * 100).alias("share"))


CANCELLATION_REASONS_SQL = """
SELECT UniqueCarrier, CancellationCode, count(*) AS n_cancelled,
       count(*) / sum(count(*)) OVER (PARTITION BY UniqueCarrier) * 100 AS share
FROM ontime WHERE Cancelled = 1 GROUP BY UniqueCarrier, CancellationCode
"""


def daily_route_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, carrier and route: flights, cancellations and delay sums.

    Sums and counts (not averages) are kept so that rollups of several days
    or deliveries can be added together; a report over months then reads this
    small table instead of the flights.
    """
    flights = stored.ontime(spark, data_dir)
    delay_if_operated = F.when(operated(), F.col("DepDelay"))
    return flights.groupBy("Year", "Month", "DayofMonth", "UniqueCarrier", "Origin", "Dest").agg(
        F.count(F.lit(1)).alias("nb_flights"),
        F.sum("Cancelled").cast("bigint").alias("nb_cancelled"),
        F.count(delay_if_operated).alias("nb_operated"),
        F.sum(delay_if_operated).cast("bigint").alias("dep_delay_sum"),
        F.count("ArrDelay").alias("nb_arrived"),
        F.sum("ArrDelay").cast("bigint").alias("arr_delay_sum"))


DAILY_ROUTE_ROLLUP_SQL = """
SELECT Year, Month, DayofMonth, UniqueCarrier, Origin, Dest, count(*) AS nb_flights,
       CAST(sum(Cancelled) AS BIGINT) AS nb_cancelled,
       count(CASE WHEN DepDelay IS NOT NULL AND Cancelled = 0 THEN DepDelay END) AS nb_operated,
       CAST(sum(CASE WHEN DepDelay IS NOT NULL AND Cancelled = 0 THEN DepDelay END) AS BIGINT) AS dep_delay_sum,
       count(ArrDelay) AS nb_arrived, CAST(sum(ArrDelay) AS BIGINT) AS arr_delay_sum
FROM ontime GROUP BY Year, Month, DayofMonth, UniqueCarrier, Origin, Dest
"""
