"""Profiles, samples, histograms and estimates of the stored tables.

These describe the data before anyone charts it: completeness per column,
types, row counts, delay distributions and cheap distinct-count and quantile
estimates.  All run as Spark aggregates; nothing is collected except the two
bounds of an automatic histogram range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import histogram as hist
from contrail.operators import profile, sampling
from contrail.sources import stored
from contrail.sources.stored import ONTIME_NAMES, STORED_TABLES


def flight_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and nulls in every column of the flights table, in one scan."""
    return profile.null_counts(stored.ontime(spark, data_dir))


FLIGHT_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) AS row_count FROM ontime" for c in ONTIME_NAMES)


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of every flights column, with the row count."""
    return profile.column_summary(stored.ontime(spark, data_dir))


_SIMPLE_TYPES = dict(stored.ONTIME_COLUMNS)
COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{_SIMPLE_TYPES[c]}' AS data_type, "
    f"count({c}) AS non_null, count(*) AS row_count FROM ontime" for i, c in enumerate(ONTIME_NAMES))


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of the five stored tables, as stored."""
    tables = {name: spark.read.parquet(stored.table_path(data_dir, name)) for name in STORED_TABLES}
    return profile.schema_rows(spark, tables)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held by each of the five stored tables."""
    return profile.row_counts({name: stored.read_stored(spark, data_dir, name) for name in STORED_TABLES})


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in STORED_TABLES)


# --------------------------------------------------------------------------- histograms

def delay_histogram_auto(spark: SparkSession, data_dir: str, bins: int = 300) -> DataFrame:
    """Departure delays counted in 300 equal bins from the least to the largest delay."""
    values = stored.ontime(spark, data_dir).select("DepDelay").where(F.col("DepDelay").isNotNull())
    bounds = hist.value_range(values, "DepDelay")
    if bounds is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    lo, hi = bounds
    return hist.with_edges(hist.histogram(values, "DepDelay", bins, lo, hi), bins, lo, hi)


DELAY_HISTOGRAM_AUTO_SQL = """
WITH v AS (SELECT DepDelay AS x FROM ontime WHERE DepDelay IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
c AS (SELECT least(CAST(floor((CAST(x AS DECIMAL(38,6)) - CAST(lo AS DECIMAL(38,6))) * 300
                              / (CAST(hi AS DECIMAL(38,6)) - CAST(lo AS DECIMAL(38,6)))) AS INTEGER) + 1, 300) AS bin,
             count(*) AS n
      FROM v, b GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 301) t(i) WHERE (SELECT count(*) FROM v) > 0)
SELECT g.bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 300) AS lower, b.lo + g.bin * ((b.hi - b.lo) / 300) AS upper,
       coalesce(c.n, 0) AS n
FROM g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
"""


def delay_histogram_shared_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delays and delays under 20 minutes, in the same 20 bins over -10 to 60."""
    flights = stored.ontime(spark, data_dir).select("DepDelay").where(F.col("DepDelay").isNotNull())
    labelled = flights.select(F.lit("all").alias("series"), "DepDelay").unionByName(
        flights.where(F.col("DepDelay") < 20).select(F.lit("under_20").alias("series"), "DepDelay"))
    return hist.histogram(labelled, "DepDelay", 20, -10.0, 60.0, series="series",
                          series_names=["all", "under_20"])


DELAY_HISTOGRAM_SHARED_BINS_SQL = """
WITH v AS (SELECT 'all' AS series, DepDelay AS x FROM ontime WHERE DepDelay IS NOT NULL
           UNION ALL SELECT 'under_20', DepDelay FROM ontime WHERE DepDelay < 20),
c AS (SELECT series, least(((x + 10) * 20) // 70 + 1, 20) AS bin, count(*) AS n
      FROM v WHERE x BETWEEN -10 AND 60 GROUP BY 1, 2),
g AS (SELECT s.series, CAST(i AS INTEGER) AS bin FROM (VALUES ('all'), ('under_20')) s(series), range(1, 21) t(i))
SELECT g.series, g.bin, coalesce(c.n, 0) AS n FROM g LEFT JOIN c ON c.series = g.series AND c.bin = g.bin
"""


# --------------------------------------------------------------------------- samples

def sample_airports(spark: SparkSession, data_dir: str, fraction: float = 1 / 3,
                    seed: int = 30) -> DataFrame:
    """A reproducible random third of the airports rows."""
    return sampling.bernoulli(stored.airports(spark, data_dir), fraction, seed)


def sample_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-percent samples of all delays and of delays under 20 minutes.

    The two series use different seeds, so one is not a subset of the other.
    """
    delays = stored.ontime(spark, data_dir).select("DepDelay")
    every = sampling.bernoulli(delays.where(F.col("DepDelay").isNotNull()), 0.1, 30)
    short = sampling.bernoulli(delays.where(F.col("DepDelay") < 20), 0.1, 500)
    return (every.select(F.lit("all").alias("series"), "DepDelay")
            .unionByName(short.select(F.lit("under_20").alias("series"), "DepDelay")))


# --------------------------------------------------------------------------- estimates

def approx_distinct_tails(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct aircraft (tail numbers) per carrier, from HLL sketches.

    Each task builds one mergeable DataSketches HLL sketch per carrier (a few
    kilobytes with ``lg_k`` 14, relative error about 0.8%; small sets are
    counted exactly), so the cost does not grow with the number of tails and
    sketches could be stored and merged across days.
    """
    flights = stored.ontime(spark, data_dir)
    usable = F.when(F.col("TailNum").isNotNull() & (F.col("TailNum") != ""), F.col("TailNum"))
    sketch = F.hll_sketch_agg(usable, lg_k)
    return flights.groupBy("UniqueCarrier").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("tails_estimate"))


def null_aware_key(*columns: str) -> Column:
    """A 64-bit hash of several columns in which a null differs from any value."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


def approx_distinct_routes(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct (carrier, flight number, origin, destination)."""
    flights = stored.ontime(spark, data_dir)
    key = null_aware_key("UniqueCarrier", "FlightNum", "Origin", "Dest")
    return flights.agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)), F.lit(0))
                       .alias("routes_estimate"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile departure delay per carrier.

    ``percentile_approx`` keeps a mergeable quantile summary per carrier; its
    rank error is at most ``n / accuracy``.
    """
    flights = stored.ontime(spark, data_dir).where(F.col("DepDelay").isNotNull())
    q = F.percentile_approx("DepDelay", [0.5, 0.9, 0.99], accuracy)
    out = flights.groupBy("UniqueCarrier").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("UniqueCarrier", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


# --------------------------------------------------------------------------- duplicates

def distinct_records(flights: DataFrame) -> DataFrame:
    """One row per distinct record over all columns, with its number of copies.

    Grouping on every column treats nulls as equal; partial aggregation folds
    the copies inside each task before the shuffle.
    """
    return flights.groupBy(*flights.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def dedupe_ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated flight records removed, each kept once with its copy count."""
    return distinct_records(stored.ontime(spark, data_dir))


DEDUPE_ONTIME_SQL = f"""
SELECT {', '.join(ONTIME_NAMES)}, count(*) AS n_copies FROM ontime GROUP BY ALL
"""


def taxi_out_by_airport(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile taxi-out time per origin airport and departure hour.

    The hour is that of the scheduled departure (``CRSDepTime // 100``, not
    rounded).  Over flights with a TaxiOut value; ``n`` is their exact number.  The
    percentiles come from mergeable quantile summaries (rank error at most
    ``n / accuracy``), so the report stays one aggregate over the flights.
    """
    flights = stored.ontime(spark, data_dir).where(F.col("TaxiOut").isNotNull())
    hour = F.floor(F.col("CRSDepTime") / 100).cast("int")
    q = F.percentile_approx("TaxiOut", [0.5, 0.9], accuracy)
    out = flights.groupBy("Origin", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("Origin", "hour", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
