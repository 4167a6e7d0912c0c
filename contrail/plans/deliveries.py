"""Judging a flight delivery before it is accepted, and restating what it changes afterwards."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.csv_fields import int32_or_null
from contrail.functions.flight_expressions import percent
from contrail.operators.graph import materialise
from contrail.plans import ingest, merges
from contrail.sinks.tables import ensure_database, save_table
from contrail.sources import stored
from contrail.sources.stored import ONTIME_NAMES
from contrail.sources.views import cached_view

# --------------------------------------------------------------------------- drift

_MISSING = ", ".join(f"count(*) - count({c}) AS missing_{c}" for c in ONTIME_NAMES)
_MISSING_TOTALS = ", ".join(f"'{c}', sum(missing_{c})" for c in ONTIME_NAMES)


def _groups_sql(flights: str) -> str:
    """Counts and sums of the view ``flights`` by carrier and scheduled hour, from which every measure follows."""
    return f"""
SELECT UniqueCarrier, round(CRSDepTime / 100, 0) AS hour, count(*) AS n, {_MISSING}, sum(Cancelled) AS cancelled,
       sum(DepDelay) FILTER (WHERE Cancelled = 0) AS delay, count(DepDelay) FILTER (WHERE Cancelled = 0) AS delays
FROM {flights} GROUP BY UniqueCarrier, round(CRSDepTime / 100, 0)
"""


def _measures_sql(groups: str) -> str:
    """Size, missing values, cancellations and delays of the flights in ``groups``, one row per figure."""
    return f"""
SELECT 'rows' AS measure, 'all' AS item, CAST(coalesce(sum(n), 0) AS DOUBLE) AS figure FROM {groups}
UNION ALL
SELECT 'null_share', item, 100D * missing / nullif(n, 0)
FROM (SELECT sum(n) AS n, map({_MISSING_TOTALS}) AS counts FROM {groups}) LATERAL VIEW explode(counts) AS item, missing
UNION ALL
SELECT 'cancelled_share', UniqueCarrier, sum(cancelled) / sum(n) * 100
FROM {groups} WHERE UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier
UNION ALL
SELECT 'avg_delay', CAST(CAST(hour AS INT) AS STRING), sum(delay) / sum(delays)
FROM {groups} WHERE hour IS NOT NULL AND delays > 0 GROUP BY hour
"""


def compare_deliveries(loaded: DataFrame, delivered: DataFrame) -> DataFrame:
    """The same figures of two sets of flights side by side: ``measure``, ``item``, ``loaded``, ``delivered``.

    Both sets are named for SQL and read once, to sum them up by carrier and hour.  Only these
    few sums, which every measure reads, are cached.
    """
    spark, run, uncached = loaded.sparkSession, uuid.uuid4().hex[:8], StorageLevel.NONE
    with (cached_view(spark, loaded, f"loaded_flights_{run}", uncached) as old,
          cached_view(spark, delivered, f"delivered_flights_{run}", uncached) as new,
          cached_view(spark, spark.sql(_groups_sql(old)), f"loaded_groups_{run}") as old_groups,
          cached_view(spark, spark.sql(_groups_sql(new)), f"delivered_groups_{run}") as new_groups):
        return materialise(spark.sql(f"""
            SELECT measure, item, a.figure AS loaded, b.figure AS delivered
            FROM ({_measures_sql(old_groups)}) a FULL JOIN ({_measures_sql(new_groups)}) b USING (measure, item)"""))


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How delivered flights differ from the loaded ones in missing values, cancellations and delays."""
    lines = stored.landing_lines(spark, data_dir)
    ingest.check_headers(ingest.file_lines(lines, path_prefix=ingest.FLIGHT_PREFIX), ONTIME_NAMES, False)
    return compare_deliveries(stored.ontime(spark, data_dir), ingest.parse_flight_rows(lines).select(*ONTIME_NAMES))


def _drift_side_sql(source: str) -> str:
    shares = " UNION ALL ".join(
        f"SELECT 'null_share', '{c}', 100.0::DOUBLE * count(*) FILTER ({c} IS NULL) / nullif(count(*), 0) FROM {source}" for c in ONTIME_NAMES)
    return f"""
SELECT 'rows' AS measure, 'all' AS item, count(*)::DOUBLE AS figure FROM {source} UNION ALL {shares}
UNION ALL SELECT 'cancelled_share', UniqueCarrier, sum(Cancelled)::DOUBLE / count(*) * 100
FROM {source} WHERE UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier
UNION ALL SELECT 'avg_delay', round(CRSDepTime / 100, 0)::INTEGER::VARCHAR, avg(DepDelay)
FROM {source} WHERE DepDelay IS NOT NULL AND Cancelled = 0 AND CRSDepTime IS NOT NULL GROUP BY 2"""


DELIVERY_DRIFT_REPORT_SQL = f"""
WITH delivered_flights AS MATERIALIZED ({ingest.LOAD_FLIGHTS_TABLE_SQL})
SELECT measure, item, a.figure AS loaded, b.figure AS delivered
FROM ({_drift_side_sql('ontime')}) a FULL JOIN ({_drift_side_sql('delivered_flights')}) b USING (measure, item)
"""


# --------------------------------------------------------------------------- monthly figures

GROUP = ["Year", "Month", "UniqueCarrier"]
FIGURES = ["nb_flights", "avg_cancel", "avg_delay"]


def monthly_figures(flights: DataFrame) -> DataFrame:
    """Flights, cancelled share and mean delay of operated flights per month and carrier."""
    n = F.count(F.lit(1))
    delay = F.avg(F.when(F.col("Cancelled") == 0, F.col("DepDelay")))
    return flights.groupBy(*GROUP).agg(
        n.alias("nb_flights"), percent(F.sum("Cancelled"), n).alias("avg_cancel"), delay.alias("avg_delay"))


def publish_figures(flights: DataFrame, table: str) -> None:
    """Store the figures of all months and carriers, one partition per month."""
    monthly_figures(flights).select("UniqueCarrier", *FIGURES, "Year", "Month").repartition("Year", "Month") \
        .write.format("parquet").partitionBy("Year", "Month").mode("overwrite").saveAsTable(table)


def grown_months(flights: DataFrame, published: DataFrame) -> Column:
    """A filter for the months with more ``flights`` than their ``published`` figures cover.

    Counting reads no column but the partition's own.  The months found are few enough for a
    filter, which then limits the partitions that are read.
    """
    months = flights.groupBy("Year", "Month").agg(F.count(F.lit(1)).alias("n"))
    known = published.groupBy(F.col("Year").alias("y"), F.col("Month").alias("m")).agg(F.sum("nb_flights").alias("known"))
    grown = months.join(known, F.col("Year").eqNullSafe(F.col("y")) & F.col("Month").eqNullSafe(F.col("m")), "left").where(
        F.col("n") > F.coalesce("known", F.lit(0)))
    found = F.lit(False)
    for year, month in grown.select("Year", "Month").collect():
        found |= F.col("Year").eqNullSafe(F.lit(year)) & F.col("Month").eqNullSafe(F.lit(month))
    return found


def restate_figures(flights: DataFrame, table: str) -> DataFrame:
    """Bring the published figures in ``table`` up to date with ``flights``, which only ever gains records.

    Returns the figures before and after for every month and carrier that gained records.
    Only the months that hold such a group are read and written again, so a second call with the
    same flights returns nothing and changes nothing.
    """
    spark = flights.sparkSession
    grown = grown_months(flights, spark.table(table))
    flights = flights.where(grown)
    old = spark.table(table).where(grown).select(*[F.col(c).alias(f"old_{c}") for c in GROUP], *[F.col(c).alias(f"{c}_before") for c in FIGURES])
    new = monthly_figures(flights).select(*GROUP, *[F.col(c).alias(f"{c}_after") for c in FIGURES])
    same_group = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in GROUP]
    both = materialise(new.join(old, same_group, "left").withColumn("nb_flights_before", F.coalesce("nb_flights_before", F.lit(0)))
                       .withColumn("grown", F.col("nb_flights_after") > F.col("nb_flights_before")))
    months = both.where("grown").select(F.col("Year").alias("y"), F.col("Month").alias("m")).distinct()
    touched = both.join(months, F.col("Year").eqNullSafe(F.col("y")) & F.col("Month").eqNullSafe(F.col("m")), "left_semi")
    figures = [F.when(F.col("grown"), F.col(f"{c}_after")).otherwise(F.col(f"{c}_before")).alias(c) for c in FIGURES]
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        touched.select("UniqueCarrier", *figures, "Year", "Month").repartition("Year", "Month") \
            .write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(mode, before)
    return both.where("grown").select(*GROUP, *[f"{c}_{side}" for c in FIGURES for side in ("before", "after")])


def restate_monthly_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly carrier figures that the delivered flights change, before and after.

    Publishes the figures of the stored flights, merges the delivery and restates the figures.
    """
    db = ensure_database(spark, f"restated_{uuid.uuid4().hex[:10]}")
    merges.start_flights_table(spark, stored.ontime(spark, data_dir), db)
    publish_figures(spark.table(f"{db}.flights"), f"{db}.monthly_figures")
    merges.apply_flight_delivery(spark, stored.landing_lines(spark, data_dir), db)
    return restate_figures(spark.table(f"{db}.flights"), f"{db}.monthly_figures")


def _figures_sql(condition: str) -> str:
    return f"""SELECT Year, Month, UniqueCarrier, count(*) AS n, sum(Cancelled)::DOUBLE / count(*) * 100 AS cancel,
       avg(DepDelay) FILTER (Cancelled = 0) AS delay FROM merged WHERE {condition} GROUP BY ALL"""


RESTATE_MONTHLY_FIGURES_SQL = f"""
WITH merged AS MATERIALIZED ({merges.INCREMENTAL_FLIGHT_LOAD_SQL})
SELECT a.Year, a.Month, a.UniqueCarrier, coalesce(b.n, 0) AS nb_flights_before, a.n AS nb_flights_after,
       b.cancel AS avg_cancel_before, a.cancel AS avg_cancel_after, b.delay AS avg_delay_before, a.delay AS avg_delay_after
FROM ({_figures_sql("true")}) a LEFT JOIN ({_figures_sql("record_origin = 'ontime'")}) b
  ON a.Year IS NOT DISTINCT FROM b.Year AND a.Month IS NOT DISTINCT FROM b.Month AND a.UniqueCarrier IS NOT DISTINCT FROM b.UniqueCarrier
WHERE a.n > coalesce(b.n, 0)
"""


# --------------------------------------------------------------------------- layouts

def layout_differences(files: DataFrame, schema: T.StructType) -> DataFrame:
    """Per file, the columns of ``schema`` that it lacks and those it has besides (lower case)."""
    wanted = F.array(*[F.lit(name.lower()) for name in schema.names])
    names = F.transform("header", F.lower)
    return files.select("path", "header").distinct().select(
        "path", F.array_except(wanted, names).alias("missing"), F.array_except(names, wanted).alias("extra"))


def conform_layouts(files: DataFrame, schema: T.StructType, null_token: str | None = None) -> DataFrame:
    """Give lines of differently laid out files the columns of ``schema``, by header name.

    ``files`` has ``path``, ``line_no``, the ``header`` of the line's file and the line's
    text ``fields``.  Names match in any case.  A column that a file lacks is null, one that
    the schema lacks is dropped.  Two names of a file that differ only in case stop the
    load, and so does a value that is not of its column's type (32-bit integer or text).
    """
    names = F.transform("header", F.lower)
    unclear = files.where(F.size(F.array_distinct(names)) < F.size(names)).select("path", "header").limit(1).collect()
    if unclear:
        raise ValueError(f"column names repeat in {unclear[0]['path']}: {','.join(unclear[0]['header'])}")
    wanted = F.array(*[F.lit(name.lower()) for name in schema.names])
    # A column of its own, so that a line's header is put in lower case once and not for every wanted name.
    named = files.select("path", "line_no", "fields", names.alias("names"))
    ordered = F.transform(wanted, lambda name: F.get("fields", F.array_position("names", name).cast("int") - 1))
    columns = []
    for i, field in enumerate(schema.fields):
        text = F.get("ordered", F.lit(i))
        value = text if null_token is None else F.when(text != null_token, text)
        if isinstance(field.dataType, T.IntegerType):
            number = int32_or_null(value)
            unfit = F.raise_error(F.concat(F.lit(f"column {field.name} takes integers, not "), value))
            value = F.when(value.isNotNull() & number.isNull(), unfit.cast("int")).otherwise(number)
        columns.append(value.alias(field.name))
    # Exploding one array keeps the reordering from being repeated for every column.
    return (named.select("path", "line_no", F.explode(F.array(ordered)).alias("ordered"))
            .select(*columns, F.col("path").alias("source_path"), F.col("line_no").alias("source_line")))


def load_layouts(files: DataFrame, database: str = merges.WAREHOUSE_DB) -> DataFrame:
    """Load flight lines of any layout into ``flights_conformed`` and note each file's differences in ``flight_layouts``."""
    spark, db = files.sparkSession, ensure_database(files.sparkSession, database)
    save_table(layout_differences(files, stored.SCHEMAS["ontime"]), f"{db}.flight_layouts", "parquet")
    save_table(conform_layouts(files, stored.SCHEMAS["ontime"], "NA"), f"{db}.flights_conformed", "parquet")
    return spark.table(f"{db}.flights_conformed")
