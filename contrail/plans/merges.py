"""Merging new deliveries into existing tables, safely re-runnable.

Dimension lists are upserted by key: every code present in the new file
replaces all stored rows with that code, other stored rows stay.  Flight
records are only ever added: a record (all 29 columns, nulls equal) that the
table already holds is not added again, and a ledger of applied files makes a
rerun, or a restart after a failure, add nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.csv_fields import strip_cr
from contrail.operators.graph import materialise
from contrail.plans import ingest
from contrail.session import fresh_folder, work_root
from contrail.sinks.tables import ensure_database, list_tables, save_table, write_files
from contrail.sources import stored
from contrail.sources.stored import AIRPORT_NAMES, ONTIME_NAMES

WAREHOUSE_DB = "flights"


def record_key(columns: list[str]) -> Column:
    """A 64-bit hash of a whole record in which a null differs from any value."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


# --------------------------------------------------------------------------- upserts

def upsert_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Merge ``source`` into ``target`` by ``key``, labelling every resulting row.

    ``change`` is 'kept' for a target row whose key is not in the source,
    'new' for a source row whose key is not in the target, 'same' for a source
    row equal (nulls equal) to a target row with its key, else 'changed'.
    Keys compare exactly.  Nothing is deleted.
    """
    columns = target.columns
    source_keys = source.select(F.col(key).alias("__key")).distinct()
    kept = (target.join(source_keys, target[key] == F.col("__key"), "left_anti")
            .select(*columns, F.lit("kept").alias("change")))
    stored_rows = target.distinct().select(*[F.col(c).alias(f"__t_{c}") for c in columns],
                                           F.lit(True).alias("__same"))
    same_cond = None
    for c in columns:
        part = source[c].eqNullSafe(stored_rows[f"__t_{c}"])
        same_cond = part if same_cond is None else same_cond & part
    matched = source.join(stored_rows, same_cond, "left")
    target_keys = target.select(F.col(key).alias("__tkey"), F.lit(True).alias("__known")).distinct()
    labelled = matched.join(target_keys, matched[key] == F.col("__tkey"), "left")
    change = (F.when(F.col("__same"), F.lit("same"))
               .when(F.col("__known"), F.lit("changed"))
               .otherwise(F.lit("new")))
    fresh = labelled.select(*[matched[c] for c in columns], change.alias("change"))
    return kept.unionByName(fresh)


def merge_into_table(source: DataFrame, table: str, key: str, sort_by: list[str], files: int = 2) -> DataFrame:
    """Merge ``source`` into the stored ``table`` by ``key`` and return all rows with their ``change``.

    The labelled rows are stored beside the table first, which is then rewritten from
    them, so each delivery builds on the ones before.
    """
    spark = source.sparkSession
    save_table(upsert_rows(spark.table(table), source, key), f"{table}_merge", "parquet")
    merged = spark.table(f"{table}_merge")
    save_table(merged.drop("change"), table, "orc", sort_by, files)
    return merged


def upsert_airports(spark: SparkSession, data_dir: str, database: str = WAREHOUSE_DB) -> DataFrame:
    """Start the airports table from the stored list and merge the newer delivered file into it by code."""
    table, sort_by = f"{ensure_database(spark, database)}.airports", ["state", "airport"]
    lines = stored.landing_lines(spark, data_dir)
    ingest.check_headers(ingest.file_lines(lines, path=ingest.AIRPORTS_FILE), AIRPORT_NAMES, True)
    save_table(stored.airports(spark, data_dir), table, "orc", sort_by, 2)
    return merge_into_table(ingest.parse_airport_rows(lines), table, "iata", sort_by)


def upsert_carriers(spark: SparkSession, data_dir: str, database: str = WAREHOUSE_DB) -> DataFrame:
    """Start the carriers table from the stored list and merge the newer delivered file into it by code."""
    table = f"{ensure_database(spark, database)}.carriers"
    lines = stored.landing_lines(spark, data_dir)
    ingest.check_headers(ingest.file_lines(lines, path=ingest.CARRIERS_FILE), ["Code", "Description"], True)
    save_table(stored.carriers(spark, data_dir), table, "orc", ["Code"], 2)
    return merge_into_table(ingest.parse_carrier_rows(lines), table, "Code", ["Code"])


def _upsert_sql(table: str, key: str, columns: list[str], source_sql: str) -> str:
    cols = ", ".join(columns)
    same = " AND ".join(f"s.{c} IS NOT DISTINCT FROM t.{c}" for c in columns)
    return f"""
WITH s AS ({source_sql}), t AS (SELECT * FROM {table})
SELECT {cols}, 'kept' AS change FROM t WHERE {key} NOT IN (SELECT {key} FROM s WHERE {key} IS NOT NULL)
UNION ALL
SELECT {', '.join('s.' + c for c in columns)},
       CASE WHEN EXISTS (SELECT 1 FROM t WHERE {same}) THEN 'same'
            WHEN s.{key} IN (SELECT {key} FROM t) THEN 'changed' ELSE 'new' END
FROM s
"""


UPSERT_AIRPORTS_SQL = _upsert_sql("airports", "iata", AIRPORT_NAMES, ingest.LOAD_AIRPORTS_TABLE_SQL)
UPSERT_CARRIERS_SQL = _upsert_sql("carriers", "Code", ["Code", "Description"], ingest.LOAD_CARRIERS_TABLE_SQL)


# --------------------------------------------------------------------------- flight records

def _months_of(records: DataFrame) -> Column:
    """A partition filter for the span of months in ``records``, and for stored records without a month.

    Two numbers describe the span.  As a filter on the partition columns it limits the
    stored records read to those months.
    """
    month = F.col("Year").cast("long") * 12 + F.col("Month")
    first, last = records.agg(F.min(month), F.max(month)).first()
    return month.isNull() if first is None else month.isNull() | month.between(first, last)


def _by_month(records: DataFrame) -> DataFrame:
    """Bring the records of a month together in few tasks, and equal records into the same one.

    Flight and aircraft numbers cut a large month into several tasks.  They are columns of the
    records, so nothing else is shuffled.
    """
    return records.repartitionByRange("Year", "Month", "FlightNum", "TailNum")


def _keyed(records: DataFrame) -> DataFrame:
    """The columns of ``records`` that identify them, with their hash as ``__key``."""
    return records.select(*ONTIME_NAMES, record_key(ONTIME_NAMES).alias("__key"))


def _as_files(records: DataFrame, label: str) -> DataFrame:
    """Write ``records`` to a new folder and read them from there.

    They are computed once, and Spark knows their size, by which it decides whether to broadcast them.
    """
    folder = fresh_folder(records.sparkSession, label)
    records.write.parquet(folder)
    return records.sparkSession.read.schema(records.schema).parquet(folder)


def distinct_by_month(flights: DataFrame) -> DataFrame:
    """The distinct records of ``flights``, those of a month in few tasks, after one shuffle."""
    return _by_month(flights.select(*ONTIME_NAMES)).distinct()


def not_stored(records: DataFrame, stored_records: DataFrame) -> DataFrame:
    """The distinct ``records`` that are not among ``stored_records``, all columns compared, nulls equal.

    Of the stored records, which may be far more, only hashes are shuffled at first.  Those
    whose hash a new record has are then read whole and grouped with the new ones, which are
    shuffled once; a group without a stored record is new.  The records of a month are in few tasks.
    """
    new, known = _keyed(records), _keyed(stored_records)
    # The hint keeps the hashes out of a broadcast: they take far more room than their share of the files.
    shared = _as_files(new.select("__key").join(known.select("__key").hint("merge"), "__key", "left_semi").distinct(), "shared-keys")
    alike = _as_files(known.join(shared, "__key", "left_semi").select(*ONTIME_NAMES), "alike-records")
    both = (records.select(*ONTIME_NAMES, F.lit(False).alias("__stored"))
            .unionByName(alike.withColumn("__stored", F.lit(True))))
    return (_by_month(both).groupBy(*ONTIME_NAMES).agg(F.bool_or("__stored").alias("__stored"))
            .where(~F.col("__stored")).select(*ONTIME_NAMES))


def apply_flight_delivery(spark: SparkSession, lines: DataFrame, database: str) -> None:
    """Add the records of not-yet-applied delivery files to ``database.flights``.

    The flights table is partitioned by Year and Month, and the check against
    stored records filters on the months that the delivery touches, so only
    those partitions are read.  Steps:
    valid records not already stored are appended, refused lines not already
    quarantined are appended, and finally the files are entered in the
    ledger.  Every step skips what an earlier, interrupted run already did.
    """
    flights, ledger, quarantine = (f"{database}.flights", f"{database}.applied_deliveries",
                                   f"{database}.flights_quarantine")
    delivery = lines.where(F.col("path").startswith(ingest.FLIGHT_PREFIX))
    # A file counts as applied while its lines are the same; lines that arrive later bring it back.
    files = delivery.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.xxhash64("line_no", "value").cast("decimal(38,0)")).alias("lines_hash"))
    if spark.catalog.tableExists(ledger):
        files = files.join(spark.table(ledger), ["path", "n_lines", "lines_hash"], "left_anti")
    files = materialise(files)
    if files.isEmpty():
        return
    # One row per file; the lines stay where they are.
    delivery = delivery.join(F.broadcast(files.select("path")), "path", "left_semi")
    classified = ingest.classified_flight_lines(delivery).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = ingest.valid_rows(classified)
        # Finding the months parses every line in parallel; from then on the lines come from the cache.
        months = _months_of(records)
        # Unchanged files, which the ledger left out, had their headers checked when they were applied.
        ingest.check_headers(classified.where("line_no = 1").withColumn("text", strip_cr(F.col("value"))), ONTIME_NAMES, False)
        table = spark.table(flights)
        added = not_stored(records, table.where(months))
        labelled = added.withColumn("record_origin", F.lit("landing"))
        # insertInto matches by position; partition columns come last in the table.
        labelled.select(*table.columns).write.mode("append").insertInto(flights)
        refused = ingest.refused_lines(classified)
        if spark.catalog.tableExists(quarantine):
            refused = refused.join(spark.table(quarantine).select("path", "line_no"), ["path", "line_no"],
                                   "left_anti")
        refused.write.format("parquet").mode("append").saveAsTable(quarantine)
        files.select("path", "n_lines", "lines_hash", F.current_timestamp().alias("applied_at")) \
            .write.format("parquet").mode("append").saveAsTable(ledger)
    finally:
        classified.unpersist()


def start_flights_table(spark: SparkSession, flights: DataFrame, database: str) -> None:
    """Create ``database.flights`` from the distinct stored records, partitioned by month."""
    distinct_by_month(flights).withColumn("record_origin", F.lit("ontime")) \
        .write.format("parquet").partitionBy("Year", "Month").mode("overwrite").saveAsTable(f"{database}.flights")


def incremental_flight_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered flight files into a flights table started from the stored records.

    Each call works in a database of its own, starts the table from the
    distinct stored flights, applies the delivery and returns the table.
    ``record_origin`` is 'ontime' for stored records and 'landing' for added ones.
    """
    db = ensure_database(spark, f"flight_load_{uuid.uuid4().hex[:10]}")
    start_flights_table(spark, stored.ontime(spark, data_dir), db)
    apply_flight_delivery(spark, stored.landing_lines(spark, data_dir), db)
    return spark.table(f"{db}.flights").select(*ONTIME_NAMES, "record_origin")


INCREMENTAL_FLIGHT_LOAD_SQL = f"""
WITH n AS ({ingest.LOAD_FLIGHTS_TABLE_SQL}),
u AS (SELECT {', '.join(ONTIME_NAMES)}, 'ontime' AS record_origin FROM ontime
      UNION ALL SELECT {', '.join(ONTIME_NAMES)}, 'landing' FROM n)
SELECT {', '.join(ONTIME_NAMES)}, max(record_origin) AS record_origin FROM u GROUP BY ALL
"""


# --------------------------------------------------------------------------- parquet copy

def airports_parquet_copy(spark: SparkSession, data_dir: str, state: str = "AK",
                          database: str = WAREHOUSE_DB) -> DataFrame:
    """Copy airports to a Parquet folder and a sorted Parquet table; read back one state.

    The state filter is pushed into the Parquet scan of the saved table, whose
    files are sorted by state, so row groups of other states are skipped.  Another call
    replaces both copies.
    """
    airports = stored.airports(spark, data_dir)
    folder = f"{work_root(spark)}/airports-parquet"
    write_files(airports, folder, 2, "parquet")
    db = ensure_database(spark, database)
    save_table(airports, f"{db}.airports_parquet", "parquet", ["state", "airport"], 2)
    if "airports_parquet" not in {r["table_name"] for r in list_tables(spark, db).collect()}:
        raise RuntimeError(f"{db}.airports_parquet was not saved")
    return spark.table(f"{db}.airports_parquet").where(F.col("state") == F.lit(state))


AIRPORTS_PARQUET_COPY_SQL = "SELECT * FROM airports WHERE state = 'AK'"
