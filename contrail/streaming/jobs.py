"""Streaming versions of the load, the reports and the lookup services.

Each job reads a stored table as a stream of files, keeps its progress (and
any aggregation state) in a checkpoint under the work root, and writes
exactly-once outputs; run again after a stop, it continues where it was.
The ``(spark, data_dir)`` functions drain everything available and return
the job's output as a DataFrame, which matches the batch job of the same name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.flight_expressions import operated, percent, rounded_hour
from contrail.plans import ingest, lookups
from contrail.session import fresh_folder
from contrail.sinks.tables import ensure_database
from contrail.sources import stored
from contrail.streaming import runner


# --------------------------------------------------------------------------- ingest

def ingest_flight_lines(spark: SparkSession, data_dir: str, flights_out: str, quarantine_out: str, checkpoint: str,
                        write: Callable[[DataFrame, str, int], None] = runner.write_batch) -> None:
    """Load arriving flight lines: valid rows to ``flights_out``, refused lines to quarantine.

    The outputs are folders, or catalog tables with ``write=runner.table_writer(spark)``.
    Every rule is per line (the header is line 1 of its file), so the stream
    needs no state.  Each micro-batch is parsed once and has a ``batch_id`` partition in
    both outputs, which it replaces if it runs again.  A header that differs from the
    expected columns stops the stream before anything of its batch is written.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        ingest.check_headers(ingest.file_lines(batch, path_prefix=ingest.FLIGHT_PREFIX), stored.ONTIME_NAMES, False)
        classified = ingest.classified_flight_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write(ingest.valid_rows(classified), flights_out, batch_id)
            write(ingest.refused_lines(classified), quarantine_out, batch_id)
        finally:
            classified.unpersist()

    runner.each_batch(runner.stream_table(spark, data_dir, "landing_lines"), load, checkpoint)


def stream_flight_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered flight lines loaded into tables as a stream; returns the loaded rows.

    Each call starts a database of its own with the tables ``flights`` and ``flights_quarantine``.
    """
    db = ensure_database(spark, f"flight_stream_{uuid.uuid4().hex[:10]}")
    ingest_flight_lines(spark, data_dir, f"{db}.flights", f"{db}.flights_quarantine",
                        fresh_folder(spark, "stream-ingest"), runner.table_writer(spark))
    return spark.table(f"{db}.flights").drop("batch_id")


# --------------------------------------------------------------------------- running aggregates

def _running_aggregate(stream: DataFrame, keys: list, aggs: list, out: str, checkpoint: str) -> None:
    """Keep an aggregate up to date; ``runner.read_state`` reads it."""
    agg = stream.groupBy(*keys).agg(*aggs)
    names = agg.columns[:len(keys)]
    # The keys are few (hours, carriers), so the state needs one partition per core at most.
    parts = stream.sparkSession.sparkContext.defaultParallelism
    runner.each_batch(agg, runner.state_writer(names, out), checkpoint, output_mode="update", state_partitions=parts)


def update_delay_by_hour(spark: SparkSession, data_dir: str, out: str, checkpoint: str) -> None:
    """Fold newly arrived flight files into the running delay sums per rounded hour."""
    flights = runner.stream_table(spark, data_dir, "ontime").where(operated())
    _running_aggregate(flights, [rounded_hour("CRSDepTime").alias("hour")],
                       [F.sum("DepDelay").cast("bigint").alias("delay_sum"),
                        F.count(F.lit(1)).alias("n")], out, checkpoint)


def current_delay_by_hour(spark: SparkSession, out: str) -> DataFrame:
    """The average delay per hour as of the last finished micro-batch."""
    latest = runner.read_state(spark, out, _schema("hour double, delay_sum bigint, n bigint"))
    return latest.select("hour", (F.col("delay_sum") / F.col("n")).alias("avg_delay")).orderBy("hour")


def stream_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average delay of operated flights per rounded hour, kept up to date from a stream."""
    root = fresh_folder(spark, "stream-delay")
    update_delay_by_hour(spark, data_dir, f"{root}/out", f"{root}/checkpoint")
    return current_delay_by_hour(spark, f"{root}/out")


def update_cancellation_rate(spark: SparkSession, data_dir: str, out: str, checkpoint: str) -> None:
    """Fold newly arrived flight files into the running per-carrier counts."""
    flights = runner.stream_table(spark, data_dir, "ontime")
    _running_aggregate(flights, ["UniqueCarrier"],
                       [F.count(F.lit(1)).alias("nb_flights"),
                        F.sum("Cancelled").cast("bigint").alias("nb_cancelled")], out, checkpoint)


def current_cancellation_rate(spark: SparkSession, out: str) -> DataFrame:
    """Per-carrier flights, cancellations and cancelled share as of the last micro-batch."""
    latest = runner.read_state(spark, out, _schema("UniqueCarrier string, nb_flights bigint, nb_cancelled bigint"))
    return latest.select("UniqueCarrier", "nb_flights", "nb_cancelled",
                         percent(F.col("nb_cancelled"), F.col("nb_flights")).alias("avg_cancel"))


def stream_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations and cancelled share per carrier, kept up to date from a stream."""
    root = fresh_folder(spark, "stream-cancel")
    update_cancellation_rate(spark, data_dir, f"{root}/out", f"{root}/checkpoint")
    return current_cancellation_rate(spark, f"{root}/out")


def update_requests_per_hour(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                             lateness: str = "6 hours") -> None:
    """Fold newly arrived request-log files into the counts per service and hour.

    The watermark trails the newest arrival by ``lateness``: rows up to that
    late still count in their own hour, and hours older than the watermark
    leave the state, so it stays bounded.
    """
    requests = runner.stream_table(spark, data_dir, "lookup_requests").withWatermark("received_at", lateness)
    _running_aggregate(requests, [F.lower("service").alias("service"),
                                  F.window("received_at", "1 hour").alias("w")],
                       [F.count(F.lit(1)).alias("n_rows")], out, checkpoint)


def current_requests_per_hour(spark: SparkSession, out: str) -> DataFrame:
    """Requests per service and hour as of the last finished micro-batch."""
    schema = _schema("service string, w struct<start:timestamp,end:timestamp>, n_rows bigint")
    return runner.read_state(spark, out, schema).select("service", F.col("w.start").alias("hour"), "n_rows")


def stream_requests_per_hour(spark: SparkSession, data_dir: str, lateness: str = "6 hours") -> DataFrame:
    """Requests per service and arrival hour, counted from the request log as a stream."""
    root = fresh_folder(spark, "stream-requests")
    update_requests_per_hour(spark, data_dir, f"{root}/out", f"{root}/checkpoint", lateness)
    return current_requests_per_hour(spark, f"{root}/out")


# --------------------------------------------------------------------------- lookup services

def _answer_requests(requests: DataFrame, answer: Callable[[DataFrame], DataFrame], out: str, checkpoint: str) -> None:
    """Answer every request of a stream once, by its first arrival.

    The stream's state keeps for each request_id its first arrival and the times of the first and last
    micro-batch that had it (Spark gives a batch one time, also when it runs again).  A
    batch answers the ids that it is the first to have, so retries need no look at earlier answers.
    The state grows with the number of ids; for many, use Spark's RocksDB state store.
    """
    timed = requests.where("request_id is not null").withColumn("batch_time", F.current_timestamp())
    arrivals = timed.groupBy("request_id").agg(
        lookups.first_arrival(), F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where("first_batch = last_batch").select("request_id", "arrival.*")
        runner.write_batch(answer(lookups.typed_requests(fresh)), out, batch_id)

    runner.each_batch(arrivals, handle, checkpoint, output_mode="update",
                      state_partitions=requests.sparkSession.sparkContext.defaultParallelism)


def serve_airport_requests(spark: SparkSession, data_dir: str, out: str, checkpoint: str) -> None:
    """Answer airport lookup requests as they arrive, each request once."""
    airports = stored.airports(spark, data_dir)
    requests = runner.stream_table(spark, data_dir, "lookup_requests")
    _answer_requests(requests, lambda p: lookups.answer_airport_requests(p, airports), out, checkpoint)


def stream_airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport requests answered as a stream; returns every answer given."""
    root = fresh_folder(spark, "stream-airport")
    serve_airport_requests(spark, data_dir, f"{root}/answers", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/answers").drop("batch_id")


def serve_flight_requests(spark: SparkSession, data_dir: str, routes_path: str, out: str,
                          checkpoint: str) -> None:
    """Answer flight lookup requests as they arrive, each request once.

    Routes are read from the table saved at ``routes_path`` when the service
    starts; airports from the stored table.
    """
    routes = spark.read.parquet(routes_path)
    airports = stored.airports(spark, data_dir)
    requests = runner.stream_table(spark, data_dir, "lookup_requests")
    _answer_requests(requests, lambda p: lookups.answer_flight_requests(p, routes, airports), out, checkpoint)


def stream_flight_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight requests answered as a stream; returns every answer given."""
    root = fresh_folder(spark, "stream-flight")
    lookups.distinct_routes(stored.ontime(spark, data_dir)).write.parquet(f"{root}/routes")
    serve_flight_requests(spark, data_dir, f"{root}/routes", f"{root}/answers", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/answers").drop("batch_id")


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


# The request counts per service and UTC hour in plain SQL over ``lookup_requests``.
REQUESTS_PER_HOUR_SQL = """
SELECT lower(service) AS service, date_trunc('hour', timezone('UTC', received_at)) AS hour, count(*) AS n_rows
FROM lookup_requests GROUP BY 1, 2
"""
