import os
import tempfile
import uuid

import pytest
from pyspark.sql import types as T

from contrail.plans import ingest, reports
from contrail.sinks.tables import ensure_database
from contrail.streaming import jobs, runner
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_requests_per_hour_counts_every_row(spark, request, which):
    base = request.getfixturevalue(which)
    got = jobs.stream_requests_per_hour(spark, base)
    from pyspark.sql import functions as F
    want = (spark.read.parquet(f"{base}/lookup_requests.parquet")
            .groupBy(F.lower("service").alias("service"),
                     F.date_trunc("hour", "received_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_rows")))
    assert_same_rows(got, want.collect())


def _split_requests(spark, base, folder):
    """Write the request log as two delivery files: an early half and the rest."""
    df = spark.read.parquet(f"{base}/lookup_requests.parquet")
    first = df.where("request_id % 2 = 0")
    second = df.where("request_id % 2 = 1")
    first.coalesce(1).write.parquet(f"{folder}/part1")
    second.coalesce(1).write.parquet(f"{folder}/part2")
    return [os.path.join(f"{folder}/{p}", f) for p in ("part1", "part2")
            for f in os.listdir(f"{folder}/{p}") if f.endswith(".parquet")]


def test_restart_counts_each_flight_once(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-agg-restart-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    df = spark.read.parquet(f"{small_dir}/ontime.parquet")
    split = os.path.join(work, "split")
    df.where("DayofMonth <= 15").coalesce(1).write.parquet(f"{split}/a")
    df.where("NOT DayofMonth <= 15").coalesce(1).write.parquet(f"{split}/b")
    files = {p: [f for f in os.listdir(f"{split}/{p}") if f.endswith(".parquet")][0] for p in ("a", "b")}
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    os.symlink(f"{split}/a/{files['a']}", os.path.join(landing, "ontime-1.parquet"))
    jobs.update_delay_by_hour(spark, landing, out, checkpoint)
    jobs.update_delay_by_hour(spark, landing, out, checkpoint)
    os.symlink(f"{split}/b/{files['b']}", os.path.join(landing, "ontime-2.parquet"))
    jobs.update_delay_by_hour(spark, landing, out, checkpoint)
    assert_same_rows(jobs.current_delay_by_hour(spark, out), reports.delay_by_hour(spark, small_dir).collect())


def test_running_counts_stay_in_one_folder(spark):
    """Many batches, an unfinished write and a batch that runs again leave one complete state."""
    out = os.path.join(tempfile.mkdtemp(prefix="stream-fold-"), "out")
    schema = T.StructType.fromDDL("k string, n bigint")
    assert runner.read_state(spark, out, schema).collect() == []
    batch = lambda *rows: spark.createDataFrame(rows, schema)
    write = runner.state_writer(["k"], out)
    for i in range(5):
        write(batch(("a", i), (None, 10 + i), (f"only-{i}", i)), i)
    want = {"a": 4, None: 14} | {f"only-{i}": i for i in range(5)}
    assert dict(map(tuple, runner.read_state(spark, out, schema).collect())) == want
    assert sorted(os.listdir(out)) == ["batch_id=3", "batch_id=4"]
    # A new process runs the last batch again with other rows; then a later write stops half-way.
    runner.state_writer(["k"], out)(batch(("a", 7)), 4)
    os.makedirs(f"{out}/batch_id=5")
    want = {"a": 7, None: 13} | {f"only-{i}": i for i in range(4)}
    assert dict(map(tuple, runner.read_state(spark, out, schema).collect())) == want


def test_ingest_restart_loads_each_line_once(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-ingest-restart-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    lines = spark.read.parquet(f"{small_dir}/landing_lines.parquet")
    split = os.path.join(work, "split")
    lines.where("path < 'landing/flights/2019/m06'").coalesce(1).write.parquet(f"{split}/a")
    lines.where("NOT path < 'landing/flights/2019/m06'").coalesce(1).write.parquet(f"{split}/b")
    files = {p: [f for f in os.listdir(f"{split}/{p}") if f.endswith(".parquet")][0] for p in ("a", "b")}
    out = {k: os.path.join(work, k) for k in ("flights", "quarantine", "checkpoint")}
    os.symlink(f"{split}/a/{files['a']}", os.path.join(landing, "landing_lines-1.parquet"))
    jobs.ingest_flight_lines(spark, landing, out["flights"], out["quarantine"], out["checkpoint"])
    os.symlink(f"{split}/b/{files['b']}", os.path.join(landing, "landing_lines-2.parquet"))
    jobs.ingest_flight_lines(spark, landing, out["flights"], out["quarantine"], out["checkpoint"])
    jobs.ingest_flight_lines(spark, landing, out["flights"], out["quarantine"], out["checkpoint"])
    assert_same_rows(spark.read.parquet(out["flights"]).drop("batch_id"),
                     ingest.parse_flight_rows(spark.read.parquet(f"{small_dir}/landing_lines.parquet")).collect())
    assert_same_rows(spark.read.parquet(out["quarantine"]).drop("batch_id"),
                     ingest.quarantine_flight_lines(spark, small_dir).collect())
    # A made-up file with another header stops the stream.
    spark.createDataFrame([("landing/flights/2019/m12/new.csv", 1, "Month,Year")], lines.schema) \
        .coalesce(1).write.parquet(os.path.join(landing, "landing_lines-3.parquet"))
    with pytest.raises(Exception, match="unexpected header"):
        jobs.ingest_flight_lines(spark, landing, out["flights"], out["quarantine"], out["checkpoint"])


def test_ingest_run_again_replaces_its_table_partitions(spark, small_dir):
    """After a lost checkpoint the same batch runs again and must not add rows twice."""
    db = ensure_database(spark, f"stream_tables_{uuid.uuid4().hex[:8]}")
    want = {"flights": ingest.load_flights_table(spark, small_dir).collect(), "refused": ingest.quarantine_flight_lines(spark, small_dir).collect()}
    for _ in range(2):
        jobs.ingest_flight_lines(spark, small_dir, f"{db}.flights", f"{db}.refused", tempfile.mkdtemp(), runner.table_writer(spark))
        for table, rows in want.items():
            assert_same_rows(spark.table(f"{db}.{table}").drop("batch_id"), rows)


def test_new_batch_reads_no_earlier_answers(spark, small_dir):
    """Earlier answers may be moved away; retries still get none."""
    work = tempfile.mkdtemp(prefix="stream-state-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    os.symlink(f"{small_dir}/airports.parquet", os.path.join(landing, "airports.parquet"))
    part1, part2 = _split_requests(spark, small_dir, os.path.join(work, "split"))
    os.symlink(part1, os.path.join(landing, "lookup_requests-1.parquet"))
    checkpoint = os.path.join(work, "checkpoint")
    jobs.serve_airport_requests(spark, landing, os.path.join(work, "first"), checkpoint)
    os.symlink(part1, os.path.join(landing, "lookup_requests-2-retries.parquet"))
    os.symlink(part2, os.path.join(landing, "lookup_requests-3.parquet"))
    jobs.serve_airport_requests(spark, landing, os.path.join(work, "second"), checkpoint)
    first, second = ({r.request_id for r in spark.read.parquet(os.path.join(work, out)).collect()} for out in ("first", "second"))
    assert first and second and not first & second
