import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.plans import connections, deliveries, merges, replay
from contrail.sinks.tables import ensure_database
from contrail.sources import stored
from contrail.sources.stored import ONTIME_COLUMNS
from tests.compare import assert_same_rows
from tests.conftest import duck_over

CASES = [
    (connections.one_stop_connections, connections.ONE_STOP_CONNECTIONS_SQL),
    (connections.rebooking_waits, connections.REBOOKING_WAITS_SQL),
    (deliveries.delivery_drift_report, deliveries.DELIVERY_DRIFT_REPORT_SQL),
    (deliveries.restate_monthly_figures, deliveries.RESTATE_MONTHLY_FIGURES_SQL),
    (replay.replay_lookup_requests, replay.REPLAY_LOOKUP_REQUESTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), duck_over(base).execute(sql).fetchall())


def test_restating_twice_changes_nothing(spark, small_dir):
    db = ensure_database(spark, f"restate_test_{uuid.uuid4().hex[:8]}")
    merges.start_flights_table(spark, stored.ontime(spark, small_dir), db)
    table = f"{db}.monthly_figures"
    deliveries.publish_figures(spark.table(f"{db}.flights").where("Month < 6 or UniqueCarrier = 'WN'"), table)
    assert deliveries.restate_figures(spark.table(f"{db}.flights"), table).count() > 0
    once = spark.table(table).collect()
    assert_same_rows(deliveries.monthly_figures(spark.table(f"{db}.flights")).select(spark.table(table).columns), once)
    assert deliveries.restate_figures(spark.table(f"{db}.flights"), table).count() == 0
    assert_same_rows(spark.table(table), once)


def test_restating_reads_only_months_that_grew(spark, small_dir):
    db = ensure_database(spark, f"restate_test_{uuid.uuid4().hex[:8]}")
    merges.start_flights_table(spark, stored.ontime(spark, small_dir), db)
    flights = spark.table(f"{db}.flights")
    deliveries.publish_figures(flights.where("Month <> 4"), f"{db}.monthly_figures")
    grown = flights.where(deliveries.grown_months(flights, spark.table(f"{db}.monthly_figures")))
    assert {(r.Year, r.Month) for r in grown.select("Year", "Month").distinct().collect()} == {(2019, 4)}
    plan = grown._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "Month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_layouts_conform_by_name(spark):
    # Made-up files: other order and case, one column too few, one too many.
    schema = T.StructType.fromDDL("Month int, TailNum string")
    layout = "path string, line_no long, header array<string>, fields array<string>"
    files = spark.createDataFrame([("a", 2, ["TAILNUM", "month"], [" N1", "7"]), ("b", 2, ["REMARK", "Month"], ["x", "NA"])], layout)
    got = sorted(map(tuple, deliveries.conform_layouts(files, schema, "NA").collect()), key=repr)
    assert got == [(7, " N1", "a", 2), (None, None, "b", 2)]
    differences = sorted(map(tuple, deliveries.layout_differences(files, schema).collect()))
    assert differences == [("a", [], []), ("b", ["tailnum"], ["remark"])]
    unfit = spark.createDataFrame([("c", 2, ["Month"], ["7.5"])], layout)
    with pytest.raises(Exception, match="column Month"):
        deliveries.conform_layouts(unfit, schema).collect()
    repeated = spark.createDataFrame([("d", 2, ["Month", "MONTH"], ["7", "8"])], layout)
    with pytest.raises(ValueError, match="repeat in d"):
        deliveries.conform_layouts(repeated, schema)


def test_headers_are_put_in_lower_case_once_a_line(spark):
    # Made-up lines: a repeated one, one with too few fields, one with null fields and one without a header.
    schema = T.StructType.fromDDL("Month int, TailNum string")
    head = ["TAILNUM", None, "month"]
    rows = [("a", 2, head, ["N1", "x", "7"]), ("a", 2, head, ["N1", "x", "7"]), ("a", 3, head, ["N1"]), ("a", 4, head, [None, "x", None]), ("b", 2, None, ["N1"])]
    files = spark.createDataFrame(rows, "path string, line_no long, header array<string>, fields array<string>")
    conformed = deliveries.conform_layouts(files, schema)
    got = sorted(map(tuple, conformed.collect()), key=repr)
    assert got == sorted([(7, "N1", "a", 2), (7, "N1", "a", 2), (None, "N1", "a", 3), (None, None, "a", 4), (None, None, "b", 2)], key=repr)
    plan = conformed._jdf.queryExecution().optimizedPlan().toString()
    assert "array_position(names#" in plan and plan.count("lower(") == 1


def test_flights_are_compared_in_one_reading(spark, monkeypatch):
    # Made-up flights: a repeated one, and some without carrier, scheduled time, delay or cancellation flag.
    few = spark.createDataFrame(
        [("AA", 949, 10, 0), ("AA", 949, 10, 0), ("AA", 1001, None, 1), ("", 1049, 4, 0), (None, 1020, 7, 0), ("AA", None, 100, 0), ("BB", 30, 9, None)],
        "UniqueCarrier string, CRSDepTime int, DepDelay int, Cancelled int")
    flights = few.select(*[few[n] if n in few.columns else F.lit(None).cast(t).alias(n) for n, t in ONTIME_COLUMNS])
    cached, finish = [], deliveries.materialise

    def finished(figures):
        cached.append(flights.storageLevel.useMemory)
        return finish(figures)

    monkeypatch.setattr(deliveries, "materialise", finished)
    got = {(r.measure, r.item): (r.loaded, r.delivered) for r in deliveries.compare_deliveries(flights, flights.limit(0)).collect()}
    assert cached == [False]
    nulls = {"UniqueCarrier": 1, "CRSDepTime": 1, "DepDelay": 1, "Cancelled": 1}
    assert got == {("rows", "all"): (7.0, 0.0)} | {("null_share", n): (100 * nulls.get(n, 7) / 7, None) for n, _ in ONTIME_COLUMNS} | {
        ("cancelled_share", "AA"): (25.0, None), ("cancelled_share", ""): (0.0, None), ("cancelled_share", "BB"): (None, None),
        ("avg_delay", "9"): (10.0, None), ("avg_delay", "10"): (5.5, None)}
