import glob
import uuid

import pytest
from pyspark.sql import functions as F

from contrail.plans import ingest, merges
from contrail.session import work_root
from contrail.sinks.tables import ensure_database, save_table
from contrail.sources import stored
from contrail.sources.stored import ONTIME_COLUMNS
from tests.compare import assert_same_rows
from tests.conftest import duck_over

CASES = [
    (merges.upsert_airports, merges.UPSERT_AIRPORTS_SQL),
    (merges.upsert_carriers, merges.UPSERT_CARRIERS_SQL),
    (merges.incremental_flight_load, merges.INCREMENTAL_FLIGHT_LOAD_SQL),
    (merges.airports_parquet_copy, merges.AIRPORTS_PARQUET_COPY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_merge_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), duck_over(base).execute(sql).fetchall())


def test_upsert_rerun_changes_nothing(spark, small_dir):
    target = stored.airports(spark, small_dir)
    source = ingest.parse_airport_rows(stored.landing_lines(spark, small_dir))
    once = merges.upsert_rows(target, source, "iata")
    twice = merges.upsert_rows(once.drop("change"), source, "iata")
    assert sorted(map(tuple, once.drop("change").collect()), key=repr) == \
        sorted(map(tuple, twice.drop("change").collect()), key=repr)
    assert {r.change for r in twice.select("change").distinct().collect()} <= {"same", "kept"}


def test_upsert_labels(spark):
    target = spark.createDataFrame([("A", "a"), ("B", "b"), ("B", "b2"), ("C", None)], "Code string, Description string")
    source = spark.createDataFrame([("B", "b"), ("C", None), ("D", "d"), ("A", "a!")], "Code string, Description string")
    got = sorted(map(tuple, merges.upsert_rows(target, source, "Code").collect()), key=repr)
    assert got == sorted([("A", "a!", "changed"), ("B", "b", "same"), ("C", None, "same"), ("D", "d", "new")], key=repr)


def test_deliveries_build_on_each_other(spark):
    # Made-up carriers: the second delivery does not undo the first.
    table = f"{ensure_database(spark, f'merge_test_{uuid.uuid4().hex[:8]}')}.carriers"
    schema = "Code string, Description string"
    save_table(spark.createDataFrame([("A", "a"), ("B", "b")], schema), table)
    merges.merge_into_table(spark.createDataFrame([("B", "b2"), ("C", "c")], schema), table, "Code", ["Code"])
    merged = merges.merge_into_table(spark.createDataFrame([("D", "d")], schema), table, "Code", ["Code"])
    assert sorted(map(tuple, merged.collect())) == [("A", "a", "kept"), ("B", "b2", "kept"), ("C", "c", "kept"), ("D", "d", "new")]
    assert sorted(map(tuple, spark.table(table).collect())) == [("A", "a"), ("B", "b2"), ("C", "c"), ("D", "d")]


def test_delivery_applies_once(spark, small_dir):
    db = ensure_database(spark, f"load_test_{uuid.uuid4().hex[:8]}")
    merges.start_flights_table(spark, stored.ontime(spark, small_dir), db)
    lines = stored.landing_lines(spark, small_dir)
    merges.apply_flight_delivery(spark, lines, db)
    first = spark.table(f"{db}.flights").count()
    quarantined = spark.table(f"{db}.flights_quarantine").count()
    merges.apply_flight_delivery(spark, lines, db)
    assert spark.table(f"{db}.flights").count() == first
    assert spark.table(f"{db}.flights_quarantine").count() == quarantined
    paths = lines.where(lines.path.startswith(ingest.FLIGHT_PREFIX)).select("path").distinct()
    assert spark.table(f"{db}.applied_deliveries").count() == paths.count()
    # A made-up record that reaches an applied file later is loaded, and a changed header stops the load.
    path = paths.first()["path"]
    late = "1987,1,2" + ",NA" * 5 + ",XX,7" + ",NA" * 19
    more = lines.unionByName(spark.createDataFrame([(path, 10**6, late)], lines.schema))
    merges.apply_flight_delivery(spark, more, db)
    assert spark.table(f"{db}.flights").count() == first + 1
    swapped = lines.where("line_no = 1").selectExpr(
        "path", "line_no", "replace(replace(replace(value, 'ArrDelay', '?'), 'DepDelay', 'ArrDelay'), '?', 'DepDelay') as value")
    with pytest.raises(ValueError, match="unexpected header"):
        merges.apply_flight_delivery(spark, swapped, db)


def test_delivered_lines_are_read_twice(spark):
    # Once to find the files not applied yet, once to parse them.  The lines are made up: a repeated record, one with only nulls besides its date.
    db = ensure_database(spark, f"load_test_{uuid.uuid4().hex[:8]}")
    merges.start_flights_table(spark, _flights(spark, (2020, 1, 7, "N1")), db)
    header, path, reads = ",".join(n for n, _ in ONTIME_COLUMNS), f"{ingest.FLIGHT_PREFIX}2020/m01/a.csv", spark.sparkContext.accumulator(0)
    record, empty = "2020,1" + ",NA" * 7 + ",8,N2" + ",NA" * 18, "2020,1" + ",NA" * 27

    def delivered(rows):
        def read(row):
            reads.add(1)
            return row
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(read), "path string, line_no long, value string")

    rows = [(path, 1, header + "\r"), (path, 2, record), (path, 3, record + "\r"), (path, 4, empty), (path, 5, ""), (path, 6, "2020")]
    merges.apply_flight_delivery(spark, delivered(rows), db)
    assert reads.value == 2 * len(rows)
    flights = spark.table(f"{db}.flights")
    expected = sorted([(7, "N1", "ontime"), (8, "N2", "landing"), (None, None, "landing")], key=repr)
    assert sorted(map(tuple, flights.select("FlightNum", "TailNum", "record_origin").collect()), key=repr) == expected
    assert spark.table(f"{db}.flights_quarantine").count() == 1
    other = [(path.replace("a.csv", "b.csv"), 1, header.lower()), (path.replace("a.csv", "b.csv"), 2, record.replace(",8,", ",9,"))]
    with pytest.raises(ValueError, match="unexpected header in .*b.csv"):
        merges.apply_flight_delivery(spark, delivered(rows + other), db)
    assert spark.table(f"{db}.flights").count() == 3 and spark.table(f"{db}.applied_deliveries").count() == 1


def _flights(spark, *rows):
    """Made-up flight records from (Year, Month, FlightNum, TailNum); other columns are null."""
    few = spark.createDataFrame(list(rows), "Year int, Month int, FlightNum int, TailNum string")
    return few.select(*[few[n] if n in few.columns else F.lit(None).cast(t).alias(n) for n, t in ONTIME_COLUMNS])


def test_stored_flights_are_shuffled_once(spark):
    rows = [(2020, 1, 7, None), (2020, 1, 7, None), (2020, 1, 7, ""), (None, 2, 7, "N1"), (None, 2, 7, "N1")]
    distinct = merges.distinct_by_month(_flights(spark, *rows))
    got = sorted(map(repr, ((r.Year, r.Month, r.FlightNum, r.TailNum) for r in distinct.collect())))
    assert got == sorted(map(repr, set(rows)))
    plan = distinct._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 1


def test_only_new_records_are_found(spark, monkeypatch):
    stored_rows = _flights(spark, (2020, 1, 7, None), (2020, 1, 8, "N1"), (None, 1, 9, "N1"))
    new = _flights(spark, (2020, 1, 7, None), (2020, 1, 7, ""), (2020, 1, 7, ""), (None, 1, 9, "N1"), (2020, 1, 8, None))
    expected = [(7, ""), (8, None)]
    assert sorted((r.FlightNum, r.TailNum) for r in merges.not_stored(new, stored_rows).collect()) == expected
    # Records whose hashes are all equal still differ by their columns.
    monkeypatch.setattr(merges, "record_key", lambda columns: F.lit(1).cast("long"))
    assert sorted((r.FlightNum, r.TailNum) for r in merges.not_stored(new, stored_rows).collect()) == expected


def test_new_records_are_shuffled_once(spark):
    stored_rows = _flights(spark, (2020, 1, 7, None), (None, 1, 9, "N1"))
    new = _flights(spark, (2020, 1, 7, None), (2020, 1, 8, "N1"), (2020, 1, 8, "N1"), (None, 1, 9, "N1"), (None, 1, 9, None))
    added = merges.not_stored(new, stored_rows)
    assert sorted((r.FlightNum, r.TailNum) for r in added.collect()) == [(8, "N1"), (9, None)]
    plan = added._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 1 and "rangepartitioning(Year" in plan


def test_parquet_copy_is_replaced(spark, small_dir):
    for _ in range(2):
        merges.airports_parquet_copy(spark, small_dir)
    folders = glob.glob(f"{work_root(spark).removeprefix('file:')}/airports-parquet-*")
    assert len(folders) == 1 and 1 <= len(glob.glob(f"{folders[0]}/*.parquet")) <= 2
