from pyspark.sql import functions as F

from contrail.plans import ingest, merges


def _files(df):
    return [r[0] for r in df.select(F.input_file_name()).distinct().collect()]


def _sorted_and_disjoint(df, keys):
    rows = df.select(F.input_file_name().alias("f"), *keys).collect()
    per_file = {}
    for r in rows:
        per_file.setdefault(r["f"], []).append(tuple((v is not None, v) for v in (r[k] for k in keys)))
    ranges = []
    for values in per_file.values():
        assert values == sorted(values)
        ranges.append((values[0], values[-1]))
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_warehouse_layout(spark, small_dir):
    flights = ingest.load_flights_table(spark, small_dir)
    assert 1 <= len(_files(flights)) <= 4
    _sorted_and_disjoint(flights, ["Month", "DayofMonth"])
    airports = ingest.load_airports_table(spark, small_dir)
    assert 1 <= len(_files(airports)) <= 2
    _sorted_and_disjoint(airports, ["state", "airport"])
    carriers = ingest.load_carriers_table(spark, small_dir)
    assert len(_files(carriers)) <= 2
    _sorted_and_disjoint(carriers, ["Code"])


def test_rerun_replaces_tables(spark, small_dir, odd_dir):
    first = ingest.load_warehouse(spark, odd_dir).collect()
    second = {r.table_name: r.row_count for r in ingest.load_warehouse(spark, small_dir).collect()}
    again = {r.table_name: r.row_count for r in ingest.load_warehouse(spark, small_dir).collect()}
    assert second == again and len(first) == 3
    assert spark.table("flights.flights_raw").count() == second["flights_raw"]


def test_parquet_copy_layout(spark, small_dir):
    rows = merges.airports_parquet_copy(spark, small_dir)
    assert rows.count() == rows.where("state = 'AK'").count()
    table = spark.table("flights.airports_parquet")
    assert 1 <= len(_files(table)) <= 2
    _sorted_and_disjoint(table, ["state", "airport"])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,AK)]" in plan
