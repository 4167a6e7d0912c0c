import math

import pytest

from contrail.operators import histogram as hist
from contrail.operators import profile
from contrail.operators import sampling
from contrail.plans import profiling
from tests.compare import assert_same_rows
from tests.conftest import duck_over

CASES = [
    (profiling.flight_null_profile, profiling.FLIGHT_NULL_PROFILE_SQL),
    (profiling.column_summary, profiling.COLUMN_SUMMARY_SQL),
    (profiling.table_row_counts, profiling.TABLE_ROW_COUNTS_SQL),
    (profiling.delay_histogram_auto, profiling.DELAY_HISTOGRAM_AUTO_SQL),
    (profiling.delay_histogram_shared_bins, profiling.DELAY_HISTOGRAM_SHARED_BINS_SQL),
    (profiling.dedupe_ontime, profiling.DEDUPE_ONTIME_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_profile_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), duck_over(base).execute(sql).fetchall())


def test_describe_tables(spark, small_dir):
    rows = profiling.describe_tables(spark, small_dir).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    assert set(by_table) == {"ontime", "airports", "carriers", "landing_lines", "lookup_requests"}
    assert [r.column_name for r in by_table["ontime"]][:3] == ["Year", "Month", "DayofMonth"]
    assert len(by_table["ontime"]) == 29
    assert {r.data_type for r in by_table["lookup_requests"]} == {"bigint", "timestamp", "string"}
    assert all(r.nullable for r in rows)


def test_null_counts_edge_cases(spark):
    df = spark.createDataFrame([(None, "", 1.0), (float("nan"), None, None), (1.0, "x", 0.0)],
                               "a double, b string, c double")
    got = {r.column_name: (r.null_count, r.row_count) for r in profile.null_counts(df).collect()}
    assert got == {"a": (1, 3), "b": (1, 3), "c": (1, 3)}
    empty = {r.column_name: (r.null_count, r.row_count) for r in profile.null_counts(df.limit(0)).collect()}
    assert empty == {"a": (0, 0), "b": (0, 0), "c": (0, 0)}


def test_shared_bin_edges(spark):
    df = spark.createDataFrame([(v,) for v in (-11, -10, -3, 59, 60, 61, None)], "x int")
    got = {r.bin: r.n for r in hist.histogram(df, "x", 20, -10.0, 60.0).collect()}
    assert got[1] == 1 and got[3] == 1 and got[20] == 2
    assert sum(got.values()) == 4 and len(got) == 20


def test_equal_bounds_widen(spark):
    df = spark.createDataFrame([(1,), (1,)], "x int")
    lo, hi = hist.value_range(df, "x")
    assert (lo, hi) == (0.5, 1.5)
    got = sorted((r.bin, r.lower, r.upper, r.n) for r in
                 hist.with_edges(hist.histogram(df, "x", 2, lo, hi), 2, lo, hi).collect())
    assert got == [(1, 0.5, 1.0, 0), (2, 1.0, 1.5, 2)]


def test_histogram_matches_brute_force(spark):
    values = list(range(-15, 500, 7)) + [20, 60, 500, -15]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    lo, hi, n = -15.0, 500.0, 300
    got = {r.bin: r.n for r in hist.histogram(df, "x", n, lo, hi).collect()}
    want = {}
    for v in values:
        from fractions import Fraction
        b = min(math.floor(Fraction(v - int(lo)) * n / Fraction(int(hi - lo))) + 1, n)
        want[b] = want.get(b, 0) + 1
    assert {b: c for b, c in got.items() if c} == want


def test_samples_follow_their_laws(spark, small_dir):
    import duckdb
    base = small_dir
    n = duckdb.execute(f"SELECT count(*) FROM '{base}/airports.parquet'").fetchone()[0]
    first = sorted(map(tuple, profiling.sample_airports(spark, base).collect()), key=repr)
    again = sorted(map(tuple, profiling.sample_airports(spark, base).collect()), key=repr)
    assert first == again
    assert abs(len(first) - n / 3) <= 4 * math.sqrt(n * 2 / 9)
    delays = profiling.sample_delays(spark, base).collect()
    under = [r.DepDelay for r in delays if r.series == "under_20"]
    assert all(v < 20 for v in under) and all(r.DepDelay is not None for r in delays)
    m = duckdb.execute(f"SELECT count(DepDelay) FROM '{base}/ontime.parquet'").fetchone()[0]
    every = [r for r in delays if r.series == "all"]
    assert abs(len(every) - 0.1 * m) <= 4 * math.sqrt(m * 0.09)


def test_samples_do_not_depend_on_input_splits(spark, small_dir):
    delays = spark.read.parquet(f"{small_dir}/ontime.parquet").select("DepDelay", "Origin")
    samples = [sorted(map(tuple, sampling.bernoulli(df, 0.1, 30).collect()), key=repr)
               for df in (delays.coalesce(1), delays.repartition(7), delays.orderBy("DepDelay"))]
    assert samples[0] == samples[1] == samples[2]


def test_copies_are_sampled_one_by_one(spark):
    rows = spark.range(40_000).selectExpr("if(id < 30000, 'hot', string(id % 100)) AS n", "CAST(null AS double) AS block")
    kept = sampling.bernoulli(rows, 0.25, 1).groupBy("n").count().collect()
    assert all(abs(r["count"] - share) <= 4.5 * math.sqrt(share * 0.75)
               for r in kept for share in [7500 if r.n == "hot" else 25])
    assert sampling.bernoulli(rows, 1.0, 1).count() == 40_000 and sampling.bernoulli(rows.limit(0), 0.5, 1).count() == 0


def test_estimates_within_bounds(spark, small_dir):
    con = duck_over(small_dir)
    exact = dict(con.execute("SELECT UniqueCarrier, count(DISTINCT CASE WHEN TailNum <> '' THEN TailNum END) "
                             "FROM ontime GROUP BY 1").fetchall())
    for r in profiling.approx_distinct_tails(spark, small_dir).collect():
        assert abs(r.tails_estimate - exact[r.UniqueCarrier]) <= 0.05 * exact[r.UniqueCarrier]
    routes = con.execute("SELECT count(*) FROM (SELECT DISTINCT UniqueCarrier, FlightNum, Origin, Dest FROM ontime)").fetchone()[0]
    est = profiling.approx_distinct_routes(spark, small_dir).collect()[0].routes_estimate
    assert abs(est - routes) <= 0.05 * routes
    per = {}
    for c, d in con.execute("SELECT UniqueCarrier, DepDelay FROM ontime WHERE DepDelay IS NOT NULL").fetchall():
        per.setdefault(c, []).append(d)
    for r in profiling.approx_delay_quantiles(spark, small_dir).collect():
        vals = sorted(per[r.UniqueCarrier])
        n = len(vals)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_taxi_out_percentiles_within_rank_bounds(spark, small_dir):
    con = duck_over(small_dir)
    per = {}
    for o, h, t in con.execute("SELECT Origin, CRSDepTime // 100, TaxiOut FROM ontime "
                               "WHERE TaxiOut IS NOT NULL").fetchall():
        per.setdefault((o, h), []).append(t)
    rows = profiling.taxi_out_by_airport(spark, small_dir).collect()
    assert len(rows) == len(per)
    for r in rows:
        vals = sorted(per[(r.Origin, r.hour)])
        n = len(vals)
        assert r.n == n and r.p50 <= r.p90
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - math.ceil(q * n)) <= max(1, 0.01 * n) for k in ranks)


def test_bins_of_a_wide_range_are_exact(spark):
    from contrail.operators.histogram import bin_number

    df = spark.createDataFrame([(9_999_999,), (10_000_000,), (30_000_000,)], "v int")
    assert [r[0] for r in df.select(bin_number(df.v, 0, 30_000_000, 3)).collect()] == [1, 2, 3]
