import pytest
from pyspark.sql import Row

from contrail.plans import reports
from tests.compare import assert_same_rows
from tests.conftest import duck_over

CASES = [
    (reports.cancellation_rate, reports.CANCELLATION_RATE_SQL, False),
    (reports.named_cancellation_rates, reports.NAMED_CANCELLATION_RATES_SQL, False),
    (reports.top_cancelling_carriers, reports.TOP_CANCELLING_CARRIERS_SQL, True),
    (reports.cancellation_rate_by_month, reports.CANCELLATION_RATE_BY_MONTH_SQL, True),
    (reports.cancellation_rate_by_hour, reports.CANCELLATION_RATE_BY_HOUR_SQL, True),
    (reports.cancellation_rate_by_origin, reports.CANCELLATION_RATE_BY_ORIGIN_SQL, False),
    (reports.delay_by_hour, reports.DELAY_BY_HOUR_SQL, True),
    (reports.delay_by_hour_by_carrier, reports.DELAY_BY_HOUR_BY_CARRIER_SQL, False),
    (reports.route_traffic, reports.ROUTE_TRAFFIC_SQL, False),
    (reports.busiest_origins, reports.BUSIEST_ORIGINS_SQL, True),
    (reports.flights_with_airport_names, reports.FLIGHTS_WITH_AIRPORT_NAMES_SQL, False),
    (reports.orphan_airport_codes, reports.ORPHAN_AIRPORT_CODES_SQL, False),
    (reports.orphan_carrier_codes, reports.ORPHAN_CARRIER_CODES_SQL, False),
    (reports.duplicate_airport_codes, reports.DUPLICATE_AIRPORT_CODES_SQL, False),
    (reports.carrier_delay_causes, reports.CARRIER_DELAY_CAUSES_SQL, False),
    (reports.cancellation_reasons, reports.CANCELLATION_REASONS_SQL, False),
    (reports.daily_route_rollup, reports.DAILY_ROUTE_ROLLUP_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, query, sql, ordered):
    base = request.getfixturevalue(which)
    got = query(spark, base)
    assert_same_rows(got, duck_over(base).execute(sql).fetchall(), ordered=ordered)


def test_hour_rounding_edges(spark):
    rows = [Row(CRSDepTime=t, DepDelay=1, Cancelled=0) for t in (1, 49, 50, 530, 549, 550, 2349, 2350, 2400)]
    df = spark.createDataFrame(rows, "CRSDepTime int, DepDelay int, Cancelled int")
    from contrail.functions.flight_expressions import rounded_hour
    hours = [r[0] for r in df.select(rounded_hour("CRSDepTime")).collect()]
    assert hours == [0.0, 0.0, 1.0, 5.0, 5.0, 6.0, 23.0, 24.0, 24.0]


def test_operated_filter_and_rate(spark):
    df = spark.createDataFrame([(5, 0, "A", 100), (5, 1, "A", 100), (None, 0, "A", 100), (5, None, "A", 100)],
                               "DepDelay int, Cancelled int, UniqueCarrier string, CRSDepTime int")
    assert reports.delay_by_hour_of(df).count() == 1
    rate = reports.cancellation_rates(
        spark.createDataFrame([(1,), (0,), (None,)], "Cancelled int").selectExpr("'X' AS k", "Cancelled"),
        ["k"]).collect()[0]
    assert (rate.nb_flights, rate.nb_cancelled) == (3, 1)
    assert rate.avg_cancel == 33.33333333333333


def test_top_rates_ties_and_unnamed(spark):
    rows = [("C%02d" % i, 1 if j < i else 0) for i in range(12) for j in range(20)]
    flights = spark.createDataFrame(rows, "UniqueCarrier string, Cancelled int")
    # carrier C11 (the worst) has no name; C05 and C06 get equal rates below
    flights = flights.where("NOT (UniqueCarrier = 'C06' AND Cancelled = 1 AND rand(1) < 0)")
    carriers = spark.createDataFrame([("C%02d" % i, "name %d" % i) for i in range(11)],
                                     "Code string, Description string")
    rates = reports.cancellation_rates(flights, ["UniqueCarrier"])
    top = reports.top_by_rate(reports.named_rates(rates, carriers), 10).collect()
    assert len(top) == 10
    assert "C11" not in [r.code for r in top]
    assert [r.code for r in top][0] == "C10"
    tied = spark.createDataFrame([("B", "b", 50.0, 2, 1), ("A", "a", 50.0, 2, 1)],
                                 "airline string, code string, avg_cancel double, nb_flights long, nb_cancelled long")
    assert [r.code for r in reports.top_by_rate(tied, 10).collect()] == ["a", "b"]


def test_top_k_plan_is_take_ordered(spark, small_dir):
    plan = reports.top_cancelling_carriers(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
