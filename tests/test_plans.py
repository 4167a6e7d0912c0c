import pytest

from contrail.plans import profiling, reports


def _plan(df):
    """The executed plan after the run (the final adaptive plan only)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_null_profile_is_one_scan(spark, small_dir):
    plan = _plan(profiling.flight_null_profile(spark, small_dir))
    assert plan.count("FileScan parquet") == 1


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(reports.delay_by_hour(spark, small_dir))
    assert "EqualTo(Cancelled,0)" in plan and "IsNotNull(DepDelay)" in plan
    assert "ReadSchema: struct<CRSDepTime:int,DepDelay:int,Cancelled:int>" in plan


def test_names_are_broadcast_not_shuffled_with_the_fact(spark, small_dir):
    plan = _plan(reports.flights_with_airport_names(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
