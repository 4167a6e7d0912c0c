from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contrail.operators import histogram as hist
from contrail.operators import profile, sampling

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-50, 120)), max_size=60),
       bins=st.integers(1, 25))
def test_bins_add_up_to_values_in_range(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = {r.bin: r.n for r in hist.histogram(df, "x", bins, -10.0, 60.0).collect()}
    assert sorted(got) == list(range(1, bins + 1))
    assert sum(got.values()) == sum(1 for v in values if v is not None and -10 <= v <= 60)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(max_size=3)), max_size=40))
def test_nulls_and_values_add_up(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    nulls = profile.null_counts(df).collect()[0]
    summary = profile.column_summary(df).collect()[0]
    assert nulls.null_count + summary.non_null == nulls.row_count == len(values)


@SETTINGS
@given(keys=st.lists(st.integers(0, 10_000), min_size=1, max_size=80, unique=True),
       parts=st.integers(1, 7))
def test_keyed_sample_ignores_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    one = sorted(r.k for r in sampling.keyed(df, 0.3, 30, "k").collect())
    other = sorted(r.k for r in sampling.keyed(df.repartition(parts), 0.3, 30, "k").collect())
    assert one == other


def test_keyed_sample_matches_md5_rule(spark):
    import hashlib
    keys = [f"k{i}" for i in range(300)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = sorted(r.k for r in sampling.keyed(df, 0.25, 500, "k").collect())
    want = sorted(k for k in keys
                  if int(hashlib.md5(f"500|{k}".encode()).hexdigest()[:8], 16) < int(0.25 * 2 ** 32))
    assert got == want
