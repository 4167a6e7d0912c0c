import pytest

from contrail.plans import operations
from tests.compare import assert_same_rows
from tests.conftest import duck_over

CASES = [
    (operations.adjusted_cancellations, operations.ADJUSTED_CANCELLATIONS_SQL),
    (operations.knock_on_delays, operations.KNOCK_ON_DELAYS_SQL),
    (operations.flight_status_lookup, operations.FLIGHT_STATUS_LOOKUP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    want = duck_over(base).execute(sql).fetchall()
    assert want
    assert_same_rows(query(spark, base), want)


def test_expected_and_actual_cancellations_agree_in_sum(spark, small_dir):
    found = operations.adjusted_cancellations(spark, small_dir).agg({"expected_cancelled": "sum", "nb_cancelled": "sum"}).first()
    assert found["sum(expected_cancelled)"] == pytest.approx(found["sum(nb_cancelled)"])
