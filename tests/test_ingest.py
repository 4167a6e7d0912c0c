import pytest

from contrail.plans import ingest
from tests.compare import assert_same_rows
from tests.conftest import duck_over

CASES = [
    (ingest.load_flights_table, ingest.LOAD_FLIGHTS_TABLE_SQL),
    (ingest.quarantine_flight_lines, ingest.QUARANTINE_FLIGHT_LINES_SQL),
    (ingest.lenient_flight_parse, ingest.LENIENT_FLIGHT_PARSE_SQL),
    (ingest.late_delivered_rows, ingest.LATE_DELIVERED_ROWS_SQL),
    (ingest.delivery_file_summary, ingest.DELIVERY_FILE_SUMMARY_SQL),
    (ingest.load_airports_table, ingest.LOAD_AIRPORTS_TABLE_SQL),
    (ingest.load_carriers_table, ingest.LOAD_CARRIERS_TABLE_SQL),
    (ingest.load_warehouse, ingest.LOAD_WAREHOUSE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ingest_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), duck_over(base).execute(sql).fetchall())
