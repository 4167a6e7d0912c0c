import os
import tempfile

import duckdb
import pytest

from contrail.session import build_session

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(TEST_DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="contrail-test-")
    session = build_session(
        "local[4]", "contrail-tests", 4,
        {"spark.checkpoint.dir": os.path.join(work, "checkpoints"),
         "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
         "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(TEST_DATA_DIR, "odd")


def duck_over(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the five stored tables of ``base`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ["ontime", "airports", "carriers", "landing_lines", "lookup_requests"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con
