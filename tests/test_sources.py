import bz2
import os
import tempfile

import pytest
from pyspark.sql import types as T

from contrail.sources import files, stored
from contrail.sources.views import cached_view


def _write(folder, name, text, compress=False):
    path = os.path.join(folder, name)
    data = text.encode("utf-8")
    with open(path, "wb") as fh:
        fh.write(bz2.compress(data) if compress else data)
    return path


def test_null_token_is_per_source(spark):
    folder = tempfile.mkdtemp()
    path = _write(folder, "a.csv", "x,s\n1,NA\nNA,b\n3,c\n")
    with_token = files.read_csv(spark, path, null_token="NA").collect()
    assert [r.x for r in with_token] == [1, None, 3] and with_token[0].s is None
    without = files.read_csv(spark, path).collect()
    assert [r.x for r in without] == ["1", "NA", "3"]
    all_na = files.read_csv(spark, _write(folder, "b.csv", "x\nNA\nNA\n"), null_token="NA")
    assert all_na.schema["x"].dataType == T.StringType()
    assert [r.x for r in all_na.collect()] == [None, None]


def test_quotes_and_commas(spark):
    folder = tempfile.mkdtemp()
    path = _write(folder, "q.csv", 'a,b\n"x ""y"" z","u, v"\n')
    row = files.read_csv(spark, path).collect()[0]
    assert (row.a, row.b) == ('x "y" z', "u, v")


def test_declared_schema_checks_header(spark):
    folder = tempfile.mkdtemp()
    path = _write(folder, "h.csv", "b,a\n1,2\n")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
    with pytest.raises(Exception):
        files.read_csv(spark, path, schema).collect()


def test_compressed_folder(spark):
    folder = tempfile.mkdtemp()
    _write(folder, "one.csv.bz2", "k,v\n1,a\n2,b\n", compress=True)
    _write(folder, "two.csv.bz2", "k,v\n3,c\n", compress=True)
    got = sorted(tuple(r) for r in files.read_csv(spark, folder).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_flight_csv_round_trip(spark, small_dir):
    flights = stored.ontime(spark, small_dir)
    folder = os.path.join(tempfile.mkdtemp(), "flights")
    flights.write.option("header", True).option("nullValue", "NA").option("escape", '"') \
        .option("compression", "bzip2").csv(folder)
    back = files.read_flights_csv(spark, folder)
    assert back.schema == flights.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, flights.collect()), key=repr)


def test_missing_path_is_named(spark):
    missing = os.path.join(tempfile.mkdtemp(), "nothing-here.txt")
    with pytest.raises(FileNotFoundError, match="nothing-here"):
        files.read_lines(spark, missing)


def test_read_lines(spark):
    folder = tempfile.mkdtemp()
    _write(folder, "t.txt.bz2", "first\nsecond\n", compress=True)
    got = [r.value for r in files.read_lines(spark, folder).collect()]
    assert got == ["first", "second"]


def test_cached_view_is_released(spark, small_dir):
    flights = stored.ontime(spark, small_dir)
    with cached_view(spark, flights, "flights_view") as name:
        n = spark.sql(f"SELECT count(*) FROM {name}").first()[0]
        c = spark.sql(f"SELECT count(*) FROM {name} WHERE Cancelled = 1").first()[0]
        assert n == flights.count() and c <= n
    assert not spark.catalog.tableExists("flights_view")
    assert not flights.storageLevel.useMemory
