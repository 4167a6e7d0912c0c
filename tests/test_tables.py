"""Tables and folders are replaced by complete ones or not at all."""

import glob
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from contrail import load
from contrail.plans import ingest
from contrail.sinks import tables
from contrail.sources.stored import ONTIME_NAMES


@pytest.fixture()
def db(spark):
    return tables.ensure_database(spark, f"tables_{uuid.uuid4().hex[:8]}")


def _failing(spark):
    return spark.range(100).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).alias("id"))


def _ids(df):
    return sorted(r[0] for r in df.collect())


@pytest.mark.parametrize("options", [{}, {"sort_by": ["id"], "files": 2}])
def test_failed_write_leaves_the_old_rows(spark, db, options):
    tables.save_table(spark.range(3), f"{db}.t", **options)
    with pytest.raises(Exception, match="made to fail"):
        tables.save_table(_failing(spark), f"{db}.t", **options)
    assert _ids(spark.table(f"{db}.t")) == [0, 1, 2]
    tables.save_table(spark.range(2), f"{db}.t", **options)
    assert _ids(spark.table(f"{db}.t")) == [0, 1]
    assert spark.catalog.getTable(f"{db}.t").tableType == "MANAGED"


def test_tables_switch_together(spark, db):
    tables.save_table(spark.range(3), f"{db}.a")
    tables.save_table(spark.range(3), f"{db}.b")
    versions = [tables.write_version(spark.range(5), f"{db}.{t}") for t in ("a", "new", "b")]
    # Made to fail at the last switch: the folder of the version is no valid location.
    broken = tables.TableVersion(versions[2].table, "orc", versions[2].schema, "")
    with pytest.raises(Exception):
        tables.publish(spark, [*versions[:2], broken])
    assert _ids(spark.table(f"{db}.a")) == _ids(spark.table(f"{db}.b")) == [0, 1, 2]
    assert not spark.catalog.tableExists(f"{db}.new")
    tables.publish(spark, versions)
    assert all(_ids(spark.table(f"{db}.{t}")) == [0, 1, 2, 3, 4] for t in ("a", "new", "b"))


def test_columns_and_format_may_change(spark, db):
    tables.save_table(spark.range(3), f"{db}.t", "orc")
    tables.save_table(spark.range(2).selectExpr("id", "'x' AS name"), f"{db}.t", "parquet")
    assert spark.table(f"{db}.t").columns == ["id", "name"]
    assert [tuple(r) for r in spark.table(f"{db}.t").orderBy("id").collect()] == [(0, "x"), (1, "x")]


def test_a_table_can_be_replaced_from_itself_and_keeps_one_earlier_version(spark, db):
    tables.save_table(spark.range(4), f"{db}.t")
    for _ in range(3):
        reader = spark.table(f"{db}.t")
        tables.save_table(reader.selectExpr("id + 1 AS id"), f"{db}.t")
        assert len(_ids(reader)) == 4
    assert _ids(spark.table(f"{db}.t")) == [3, 4, 5, 6]
    folder = spark.catalog.getDatabase(db).locationUri.removeprefix("file:")
    assert len(glob.glob(f"{folder}/_versions/t-*")) == 2


def test_files_grow_in_number_not_in_size(spark, db, monkeypatch):
    rows = spark.range(4000).selectExpr("id", "repeat('x', 92) AS text")
    assert tables.files_for(rows, 2) == 2
    monkeypatch.setattr(tables, "FILE_BYTES", 50_000)
    tables.save_table(rows, f"{db}.t", "orc", ["id"], 2)
    counts = [r["count"] for r in spark.table(f"{db}.t").groupBy(F.input_file_name()).count().collect()]
    assert 8 <= len(counts) <= 9 and max(counts) < 800


def test_folder_is_replaced_by_complete_files_only(spark):
    folder = os.path.join(tempfile.mkdtemp(), "copy")
    for n in (3, 5, 4):
        tables.write_files(spark.range(n), folder, 2)
        assert _ids(spark.read.parquet(folder)) == list(range(n))
    with pytest.raises(Exception, match="made to fail"):
        tables.write_files(_failing(spark), folder, 2)
    assert _ids(spark.read.parquet(folder)) == [0, 1, 2, 3]


def _delivery(carriers_header="Code,Description"):
    """Three folders with one small file each, made up for the test."""
    root = tempfile.mkdtemp()
    files = {"flights": ",".join(ONTIME_NAMES) + "\n" + ",".join(["1"] * len(ONTIME_NAMES)) + "\n",
             "airports": 'iata,airport,city,state,country,lat,long\n"AAA","A","C","S","USA",1.5,2\n',
             "carriers": f'{carriers_header}\n"AA","Some Air"\n"BB","Other Air"\n'}
    for name, text in files.items():
        os.makedirs(os.path.join(root, name))
        with open(os.path.join(root, name, "delivery.csv"), "w") as f:
            f.write(text)
    return [os.path.join(root, name) for name in files]


def _counts(spark, db):
    return [spark.table(f"{db}.{t}").count() for t in ("flights_raw", "airports", "carriers")]


def test_one_command_loads_a_delivery(spark, capsys):
    db = f"delivery_{uuid.uuid4().hex[:8]}"
    load.main([*_delivery(), "--database", db])
    assert _counts(spark, db) == [1, 1, 2] and "delivery.csv" in capsys.readouterr().out


def test_wrong_landed_header_changes_no_warehouse_table(spark, small_dir, db):
    ingest.load_warehouse(spark, small_dir, db)
    before = _counts(spark, db)
    landing = tempfile.mkdtemp()
    lines = spark.read.parquet(f"{small_dir}/landing_lines.parquet")
    first = (F.col("path").startswith(ingest.FLIGHT_PREFIX)) & (F.col("line_no") == 1)
    lines.withColumn("value", F.when(first, "Month,Year").otherwise(F.col("value"))).write.parquet(f"{landing}/landing_lines.parquet")
    with pytest.raises(ValueError, match="unexpected header"):
        ingest.load_warehouse(spark, landing, db)
    assert _counts(spark, db) == before


def test_empty_landing_table_has_no_inferred_columns(spark, small_dir):
    landing = tempfile.mkdtemp()
    spark.read.parquet(f"{small_dir}/landing_lines.parquet").limit(0).write.parquet(f"{landing}/landing_lines.parquet")
    assert ingest.csv_inferred_schema(spark, landing).collect() == []
