"""Merging small files keeps every row and bounds files in size and number."""

import math
import uuid

import pytest
from pyspark.sql import functions as F

from contrail.plans import compaction
from contrail.sinks.tables import ensure_database


@pytest.fixture()
def table(spark):
    """Forty loads into three partitions, one of them much larger; values include nulls and repeats."""
    name = f"{ensure_database(spark, f'small_files_{uuid.uuid4().hex[:8]}')}.t"
    rows = spark.range(4000).selectExpr("id % 700 AS id", "if(id % 9 = 0, null, 'x') AS text", "if(id % 10 < 8, 1, cast(id % 3 AS int)) AS month", "'a b' AS kind")
    for i in range(4):
        rows.where(F.col("id") % 4 == i).repartition(10).write.format("parquet").partitionBy("kind", "month").mode("append").saveAsTable(name)
    return name


def _rows(spark, table):
    return sorted(map(tuple, spark.table(table).collect()), key=repr)


def _files(spark, table):
    return {r[0] for r in spark.table(table).select("_metadata.file_path").distinct().collect()}


@pytest.mark.parametrize("max_rows", [150, 100_000])
def test_files_are_merged_without_changing_a_row(spark, table, max_rows):
    before, files = _rows(spark, table), _files(spark, table)
    found = compaction.compact_partitions(spark, table, ["kind", "month"], max_rows).collect()
    assert _rows(spark, table) == before
    assert sum(r.n_rows for r in found) == 4000 and sum(r.files_before for r in found) == len(files)
    for r in found:
        needed = math.ceil(r.n_rows / max_rows)
        assert needed <= r.files_after <= 2 * needed
        assert r.n_rows / r.files_after <= r.largest_file <= max_rows
    merged = _files(spark, table)
    again = compaction.compact_partitions(spark, table, ["kind", "month"], max_rows).collect()
    assert _files(spark, table) == merged and {r.files_before for r in again} == {r.files_after for r in found}


def test_a_merge_that_stops_midway_leaves_every_row_once(spark, table, monkeypatch):
    before, clause, named = _rows(spark, table), compaction.partition_clause, []

    def stop_at_second(values):
        named.append(values)
        if len(named) == 2:
            raise RuntimeError("made to stop")
        return clause(values)

    monkeypatch.setattr(compaction, "partition_clause", stop_at_second)
    with pytest.raises(RuntimeError, match="made to stop"):
        compaction.compact_partitions(spark, table, ["kind", "month"])
    spark.catalog.refreshTable(table)
    assert _rows(spark, table) == before
