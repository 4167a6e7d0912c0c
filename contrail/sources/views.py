"""Named, cached views for running several SQL queries over one scan."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def cached_view(spark: SparkSession, df: DataFrame, name: str,
                level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[str]:
    """Cache ``df`` and name it for SQL while the block runs; always release both.

    The first query fills the cache, later ones read it instead of the files.
    """
    cached = df.persist(level)
    cached.createOrReplaceTempView(name)
    try:
        yield name
    finally:
        spark.catalog.dropTempView(name)
        cached.unpersist()


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by (optionally database-qualified) name."""
    return spark.table(name)
