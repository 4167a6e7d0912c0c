"""Intermediate tables of long jobs, kept on the shared folder that the session names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.session import fresh_folder


class ScratchTables:
    """Writes intermediate results as Parquet so that a lost executor costs no earlier stage.

    Every table gets a new folder under ``spark.checkpoint.dir``.  ``drop`` deletes
    those folders, and only those; call it once the last result no longer reads them.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: list[str] = []

    def table(self, rows: DataFrame, label: str) -> DataFrame:
        """Write ``rows`` and return the written table."""
        folder = fresh_folder(self.spark, label)
        self.folders.append(folder)
        rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def drop(self) -> None:
        """Delete the folders this object wrote."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for folder in self.folders:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
        self.folders = []
