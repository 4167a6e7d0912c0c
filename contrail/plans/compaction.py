"""Merging the many small files of a partitioned table into few, without readers noticing."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.graph import materialise

#: Files that one task writes for a partition, about; larger partitions are shared by several tasks.
FILES_PER_TASK = 8


def file_figures(table: DataFrame, keys: list[str]) -> DataFrame:
    """``n_rows``, ``n_files`` and ``largest_file`` (its rows) of every partition of a stored table."""
    files = table.groupBy(*keys, F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n"))
    return files.groupBy(*keys).agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_files"), F.max("n").alias("largest_file"))


def partition_clause(values: dict[str, object]) -> str:
    """The SQL that names one partition."""
    def literal(value: object) -> str:
        return "NULL" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"

    return ", ".join(f"`{name}` = {literal(value)}" for name, value in values.items())


def compact_partitions(spark: SparkSession, table: str, keys: list[str], max_rows: int = 50_000) -> DataFrame:
    """Merge or split files until none has over ``max_rows`` rows and at most twice the needed number is left.

    ``keys`` are the columns that the table is partitioned by.  Partitions that need it are
    written anew beside the table.  Then the catalog points each one to its new folder, one
    after another, so readers find every row once whenever the job stops.  Partitions in order are
    not read again, so another run writes nothing.  The old files stay for readers that still use them.
    Returns per partition ``n_rows``, ``files_before``, ``files_after`` and ``largest_file``.
    """
    stored = spark.table(table)
    before = materialise(file_figures(stored, keys))
    needed = F.ceil(F.col("n_rows") / max_rows)
    untidy = before.where((F.col("largest_file") > max_rows) | (F.col("n_files") > 2 * needed))
    chosen = [row.asDict() for row in untidy.select(*keys).collect()]
    if chosen:
        database = table.split(".")[0] if "." in table else spark.catalog.currentDatabase()
        folder = f"{spark.catalog.getDatabase(database).locationUri}/_versions/compacted-{uuid.uuid4().hex[:12]}"
        shares = untidy.select(*[F.col(k).alias(f"__{k}") for k in keys], F.greatest(F.lit(1), F.floor(needed / FILES_PER_TASK)).alias("__tasks"))
        same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
        rows = stored.join(F.broadcast(shares), same).withColumn("__task", F.pmod(F.monotonically_increasing_id(), "__tasks"))
        (rows.repartition(*keys, "__task").select(*stored.columns).write.format("parquet")
         .partitionBy(*keys).option("maxRecordsPerFile", max_rows).save(folder))
        paths = {tuple(str(r[k]) for k in keys): r["file"].rsplit("/", 1)[0] for r in
                 spark.read.parquet(folder).groupBy(*keys).agg(F.min("_metadata.file_path").alias("file")).collect()}
        for values in chosen:
            place = unquote(paths[tuple(map(str, values.values()))]).replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} PARTITION ({partition_clause(values)}) SET LOCATION '{place}'")
        spark.catalog.refreshTable(table)
    after = file_figures(spark.table(table), keys).select(*keys, "n_rows", F.col("n_files").alias("files_after"), "largest_file")
    renamed = before.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("n_files").alias("files_before"))
    return after.join(renamed, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]).select(
        *keys, "n_rows", "files_before", "files_after", "largest_file")
