"""Running Structured Streaming jobs and reading their outputs.

Outputs are exactly-once across restarts: each micro-batch goes into its own
``batch_id=<n>`` folder with overwrite, so one that is run again after a failure
replaces its own folder instead of adding rows twice.  Running aggregates keep
the rows of all keys in the newest folder, which alone is the current answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.sources import stored


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of its files, with the declared schema.

    Later files named ``<name>-<anything>.parquet`` in the same folder are picked
    up by the next micro-batch; tables whose names merely begin alike are not.
    """
    reader = spark.readStream.schema(stored.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}{{,-*}}.parquet")


def run_to_end(writer, spark: SparkSession | None = None, state_partitions: int | None = None) -> None:
    """Start a configured stream writer, process everything available, stop.

    ``state_partitions`` fixes the number of partitions of the query's state
    when its checkpoint is created (Spark reads it from the session at start
    and keeps it for the life of the checkpoint); small keyed states such as
    per-hour counts need far fewer than a batch shuffle.
    """
    previous = None
    if spark is not None and state_partitions:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", state_partitions: int | None = None) -> None:
    """Run ``handler(batch, batch_id)`` for every micro-batch until the input is drained."""
    run_to_end(stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
               .outputMode(output_mode), stream.sparkSession, state_partitions)


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")


def table_writer(spark: SparkSession) -> Callable[[DataFrame, str, int], None]:
    """A writer like ``write_batch`` for catalog tables, where each micro-batch has its own partition.

    Streams run in a copy of the session; ``spark`` is the one whose readers shall see new files at once.
    """
    def write(df: DataFrame, table: str, batch_id: int) -> None:
        rows = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if not spark.catalog.tableExists(table):
            rows.limit(0).write.format("parquet").partitionBy("batch_id").saveAsTable(table)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(table)
        spark.catalog.refreshTable(table)

    return write


def _newest_state(spark: SparkSession, out: str, before: float) -> str | None:
    """The complete folder under ``out`` of the last micro-batch earlier than ``before``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(out)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None
    folders = {int(name.removeprefix("batch_id=")): name for status in files.listStatus(path)
               if (name := status.getPath().getName()).startswith("batch_id=")}
    for batch_id in sorted(folders, reverse=True):
        folder = f"{out}/{folders[batch_id]}"
        if batch_id < before and files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")):
            return folder
    return None


def state_writer(keys: list[str], out: str) -> Callable[[DataFrame, int], None]:
    """A batch handler for update-mode aggregates: keeps the rows of all ``keys`` in one folder.

    Each micro-batch writes the newest earlier state with its own changed keys put in, so reading the
    current answer costs the same after any number of batches.  One that runs again starts from the same
    earlier state.  Of the folders that this writer wrote, the last two stay, the older one for readers.
    """
    written: list[str] = []

    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        newest = _newest_state(spark, out, batch_id)
        rows = changed.withColumn("is_new", F.lit(1))
        if newest:
            rows = rows.unionByName(spark.read.schema(changed.schema).parquet(newest).withColumn("is_new", F.lit(0)))
        values = [c for c in changed.columns if c not in keys]
        latest = F.max_by(F.struct(*values), "is_new").alias("latest")
        write_batch(rows.groupBy(*keys).agg(latest).select(*keys, "latest.*"), out, batch_id)
        folder = f"{out}/batch_id={batch_id}"
        if folder not in written:
            written.append(folder)
        while len(written) > 2:
            old = spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)

    return write


def read_state(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The rows that ``state_writer`` keeps, as of the last finished micro-batch; none before the first."""
    newest = _newest_state(spark, out, float("inf"))
    return spark.read.schema(schema).parquet(newest) if newest else spark.createDataFrame([], schema)
