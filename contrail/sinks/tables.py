"""Writers: file folders and sorted catalog tables that are replaced only by complete ones.

New rows are written beside the ones that readers see.  Once they are complete, the
catalog points the table to them, which is one change of its metadata.  So a write that fails
leaves the earlier rows as they were.  Several tables can be switched together.

Sorted output is written with range partitioning: Spark samples the sort keys,
cuts them into ranges and sorts each range, so every file covers its own key range
(neighbours share at most one key) and readers can skip files by min/max statistics.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.session import fresh_folder

#: Rows of about this size go to one task and file, in bytes before compression.
FILE_BYTES = 512 << 20

#: The folders that this process wrote for each table or path, oldest first.
_written: dict[str, list[str]] = defaultdict(list)


def _file_system(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _forget_old(spark: SparkSession, name: str) -> None:
    """Delete what this process wrote for ``name``, except the last two versions.

    The version before the current one stays for readers that still use it.  Folders of
    earlier runs are never deleted here.
    """
    while len(_written[name]) > 2:
        files, path = _file_system(spark, _written[name].pop(0))
        files.delete(path, True)


def write_files(df: DataFrame, path: str, files: int, fmt: str = "parquet") -> None:
    """Replace the folder ``path`` with the rows of ``df`` in at most ``files`` files.

    The rows are written to a folder beside it, which then takes its name.  The earlier
    folder is renamed to ``path`` and a suffix.  ``repartition`` rebalances the rows first, so the
    write keeps full parallelism upstream and the file sizes come out even.
    """
    spark, suffix = df.sparkSession, uuid.uuid4().hex[:12]
    df.repartition(files).write.format(fmt).save(f"{path}-new-{suffix}")
    system, target = _file_system(spark, path)
    earlier, new = (_file_system(spark, f"{path}-{kind}-{suffix}")[1] for kind in ("before", "new"))
    replaces = system.exists(target)
    if replaces and not system.rename(target, earlier):
        raise RuntimeError(f"cannot replace {path}; the new rows are in {new}")
    if not system.rename(new, target):
        if replaces:
            system.rename(earlier, target)
        raise RuntimeError(f"cannot replace {path}; the new rows are in {new}")
    if replaces and path in _written:
        _written[path][-1] = earlier.toString()
    _written[path].append(path)
    _forget_old(spark, path)


def row_bytes(schema: T.StructType) -> F.Column:
    """About how many bytes a row takes: text by its length, nested values by their JSON, others 8."""
    size = F.lit(8 * len(schema))
    for field in schema:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size = size + F.coalesce(F.octet_length(F.to_json(F.struct(F.col(f"`{field.name}`")))), F.lit(0))
    return size


def files_for(df: DataFrame, least: int, file_bytes: int | None = None) -> int:
    """The number of files that keeps each near ``file_bytes``, or ``least`` if the rows fit into fewer."""
    total = df.agg(F.sum(row_bytes(df.schema))).first()[0] or 0
    return max(least, -(-total // (file_bytes or FILE_BYTES)))


def sorted_for_write(df: DataFrame, sort_by: list[str], files: int) -> DataFrame:
    """Range-partition into at most ``files`` parts and sort each part.

    A hash of the row is the last range key, so a key that holds much of the data is
    split between parts.
    """
    return df.repartitionByRange(files, *sort_by, F.xxhash64(*df.columns)).sortWithinPartitions(*sort_by)


def uses_session_catalog(spark: SparkSession) -> bool:
    """True when table definitions live only as long as this session."""
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory"


def ensure_database(spark: SparkSession, name: str) -> str:
    """Create database ``name`` if it is missing and return its name.

    With a persistent metastore the database takes its usual location.  With
    the in-memory catalog, a new database is placed in a fresh folder under the
    work root, so that files left by an earlier session cannot collide with the
    tables this session writes.
    """
    if spark.catalog.databaseExists(name):
        return name
    if uses_session_catalog(spark):
        location = fresh_folder(spark, f"{name}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


@dataclass(frozen=True)
class TableVersion:
    """Complete rows for a catalog table, in a folder of their own."""

    table: str
    fmt: str
    schema: T.StructType
    folder: str


def _stored_version(spark: SparkSession, table: str) -> TableVersion | None:
    """What ``table`` is now, or None if it does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return TableVersion(table, about["Provider"].lower(), spark.table(table).schema, about["Location"])


def _set_location(spark: SparkSession, table: str, folder: str) -> None:
    folder = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def _drop_definition(spark: SparkSession, table: str) -> None:
    """Drop ``table`` but keep its files."""
    _set_location(spark, table, fresh_folder(spark, "dropped-table"))
    spark.sql(f"DROP TABLE {table}")


def _point_to(spark: SparkSession, version: TableVersion) -> None:
    """Make the catalog's table consist of ``version``.

    With the same columns and format this is a single change; otherwise the definition is
    made anew, and readers miss the table for a moment.
    """
    now = _stored_version(spark, version.table)
    columns = [(f.name, f.dataType.simpleString()) for f in version.schema]
    if now is None or now.fmt != version.fmt or [(f.name, f.dataType.simpleString()) for f in now.schema] != columns:
        if now is not None:
            _drop_definition(spark, version.table)
        spark.catalog.createTable(version.table, source=version.fmt, schema=version.schema)
    _set_location(spark, version.table, version.folder)


def write_version(df: DataFrame, table: str, fmt: str = "orc", sort_by: list[str] | None = None,
                  files: int | None = None) -> TableVersion:
    """Write ``df`` as a new version of catalog table ``table``; ``publish`` makes it visible.

    With ``sort_by`` the rows are sorted, in ``files`` ranges or in as many more as ``FILE_BYTES`` asks for.
    """
    spark = df.sparkSession
    database, name = table.split(".") if "." in table else (spark.catalog.currentDatabase(), table)
    folder = f"{spark.catalog.getDatabase(database).locationUri}/_versions/{name}-{uuid.uuid4().hex[:12]}"
    if sort_by:
        df = sorted_for_write(df, sort_by, files_for(df, files or 1))
    elif files:
        df = df.repartition(files)
    try:
        df.write.format(fmt).save(folder)
    except Exception:
        files_system, path = _file_system(spark, folder)
        files_system.delete(path, True)
        raise
    return TableVersion(table, fmt, df.schema, folder)


def publish(spark: SparkSession, versions: list[TableVersion]) -> None:
    """Switch all tables to their new versions; if one switch fails, take back the others."""
    before = []
    try:
        for version in versions:
            before.append((version.table, _stored_version(spark, version.table)))
            _point_to(spark, version)
    except Exception:
        for table, earlier in reversed(before):
            if earlier is not None:
                _point_to(spark, earlier)
            elif spark.catalog.tableExists(table):
                _drop_definition(spark, table)
        raise
    for version in versions:
        _written[version.table].append(version.folder)
        _forget_old(spark, version.table)


def save_table(df: DataFrame, name: str, fmt: str = "orc", sort_by: list[str] | None = None,
               files: int | None = None) -> None:
    """Replace catalog table ``name`` with ``df``, optionally sorted; see ``write_version``."""
    publish(df.sparkSession, [write_version(df, name, fmt, sort_by, files)])


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """The tables of a database, without session views."""
    return (spark.sql(f"SHOW TABLES IN `{database}`")
            .where(~F.col("isTemporary"))
            .select(F.col("namespace").alias("database"), F.col("tableName").alias("table_name")))


def table_row_counts(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """One row per table: a label and the number of rows the table holds now."""
    parts = [spark.table(full).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(label).alias("table_name"), "row_count")
             for label, full in names.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
