"""Loading folders of CSV files into sorted warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.sinks.tables import ensure_database, publish, table_row_counts, write_version
from contrail.sources.files import read_csv


@dataclass(frozen=True)
class CsvSource:
    """The files behind one table, and how the table is stored.

    ``null_token`` stands for null in these files only.  The table has ``files``
    files, or more if those would grow too large.
    """

    table: str
    path: str
    schema: T.StructType
    sort_by: tuple[str, ...]
    null_token: str | None = None
    files: int = 4


def load_csv_folders(spark: SparkSession, sources: list[CsvSource], database: str) -> DataFrame:
    """Replace the table of every source with the rows of its files.

    Lines that do not fit the declared columns go to ``<table>_quarantine`` with the
    file they are from.  All tables are replaced together at the end, so a header that
    differs from the columns, or a failed write, changes none.
    Returns ``table_name`` and ``row_count`` of every table, quarantines included.
    """
    db = ensure_database(spark, database)
    names, written = {}, []
    for source in sources:
        lines = read_csv(spark, source.path, source.schema, source.null_token, refused="refused_line")
        # Both tables and the range sampling of the sorted write read the parsed lines.
        lines = lines.select("*", "_metadata.file_path").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            written.append(write_version(lines.where("refused_line is null").select(*source.schema.names),
                                         f"{db}.{source.table}", "orc", list(source.sort_by), source.files))
            written.append(write_version(lines.where("refused_line is not null").select("file_path", "refused_line"),
                                         f"{db}.{source.table}_quarantine", "orc"))
        finally:
            lines.unpersist()
        names |= {t: f"{db}.{t}" for t in (source.table, f"{source.table}_quarantine")}
    publish(spark, written)
    return table_row_counts(spark, names)
