"""Table profiles: row counts, null counts and column summaries.

Every profile is a single aggregate over one scan: all per-column counts are
computed together, then turned into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _per_column(df: DataFrame, counts: dict[str, object]) -> DataFrame:
    """One aggregate row of per-column counts, unpivoted to one row per column."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [expr.alias(f"__c{i}") for i, expr in enumerate(counts.values())]
    stats = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
                              F.col(f"__c{i}").alias("count"))
                     for i, name in enumerate(names)])
    return stats.select(F.col("__rows").alias("row_count"), F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: how many rows are null there, and the row count.

    NaN, empty strings and zeros are values, not nulls.
    """
    counts = {c: F.count_if(F.col(c).isNull()) for c in df.columns}
    out = _per_column(df, counts)
    return out.select("column_name", F.col("count").alias("null_count"), "row_count")


def column_summary(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, simple type name, non-null count, rows."""
    counts = {c: F.count(F.col(c)) for c in df.columns}
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = _per_column(df, counts)
    data_type = F.create_map(*[x for n in df.columns for x in (F.lit(n), F.lit(types[n]))])
    return out.select(F.col("position").cast("int").alias("position"), "column_name",
                      data_type[F.col("column_name")].alias("data_type"),
                      F.col("count").alias("non_null"), "row_count")


def schema_rows(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Column names, simple type names and nullability of several tables.

    Built from the tables' schemas, which Spark reads from file metadata.
    """
    rows = [(name, i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its number of rows, repeated rows included."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
