"""Readers for delimited and plain text files.

CSV is read by Spark's own parser, which splits files (bzip2 and plain text
split, gzip does not) and spreads them over the executors.  The null token is
a per-source setting: flight files use ``NA``, while in the airport and carrier lists
``NA`` is a real value (a state), so it is never a global default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.sources.stored import SCHEMAS


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
             null_token: str | None = None, sep: str = ",", header: bool = True,
             refused: str | None = None) -> DataFrame:
    """Read CSV files (or a folder of them, compressed or not) into a DataFrame.

    With ``schema`` the columns are typed as declared and no inference pass
    runs; the header must then name the same columns in the same order, or
    the read fails.  Without it, types are inferred from the values.
    Quoted fields may contain the separator and doubled quotes.

    A line that does not fit stops the read.  With ``refused``, which needs a
    schema, such lines are kept as text in a further column of that name.
    """
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("quote", '"').option("escape", '"').option("mode", "FAILFAST"))
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    if refused is not None:
        schema = T.StructType([*schema.fields, T.StructField(refused, T.StringType())])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", refused)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_flights_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Delivered flight CSV with the flights schema and ``NA`` as null."""
    return read_csv(spark, path, SCHEMAS["ontime"], null_token="NA")


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Text files (plain or compressed) as rows of ``path`` and ``value``, one per line.

    Large files are split between tasks.  Lines end at a line feed only, so a
    carriage return left by CRLF files stays in the value for the parser to
    handle.  A missing path fails with an error that names it, before any job
    starts.
    """
    paths = [path] if isinstance(path, str) else list(path)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        if not hpath.getFileSystem(conf).globStatus(hpath):
            raise FileNotFoundError(f"no such file or folder: {p}")
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.input_file_name().alias("path"), "value")
