"""The five stored tables: their declared schemas and a reader.

Reading with the declared schema skips the footer-merging pass that schema
discovery needs, and fails loudly if a delivery changes a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The flights fact as delivered: 29 columns in delivery order, with their types.
ONTIME_COLUMNS = [
    ("Year", "int"), ("Month", "int"), ("DayofMonth", "int"), ("DayOfWeek", "int"),
    ("DepTime", "int"), ("CRSDepTime", "int"), ("ArrTime", "int"), ("CRSArrTime", "int"),
    ("UniqueCarrier", "string"), ("FlightNum", "int"), ("TailNum", "string"),
    ("ActualElapsedTime", "int"), ("CRSElapsedTime", "int"), ("AirTime", "int"),
    ("ArrDelay", "int"), ("DepDelay", "int"), ("Origin", "string"), ("Dest", "string"),
    ("Distance", "int"), ("TaxiIn", "int"), ("TaxiOut", "int"), ("Cancelled", "int"),
    ("CancellationCode", "string"), ("Diverted", "int"), ("CarrierDelay", "int"),
    ("WeatherDelay", "int"), ("NASDelay", "int"), ("SecurityDelay", "int"),
    ("LateAircraftDelay", "int"),
]
ONTIME_NAMES = [name for name, _ in ONTIME_COLUMNS]
ONTIME_INT_NAMES = [name for name, kind in ONTIME_COLUMNS if kind == "int"]

AIRPORT_COLUMNS = [
    ("iata", "string"), ("airport", "string"), ("city", "string"), ("state", "string"),
    ("country", "string"), ("lat", "double"), ("long", "double"),
]
AIRPORT_NAMES = [name for name, _ in AIRPORT_COLUMNS]

CARRIER_COLUMNS = [("Code", "string"), ("Description", "string")]

LANDING_COLUMNS = [("path", "string"), ("line_no", "bigint"), ("value", "string")]

REQUEST_COLUMNS = [
    ("request_id", "bigint"), ("received_at", "timestamp"), ("service", "string"),
    ("body", "string"),
]

_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "string": T.StringType(), "timestamp": T.TimestampType(),
}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from (name, simple type name) pairs."""
    return T.StructType([T.StructField(n, _TYPES[k], True) for n, k in columns])


SCHEMAS = {
    "ontime": struct_of(ONTIME_COLUMNS),
    "airports": struct_of(AIRPORT_COLUMNS),
    "carriers": struct_of(CARRIER_COLUMNS),
    "landing_lines": struct_of(LANDING_COLUMNS),
    "lookup_requests": struct_of(REQUEST_COLUMNS),
}
STORED_TABLES = ["ontime", "airports", "carriers", "landing_lines", "lookup_requests"]


def table_path(base: str, name: str) -> str:
    """Where a stored table lives under a data folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_stored(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def ontime(spark: SparkSession, base: str) -> DataFrame:
    return read_stored(spark, base, "ontime")


def airports(spark: SparkSession, base: str) -> DataFrame:
    return read_stored(spark, base, "airports")


def carriers(spark: SparkSession, base: str) -> DataFrame:
    return read_stored(spark, base, "carriers")


def landing_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_stored(spark, base, "landing_lines")


def lookup_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_stored(spark, base, "lookup_requests")
