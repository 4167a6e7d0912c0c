"""Loading delivered files: flight, airport and carrier CSV held as text lines.

Deliveries arrive as files; the landing table holds them one row per line
(``path``, ``line_no``, ``value``).  Parsing happens per line with built-in
expressions, so the work spreads over all lines of all files and every rule
(quotes, null token, integer range, header check) is explicit.  A line that
cannot become a row is never dropped silently: it lands in a quarantine table
with its reason.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.csv_fields import (
    int32_or_null, null_if_token, split_fields, strip_cr, unquote,
)
from contrail.sinks.tables import (
    TableVersion, ensure_database, list_tables, publish, save_table, table_row_counts, write_version)
from contrail.sources import stored
from contrail.sources.stored import AIRPORT_COLUMNS, ONTIME_COLUMNS, ONTIME_NAMES

FLIGHT_PREFIX = "landing/flights/"
AIRPORTS_FILE = "landing/airports/airports.csv"
CARRIERS_FILE = "landing/carriers/carriers.csv"
WAREHOUSE_DB = "flights"

SOURCE_COLUMNS = ["source_path", "source_line"]


# --------------------------------------------------------------------------- lines

def file_lines(lines: DataFrame, path_prefix: str | None = None, path: str | None = None) -> DataFrame:
    """Lines of the chosen files with ``text`` (no trailing CR) and a ``kind``.

    ``kind`` is 'header' for line 1, 'blank' for an empty or all-space line and
    'data' otherwise.  The path filter is pushed into the Parquet scan.
    """
    if path_prefix is not None:
        chosen = lines.where(F.col("path").startswith(path_prefix))
    else:
        chosen = lines.where(F.col("path") == path)
    text = strip_cr(F.col("value"))
    kind = (F.when(F.col("line_no") == 1, F.lit("header"))
             .when(F.trim(text) == "", F.lit("blank"))
             .otherwise(F.lit("data")))
    return chosen.select("path", "line_no", "value", text.alias("text"), kind.alias("kind"))


def check_headers(lines: DataFrame, expected: list[str], unescape: bool) -> None:
    """Fail, naming the file, when a file's first line is not ``expected``.

    Only mismatching header lines reach the driver, and at most one of them.
    """
    headers = lines.where(F.col("kind") == "header")
    got = F.transform(split_fields(F.col("text")), lambda f: unquote(f, unescape))
    want = F.array(*[F.lit(c) for c in expected])
    bad = headers.where(~(got == want)).select("path", "value").limit(1).collect()
    if bad:
        raise ValueError(f"unexpected header in {bad[0]['path']}: {bad[0]['value']!r}; "
                         f"expected {','.join(expected)}")


# --------------------------------------------------------------------------- flights

_INT_POSITIONS = [(i, n) for i, (n, k) in enumerate(ONTIME_COLUMNS) if k == "int"]


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy parsing, when the input is coarse.

    A few large, unsplittable inputs (one file with one row group, say) would
    otherwise be parsed by as many tasks; with many input splits, as a large
    delivery has, the rows are left where they are and nothing is shuffled.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def _once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, behind a plan boundary.

    Exploding a one-element array yields the same single value, but a filter
    on the result cannot be pushed below the generator, so Catalyst does not
    copy the split expression into every predicate that reads a field.
    """
    return F.explode(F.array(expr))


def _raw(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _dim_field(i: int) -> Column:
    """Field ``i`` of a dimension line: unquoted, unescaped, empty as null."""
    return null_if_token(unquote(_raw(i), True), None)


def typed_flight_lines(lines: DataFrame) -> DataFrame:
    """Every flight-file line with its kind, raw fields and typed values.

    ``row`` holds the 29 typed values of a data line; an integer field that is
    ``NA`` or not an integer is null there.  Unquoting and number parsing run as one
    small function over the array of fields, which compiles well; the same steps
    written out for 29 columns make a method too long for the JVM to compile.
    """
    every = spread(file_lines(lines, path_prefix=FLIGHT_PREFIX))
    fields = F.when(F.col("kind") == "data", split_fields(F.col("text")))
    split = every.select("path", "line_no", "value", "kind", _once(fields).alias("fields"))
    unquoted = split.select("*", _once(F.transform("fields", lambda f: unquote(f, False))).alias("texts"))
    numbered = unquoted.select("*", _once(F.transform("texts", int32_or_null)).alias("numbers"))
    return numbered.select("*", F.struct(*_typed_flight_columns()).alias("row"))


def classified_flight_lines(lines: DataFrame) -> DataFrame:
    """Every flight-file line with its kind, typed values and validity.

    A data line is valid with exactly 29 fields (commas outside double quotes)
    whose integer columns each hold ``NA`` or a 32-bit integer.  ``reason`` and
    ``bad_column`` say why an invalid data line was refused; header and blank
    lines have no fields and no reason.  ``row`` holds the typed values (a
    field that is not an integer is null there, as is ``NA``).
    """
    typed = typed_flight_lines(lines)
    n = len(ONTIME_COLUMNS)
    columns = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(name).alias("name")) for i, name in _INT_POSITIONS])
    bad = F.filter(columns, lambda c: F.get("numbers", c["i"]).isNull() & (F.get("texts", c["i"]) != "NA"))
    count_ok = F.size("fields") == n
    first_bad = F.when(count_ok, F.get(bad, F.lit(0))["name"])
    reason = (F.when(F.col("kind") != "data", F.lit(None))
               .when(~count_ok, F.lit("field_count"))
               .when(first_bad.isNotNull(), F.lit("bad_integer")))
    checked = typed.select(
        "path", "line_no", "value", "kind", "row",
        _once(F.struct(reason.alias("reason"), first_bad.alias("bad_column"))).alias("check"))
    return checked.select(
        "path", "line_no", "value", "kind", "row", "check.reason", "check.bad_column",
        ((F.col("kind") == "data") & F.col("check.reason").isNull()).alias("valid"))


def _typed_flight_columns() -> list[Column]:
    out = []
    for i, (name, kind) in enumerate(ONTIME_COLUMNS):
        if kind == "int":
            value = F.get("numbers", F.lit(i))
        else:
            text = F.get("texts", F.lit(i))
            value = F.when(text != "NA", text)
        out.append(value.alias(name))
    return out


def valid_rows(classified: DataFrame) -> DataFrame:
    """Typed flight rows of the valid lines, with their source line."""
    valid = classified.where(F.col("valid"))
    return valid.select("row.*", F.col("path").alias("source_path"),
                        F.col("line_no").alias("source_line"))


def refused_lines(classified: DataFrame) -> DataFrame:
    """The data lines that are not valid rows, with the reason."""
    bad = classified.where((F.col("kind") == "data") & ~F.col("valid"))
    return bad.select("path", "line_no", "value", "reason", "bad_column")


def parse_flight_rows(lines: DataFrame) -> DataFrame:
    """Typed flight rows from the valid flight lines, with their source line."""
    return valid_rows(classified_flight_lines(lines))


def quarantined_flight_lines(lines: DataFrame) -> DataFrame:
    """Every flight data line that is not a valid row, with its reason."""
    return refused_lines(classified_flight_lines(lines))


def lenient_flight_rows(lines: DataFrame) -> DataFrame:
    """Rows from every 29-field flight line; unreadable integers become null."""
    split = typed_flight_lines(lines).where(
        (F.col("kind") == "data") & (F.size("fields") == len(ONTIME_COLUMNS)))
    return split.select("row.*", F.col("path").alias("source_path"),
                        F.col("line_no").alias("source_line"))


def delivery_month(path: Column) -> Column:
    """The delivery month of a flight file: the number after '/m' in its path."""
    return F.regexp_extract(path, "/m([0-9]+)", 1).try_cast("int")


def write_flights(lines: DataFrame, database: str, files: int) -> list[TableVersion]:
    """Check every flight file's header and write the tables of rows and of refused lines, unpublished."""
    check_headers(file_lines(lines, path_prefix=FLIGHT_PREFIX), ONTIME_NAMES, False)
    # Both tables and the range sampling of the sorted write read the parsed
    # lines; keep them for the duration of the load so each line is parsed once.
    classified = classified_flight_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return [write_version(valid_rows(classified), f"{database}.flights_raw", "orc", ["Month", "DayofMonth", "Year"], files),
                write_version(refused_lines(classified), f"{database}.flights_quarantine", "orc")]
    finally:
        classified.unpersist()


def load_flights_table(spark: SparkSession, data_dir: str, database: str = WAREHOUSE_DB,
                       files: int = 4) -> DataFrame:
    """Parse delivered flight lines into the warehouse flights table.

    Checks every file's header, writes the valid rows as ORC sorted by month
    and day and the refused lines to a quarantine table beside it, replaces both
    tables together, and returns the stored rows.
    """
    db = ensure_database(spark, database)
    publish(spark, write_flights(stored.landing_lines(spark, data_dir), db, files))
    return spark.table(f"{db}.flights_raw")


def quarantine_flight_lines(spark: SparkSession, data_dir: str, database: str = WAREHOUSE_DB) -> DataFrame:
    """Every flight line that cannot become a row, saved to the quarantine table."""
    db = ensure_database(spark, database)
    bad = quarantined_flight_lines(stored.landing_lines(spark, data_dir))
    save_table(bad, f"{db}.flights_quarantine", "orc")
    return spark.table(f"{db}.flights_quarantine")


def lenient_flight_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered flight lines read permissively: bad numbers become null."""
    return lenient_flight_rows(stored.landing_lines(spark, data_dir))


def delivery_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered flight file: lines, valid and refused lines, late rows, CRLF.

    One pass over the lines and one aggregate per file; no join.
    """
    lines = classified_flight_lines(stored.landing_lines(spark, data_dir))
    data = F.col("kind") == "data"
    late = F.col("valid") & (F.col("row.Month") < delivery_month(F.col("path")))
    return lines.groupBy("path").agg(
        F.first(delivery_month(F.col("path"))).alias("delivery_month"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("valid")).alias("n_valid"),
        F.count_if(data & ~F.col("valid")).alias("n_invalid"),
        F.count_if(late).alias("n_late"),
        F.bool_or(F.col("value").endswith("\r")).alias("crlf"))


def late_delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid delivered rows whose flight month is before their file's month."""
    rows = parse_flight_rows(stored.landing_lines(spark, data_dir))
    month = delivery_month(F.col("source_path"))
    late = rows.where(F.col("Month") < month)
    return late.select(F.col("source_path").alias("path"), F.col("source_line").alias("line_no"),
                       month.alias("delivery_month"), "Year", "Month", "DayofMonth",
                       "UniqueCarrier", "FlightNum", "Origin", "Dest")


# --------------------------------------------------------------------------- dimensions

def parse_airport_rows(lines: DataFrame) -> DataFrame:
    """Typed airports from the delivered airports file (7-field data lines)."""
    data = file_lines(lines, path=AIRPORTS_FILE).where(F.col("kind") != "header")
    split = data.select(_once(split_fields(F.col("text"))).alias("fields"))
    kept = split.where(F.size("fields") == len(AIRPORT_COLUMNS))
    cols = []
    for i, (name, kind) in enumerate(AIRPORT_COLUMNS):
        value = _dim_field(i)
        cols.append((value.try_cast("double") if kind == "double" else value).alias(name))
    return kept.select(*cols)


def parse_carrier_rows(lines: DataFrame) -> DataFrame:
    """Carriers from the delivered carriers file (2-field data lines)."""
    data = file_lines(lines, path=CARRIERS_FILE).where(F.col("kind") != "header")
    split = data.select(_once(split_fields(F.col("text"))).alias("fields"))
    kept = split.where(F.size("fields") == 2)
    return kept.select(_dim_field(0).alias("Code"), _dim_field(1).alias("Description"))


def write_airports(lines: DataFrame, database: str, files: int) -> TableVersion:
    """Check the header of the airports file and write its table, unpublished."""
    check_headers(file_lines(lines, path=AIRPORTS_FILE), [n for n, _ in AIRPORT_COLUMNS], True)
    return write_version(parse_airport_rows(lines), f"{database}.airports", "orc", ["state", "airport"], files)


def write_carriers(lines: DataFrame, database: str, files: int) -> TableVersion:
    """Check the header of the carriers file and write its table, unpublished."""
    check_headers(file_lines(lines, path=CARRIERS_FILE), ["Code", "Description"], True)
    return write_version(parse_carrier_rows(lines), f"{database}.carriers", "orc", ["Code"], files)


def load_airports_table(spark: SparkSession, data_dir: str, database: str = WAREHOUSE_DB,
                        files: int = 2) -> DataFrame:
    """Parse the delivered airports file into the warehouse airports table."""
    db = ensure_database(spark, database)
    publish(spark, [write_airports(stored.landing_lines(spark, data_dir), db, files)])
    return spark.table(f"{db}.airports")


def load_carriers_table(spark: SparkSession, data_dir: str, database: str = WAREHOUSE_DB,
                        files: int = 2) -> DataFrame:
    """Parse the delivered carriers file into the warehouse carriers table."""
    db = ensure_database(spark, database)
    publish(spark, [write_carriers(stored.landing_lines(spark, data_dir), db, files)])
    return spark.table(f"{db}.carriers")


def load_warehouse(spark: SparkSession, data_dir: str, database: str = WAREHOUSE_DB,
                   files: int = 4) -> DataFrame:
    """Load flights, airports and carriers files into one database, replacing old tables.

    The tables are replaced together once all are written, so a wrong header or a
    failed write changes none.  The flights go to ``files`` files, or to more if those would
    grow too large.  Returns one row per table with the rows it holds after the write.
    """
    lines, db = stored.landing_lines(spark, data_dir), ensure_database(spark, database)
    small = [write_carriers(lines, db, 2), write_airports(lines, db, 2)]
    publish(spark, small + write_flights(lines, db, files))
    present = {r["table_name"] for r in list_tables(spark, db).collect()}
    names = {t: f"{db}.{t}" for t in ("flights_raw", "airports", "carriers")}
    missing = set(names) - present
    if missing:
        raise RuntimeError(f"tables missing after the load: {sorted(missing)}")
    return table_row_counts(spark, names)


# --------------------------------------------------------------------------- schema inference

CSV_SOURCES = [
    # (source, path prefix or exact path, null token)
    ("flights", FLIGHT_PREFIX, "NA"),
    ("airports", AIRPORTS_FILE, None),
    ("carriers", CARRIERS_FILE, None),
]


_TYPE_RANKS = ["int", "bigint", "double", "string"]


def _type_rank(field: Column) -> Column:
    """The narrowest type of one field as a rank: 0 int, 1 bigint, 2 double, 3 string.

    Null for a missing field.  Most fields need one pattern test: digits are
    then sized by casting; only other text is tested as a decimal.
    """
    digits = field.rlike("^-?[0-9]+\\z")
    decimal = field.rlike(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    return (F.when(field.isNull(), F.lit(None))
             .when(digits, F.when(field.try_cast("int").isNotNull(), F.lit(0))
                            .when(field.try_cast("bigint").isNotNull(), F.lit(1))
                            .otherwise(F.lit(2)))
             .when(decimal, F.lit(2))
             .otherwise(F.lit(3)))


def infer_column_types(lines: DataFrame, source: str, header: list[str], token: str | None) -> DataFrame:
    """Infer 'int', 'bigint', 'double' or 'string' for every column of one source.

    Every field gets the rank of its narrowest type; a column's type is the
    widest rank among its fields, found by one aggregate pass.  A column
    without any present field is 'string'.
    """
    n = len(header)
    rows = (lines.where(F.col("kind") == "data").select(_once(split_fields(F.col("text"))).alias("fields"))
            .where(F.size("fields") == n))
    texts = rows.select(_once(F.transform("fields", lambda f: null_if_token(unquote(f, True), token))).alias("texts"))
    ranks = texts.select(_once(F.transform("texts", _type_rank)).alias("ranks"))
    stats = ranks.agg(*[F.max(F.get("ranks", F.lit(i))).alias(f"r{i}") for i in range(n)])
    names = F.array(*[F.lit(t) for t in _TYPE_RANKS])

    def kind(i: int) -> Column:
        return F.coalesce(F.get(names, F.col(f"r{i}")), F.lit("string"))

    per_column = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
                                    kind(i).alias("inferred_type"))
                           for i, name in enumerate(header)])
    return stats.select(F.lit(source).alias("source"), F.inline(per_column))


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types of each delivered CSV source, inferred from header and values; none for a source without files."""
    lines = stored.landing_lines(spark, data_dir)
    parts = []
    for source, where, token in CSV_SOURCES:
        chosen = (spread(file_lines(lines, path_prefix=where)) if where.endswith("/")
                  else file_lines(lines, path=where))
        header_text = (chosen.where(F.col("kind") == "header")
                       .select(F.transform(split_fields(F.col("text")), lambda f: unquote(f, True)).alias("h"))
                       .orderBy(F.col("h")).limit(1).collect())
        if not header_text:
            continue
        parts.append(infer_column_types(chosen, source, list(header_text[0]["h"]), token))
    out = spark.createDataFrame([], "source string, position int, column_name string, inferred_type string")
    for part in parts:
        out = out.unionByName(part)
    return out


# --------------------------------------------------------------------------- SQL statements
# The same parsing rules in plain SQL over a ``landing_lines`` table.  Fields are
# found by a tokenising pattern (a run of characters other than commas and
# quotes, or a quoted stretch) rather than by splitting, which makes them an
# independent statement of the rules for the tests.

def _sql_fields(text: str, unescape: bool) -> str:
    f = "CASE WHEN regexp_matches(f, '^\"(.*)\"$') THEN regexp_extract(f, '^\"(.*)\"$', 1) ELSE f END"
    if unescape:
        f = f"replace({f}, '\"\"', '\"')"
    return (f"list_transform(regexp_extract_all(',' || {text}, "
            f"',((?:[^,\"]|\"[^\"]*\"|\"[^\"]*$)*)', 1), lambda f: {f})")


def _sql_int_ok(f: str) -> str:
    return f"(regexp_matches({f}, '^-?[0-9]+$') AND TRY_CAST({f} AS INTEGER) IS NOT NULL)"


def _sql_int(f: str) -> str:
    return f"CASE WHEN {_sql_int_ok(f)} THEN CAST({f} AS INTEGER) END"


_FLIGHT_LINES_SQL = f"""
WITH l AS (
  SELECT path, line_no, value, regexp_replace(value, chr(13) || '$', '') AS text
  FROM landing_lines WHERE starts_with(path, '{FLIGHT_PREFIX}')
), d AS (
  SELECT path, line_no, value, {_sql_fields('text', False)} AS fields
  FROM l WHERE line_no <> 1 AND trim(text) <> ''
), c AS (
  SELECT *, len(fields) = {len(ONTIME_COLUMNS)} AS count_ok,
         coalesce({', '.join(f"CASE WHEN fields[{i + 1}] <> 'NA' AND NOT {_sql_int_ok(f'fields[{i + 1}]')} THEN '{n}' END" for i, n in _INT_POSITIONS)}) AS first_bad
  FROM d
)
"""

_SQL_TYPED = ", ".join(
    (f"{_sql_int(f'fields[{i + 1}]')} AS {n}" if k == "int"
     else f"CASE WHEN fields[{i + 1}] <> 'NA' THEN fields[{i + 1}] END AS {n}")
    for i, (n, k) in enumerate(ONTIME_COLUMNS))

LOAD_FLIGHTS_TABLE_SQL = _FLIGHT_LINES_SQL + f"""
SELECT {_SQL_TYPED}, path AS source_path, line_no AS source_line
FROM c WHERE count_ok AND first_bad IS NULL
"""

QUARANTINE_FLIGHT_LINES_SQL = _FLIGHT_LINES_SQL + """
SELECT path, line_no, value,
       CASE WHEN NOT count_ok THEN 'field_count' ELSE 'bad_integer' END AS reason,
       CASE WHEN count_ok THEN first_bad END AS bad_column
FROM c WHERE NOT count_ok OR first_bad IS NOT NULL
"""

LENIENT_FLIGHT_PARSE_SQL = _FLIGHT_LINES_SQL + f"""
SELECT {_SQL_TYPED}, path AS source_path, line_no AS source_line FROM c WHERE count_ok
"""

LATE_DELIVERED_ROWS_SQL = _FLIGHT_LINES_SQL + f"""
, v AS (SELECT {_SQL_TYPED}, path, line_no,
               CAST(regexp_extract(path, '/m([0-9]+)', 1) AS INTEGER) AS delivery_month
        FROM c WHERE count_ok AND first_bad IS NULL)
SELECT path, line_no, delivery_month, Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest
FROM v WHERE Month < delivery_month
"""

DELIVERY_FILE_SUMMARY_SQL = _FLIGHT_LINES_SQL + f"""
, v AS (SELECT path, line_no, count_ok AND first_bad IS NULL AS ok,
               count_ok AND first_bad IS NULL
               AND {_sql_int('fields[2]')} < CAST(regexp_extract(path, '/m([0-9]+)', 1) AS INTEGER) AS late
        FROM c)
SELECT l.path, CAST(regexp_extract(l.path, '/m([0-9]+)', 1) AS INTEGER) AS delivery_month,
       count(*) AS n_lines, count(*) FILTER (WHERE v.ok) AS n_valid,
       count(*) FILTER (WHERE NOT v.ok) AS n_invalid, count(*) FILTER (WHERE v.late) AS n_late,
       bool_or(suffix(l.value, chr(13))) AS crlf
FROM l LEFT JOIN v ON v.path = l.path AND v.line_no = l.line_no
GROUP BY l.path
"""


def _dimension_sql(path: str, columns: list[tuple[str, str]]) -> str:
    cols = ", ".join(
        (f"TRY_CAST(fields[{i + 1}] AS DOUBLE) AS {n}" if k == "double" else f"fields[{i + 1}] AS {n}")
        for i, (n, k) in enumerate(columns))
    return f"""
WITH d AS (
  SELECT list_transform({_sql_fields("regexp_replace(value, chr(13) || '$', '')", True)},
                        lambda x: CASE WHEN x = '' THEN NULL ELSE x END) AS fields
  FROM landing_lines WHERE path = '{path}' AND line_no <> 1
)
SELECT {cols} FROM d WHERE len(fields) = {len(columns)}
"""


LOAD_AIRPORTS_TABLE_SQL = _dimension_sql(AIRPORTS_FILE, AIRPORT_COLUMNS)
LOAD_CARRIERS_TABLE_SQL = _dimension_sql(CARRIERS_FILE, [("Code", "string"), ("Description", "string")])

LOAD_WAREHOUSE_SQL = f"""
SELECT 'flights_raw' AS table_name, count(*) AS row_count FROM ({LOAD_FLIGHTS_TABLE_SQL})
UNION ALL SELECT 'airports', count(*) FROM ({LOAD_AIRPORTS_TABLE_SQL})
UNION ALL SELECT 'carriers', count(*) FROM ({LOAD_CARRIERS_TABLE_SQL})
"""
