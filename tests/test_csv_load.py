import os
import tempfile
import uuid

import pytest

from contrail.plans.csv_load import CsvSource, load_csv_folders
from contrail.sinks.tables import save_table
from contrail.sources import stored


def _database():
    return f"csv_load_{uuid.uuid4().hex[:8]}"


def test_folders_become_tables(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="csv-load-")
    flights, carriers = stored.ontime(spark, small_dir), stored.carriers(spark, small_dir)
    flights.write.option("header", True).option("nullValue", "NA").option("escape", '"') \
        .option("compression", "bzip2").csv(f"{folder}/flights")
    os.makedirs(f"{folder}/carriers")
    # Made-up carriers: NA is a code here, and one line has too many fields.
    with open(f"{folder}/carriers/a.csv", "w", encoding="utf-8") as file:
        file.write('Code,Description\nNA,"North, Air"\nXX,Ex,extra\nYY,\n')
    db = _database()
    counts = load_csv_folders(spark, [
        CsvSource("flights", f"{folder}/flights", flights.schema, ("Month", "DayofMonth"), "NA"),
        CsvSource("carriers", f"{folder}/carriers", carriers.schema, ("Code",), files=1)], db)
    assert {r.table_name: r.row_count for r in counts.collect()} == {
        "flights": flights.count(), "flights_quarantine": 0, "carriers": 2, "carriers_quarantine": 1}
    assert sorted(map(tuple, spark.table(f"{db}.flights").collect()), key=repr) == sorted(map(tuple, flights.collect()), key=repr)
    assert sorted(map(tuple, spark.table(f"{db}.carriers").collect())) == [("NA", "North, Air"), ("YY", None)]
    refused = spark.table(f"{db}.carriers_quarantine").first()
    assert refused.refused_line == "XX,Ex,extra" and refused.file_path.endswith("a.csv")


def test_other_header_stops_the_load(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="csv-load-")
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as file:
        file.write("Description,Code\nNorth,NA\n")
    with pytest.raises(Exception, match="header"):
        load_csv_folders(spark, [CsvSource("carriers", folder, stored.SCHEMAS["carriers"], ("Code",))], _database())


def test_a_dominant_day_fills_several_sorted_files(spark):
    db = _database()
    spark.sql(f"CREATE DATABASE {db}")
    save_table(spark.range(4000).selectExpr("if(id < 3900, 5, id % 28) AS day", "id"), f"{db}.flights", "parquet", ["day"], 4)
    table = spark.table(f"{db}.flights").selectExpr("_metadata.file_path AS file", "day").collect()
    files = {f: [r.day for r in table if r.file == f] for f in {r.file for r in table}}
    assert len(files) == 4 and max(map(len, files.values())) < 2000
    assert all(days == sorted(days) for days in files.values())
