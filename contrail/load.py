"""Load one delivery into the warehouse: ``python -m contrail.load FLIGHTS AIRPORTS CARRIERS``.

Each argument is a folder of delivered text files, compressed or plain.  The three tables
are replaced together, or none of them if a header is wrong or a write fails.  Also runs under
``spark-submit``, whose master and settings it keeps.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from contrail.plans.file_load import load_line_files, warehouse_sources
from contrail.session import RECOMMENDED_CONF


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="contrail.load", description="Replace the warehouse tables with one delivery.")
    for name in ("flights", "airports", "carriers"):
        parser.add_argument(name, help=f"folder of delivered {name} files")
    parser.add_argument("--database", default="flights", help="database of the tables (default: flights)")
    chosen = parser.parse_args(arguments)
    builder = SparkSession.builder.appName("contrail-load").enableHiveSupport()
    for key, value in (RECOMMENDED_CONF | {"spark.ui.enabled": "false"}).items():
        builder = builder.config(key, value)
    sources = warehouse_sources(chosen.flights, chosen.airports, chosen.carriers)
    load_line_files(builder.getOrCreate(), sources, chosen.database).orderBy("table_name", "path").show(1000, truncate=False)


if __name__ == "__main__":
    main()
