"""Word and size expressions made of built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Runs of anything but ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: Runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words(text: Column) -> Column:
    """The alphanumeric words of ``text`` in order, case kept; null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(ALPHANUMERIC_WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """The number of white-space separated words; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SPACED_WORD)).cast("long")


def broadcast_up_to(table: DataFrame, rows: int) -> DataFrame:
    """``table`` with a broadcast hint if it has at most ``rows`` rows; else joins shuffle it."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``table`` has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
