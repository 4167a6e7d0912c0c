"""Column expressions shared by the flight reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_hour(hhmm: Column | str = "CRSDepTime") -> Column:
    """Scheduled hour of an ``hhmm`` time, rounded half up, as a double.

    Dividing by 100 turns the minutes into a fraction of the hour, so minutes
    00-49 stay in their hour and 50-59 move to the next: 2350 gives 24.0.
    """
    col = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    return F.round(col / F.lit(100), 0)


def operated(delay: str = "DepDelay", flag: str = "Cancelled") -> Column:
    """Flights that have a delay value and were not cancelled.

    A null flag makes the comparison null, which a filter treats as false.
    """
    return F.col(delay).isNotNull() & (F.col(flag) == F.lit(0))


def percent(part: Column, whole: Column) -> Column:
    """``(part / whole) * 100`` in that order, as a double (null when part is)."""
    return (part / whole) * F.lit(100)


def rate_columns(flag: str = "Cancelled") -> list[Column]:
    """Aggregates for a 0/1 flag: rows, flagged rows and the flagged share.

    Rows with a null flag count in ``nb_flights`` but not in ``nb_cancelled``;
    a group whose flags are all null has a null count and a null share.
    """
    nb_flights = F.count(F.lit(1))
    nb_cancelled = F.sum(F.col(flag)).cast("bigint")
    return [
        nb_flights.alias("nb_flights"),
        nb_cancelled.alias("nb_cancelled"),
        percent(nb_cancelled, nb_flights).alias("avg_cancel"),
    ]
