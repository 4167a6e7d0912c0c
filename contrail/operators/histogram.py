"""Equal-width histograms computed as Spark aggregates.

Values are binned with exact arithmetic: bin ``i`` of ``n`` over [lo, hi]
holds ``lo + (i-1)w <= v < lo + i*w`` with ``w = (hi - lo) / n``, and the last
bin also holds ``hi``.  The bin number is ``floor((v - lo) * n / (hi - lo)) + 1``
evaluated in decimal arithmetic, so a value on an edge is never pushed into
the neighbouring bin by floating-point rounding.  Empty bins appear with a
count of zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXACT = "decimal(38,12)"
_DIFFERENCE = "decimal(26,9)"


def bin_number(value: Column, lo: float, hi: float, bins: int) -> Column:
    """The 1-based bin of ``value`` among ``bins`` equal bins over [lo, hi].

    Values outside [lo, hi] and nulls give null.
    """
    v = value.cast(_EXACT)
    lo_d, hi_d = F.lit(str(lo)).cast(_EXACT), F.lit(str(hi)).cast(_EXACT)
    # Integral division is exact; a decimal quotient would be rounded before its floor.
    above, width = (v - lo_d).cast(_DIFFERENCE), (hi_d - lo_d).cast(_DIFFERENCE)
    raw = F.call_function("div", above * F.lit(bins), width).cast("int") + 1
    inside = value.isNotNull() & (v >= lo_d) & (v <= hi_d)
    return F.when(inside, F.least(raw, F.lit(bins)))


def value_range(values: DataFrame, column: str) -> tuple[float, float] | None:
    """Minimum and maximum of a column (one small aggregate), None when empty.

    Equal bounds are widened by 0.5 each way, as NumPy does.
    """
    row = values.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    lo, hi = float(row["lo"]), float(row["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi


def histogram(values: DataFrame, column: str, bins: int, lo: float, hi: float,
              series: str | None = None, series_names: list[str] | None = None) -> DataFrame:
    """Counts per bin, empty bins included.

    With ``series``, counts are kept apart per value of that column and the
    grid of bins is repeated for each name in ``series_names``.
    """
    keys = [series] if series else []
    binned = values.select(*keys, bin_number(F.col(column), lo, hi, bins).alias("bin"))
    counts = binned.where(F.col("bin").isNotNull()).groupBy(*keys, "bin").agg(
        F.count(F.lit(1)).alias("n"))
    grid = values.sparkSession.range(1).select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    if series:
        names = F.explode(F.array(*[F.lit(s) for s in series_names or []])).alias(series)
        grid = grid.select(names, "bin")
    out = grid.join(counts, keys + ["bin"], "left")
    return out.select(*keys, "bin", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def with_edges(hist: DataFrame, bins: int, lo: float, hi: float) -> DataFrame:
    """Add each bin's lower and upper edge as doubles."""
    width = (hi - lo) / bins
    lower = F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
    upper = F.lit(lo) + F.col("bin") * F.lit(width)
    return hist.select("bin", lower.alias("lower"), upper.alias("upper"), "n")
