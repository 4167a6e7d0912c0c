"""Row sampling whose choice depends on the rows alone, not on how the input is split.

``bernoulli`` counts the copies of every distinct record and decides for each copy by a hash of
the seed, the record and the number of the copy, so the kept copies of a record are
binomially distributed.  ``keyed`` decides by a hash of the seed and one key column, which
keeps or drops all rows of a key together and can be repeated by any engine with MD5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Copies of one record that are decided together; records with more are dealt out over tasks.
COPIES = 4096


def bernoulli(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction`` (no replacement).

    Equal rows and an equal seed give an equal sample.  Maps cannot be compared, so
    they are not allowed in the columns.
    """
    # Positions instead of names, so that no column of the input can clash.
    names = [f"c{i}" for i in range(len(df.columns))]
    columns = [F.col(n) for n in names]
    copies = df.toDF(*names).groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
    blocks = copies.withColumn("block", F.explode(F.expr(f"sequence(0, (n - 1) div {COPIES})")))
    record = F.xxhash64(F.lit(seed), *[c.isNull() for c in columns], *columns)
    # A block has at most COPIES rows, so a record with very many copies fills many tasks.
    blocks = blocks.withColumn("record", record).repartition("record", "block")
    numbers = F.sequence(F.col("block") * COPIES, F.least(F.col("n"), (F.col("block") + 1) * COPIES) - 1)
    kept = F.filter(numbers, lambda i: F.pmod(F.xxhash64("record", i), F.lit(2 ** 32)) < F.lit(int(fraction * 2 ** 32)))
    return blocks.select(*columns, F.explode(kept)).select(*columns).toDF(*df.columns)


def keyed_draw(seed: int, key: Column) -> Column:
    """A number in [0, 2^32) from the first 8 hex digits of md5('seed|key')."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Keep the rows whose keyed draw is below ``fraction * 2^32``."""
    return df.where(keyed_draw(seed, F.col(key)) < F.lit(int(fraction * 2 ** 32)))
