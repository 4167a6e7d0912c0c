"""Join helpers for dimension tables.

Spark chooses the join by the size of a dimension in bytes: it broadcasts one below
its threshold and shuffles a larger one, where adaptive execution can still switch
strategy or split a skewed partition at runtime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_per_key(df: DataFrame, key: str, value: str, key_alias: str | None = None,
                  value_alias: str | None = None) -> DataFrame:
    """One row per key with the least value (by code point) among its rows.

    This makes a dimension with repeated keys safe to join: no fact row is
    multiplied, and the choice among duplicates is deterministic.
    """
    return (df.groupBy(F.col(key).alias(key_alias or key))
              .agg(F.min(value).alias(value_alias or value)))


def attach_name(facts: DataFrame, names: DataFrame, fact_key: str | object,
                name_key: str, name_col: str, alias: str) -> DataFrame:
    """Left-join a unique-key name table onto facts; misses give null."""
    right = names.select(F.col(name_key).alias(f"__{alias}_key"),
                         F.col(name_col).alias(alias))
    left_key = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    joined = facts.join(right, left_key == F.col(f"__{alias}_key"), "left")
    return joined.drop(f"__{alias}_key")
