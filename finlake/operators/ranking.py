"""Ranking, latest-per-group and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def recency_rank(df: DataFrame, keys: Sequence[str], date: str, name: str = "recency_rank") -> DataFrame:
    """Number each key's rows by ``date``, 1 being the newest, with no gaps."""
    w = Window.partitionBy(*keys).orderBy(F.col(date).desc())
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group under ``order``.

    Spark plans ``row_number() = 1`` with a partial group limit before the
    shuffle, so each task sends at most one row per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str | None = None) -> DataFrame:
    """The first ``k`` rows under ``order`` (a global top-k; ``k`` bounds the result).

    Spark plans it as a take-ordered: each task keeps its own best ``k`` and
    only those reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    if rank_name is None:
        return top
    # At most k rows remain, so numbering them in one group is bounded by k.
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
