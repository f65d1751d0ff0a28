"""Writing warehouse tables.

Tables are written as Parquet folders.  ``partitioned`` derives a partition
column (month or year of a date) so readers that filter on it skip whole
folders; ``clustered`` range-partitions by the table's keys and sorts within
files so Parquet min/max statistics let readers skip row groups.

Every writer creates a new folder and fails if the path exists: it never
deletes what is already at a path it was given.  A table is replaced by
writing its new version to a new folder (each refresh writes its own), which
also keeps a plan from overwriting the files it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_start(date: Column, grain: str) -> Column:
    """First day of the month or year of ``date``."""
    if grain not in ("month", "year"):
        raise ValueError("grain must be 'month' or 'year'")
    return F.trunc(date, grain)


def partitioned_layout(
    df: DataFrame, partition_col: str, value: Column, cluster_by: Sequence[str] = (), laid_out: bool = False
) -> DataFrame:
    """``df`` with the partition column, range-partitioned and sorted by (partition value, ``cluster_by``)."""
    keys = [partition_col, *cluster_by]
    out = df.withColumn(partition_col, value)
    if not laid_out:
        out = out.repartitionByRange(*keys)
    return out.sortWithinPartitions(*keys)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    value: Column,
    cluster_by: Sequence[str] = (),
    mode: str = "errorifexists",
    laid_out: bool = False,
) -> None:
    """Write ``df`` with a derived partition column, one folder per value.

    Rows are range-partitioned by (partition value, ``cluster_by``) and
    sorted the same way: a large partition value (a busy month) is split
    over many tasks, each writing one file of a contiguous key range, and
    each task writes into only one or two folders.  Hash-partitioning by the
    partition value alone would send a whole month to one task.  Pass
    ``laid_out=True`` when ``df`` is read from files already partitioned and
    clustered this way: they are rewritten without a shuffle.
    """
    # With ``laid_out`` the input is read from files already written this way
    # (one partition value and key range per file): no shuffle, only a local sort.
    out = partitioned_layout(df, partition_col, value, cluster_by, laid_out)
    out.write.mode(mode).partitionBy(partition_col).parquet(path)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], mode: str = "errorifexists") -> None:
    """Write ``df`` range-partitioned and sorted by ``keys`` (1 to 3 columns)."""
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode(mode).parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Write the whole new version of a table that keeps no history (a dimension) to a new folder."""
    df.write.parquet(path)
