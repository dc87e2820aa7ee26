"""Top-k per group and ranked reports.

``row_number() <= k`` over a partitioned window is planned by Spark as a
WindowGroupLimit: each map task keeps at most k rows per group before the
shuffle, so even a group holding a third of the data ships only k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each ``keys`` group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def ranked_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k with a 1-based rank column.

    The limit runs as TakeOrderedAndProject (a per-partition heap, then a
    k-row merge); the rank is numbered over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    # A constant partition key keeps the window explicit; it only sees k rows.
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
