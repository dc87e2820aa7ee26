"""Table profiles: numeric summaries, null counts, correlations, quantiles.

Wide tables are unpivoted to (column, value) first, so one grouped aggregate
computes every column's statistics in a single pass with partial aggregation;
the shuffle carries one small buffer per column per task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt_numeric(df: DataFrame, columns: list[str], name_col: str = "column_name",
                 value_col: str = "value") -> DataFrame:
    """Unpivot ``columns`` (cast to double) into (name, value) rows, keeping nulls."""
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot([], columns, name_col, value_col)


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column."""
    long = melt_numeric(df, columns).filter(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"),
        F.max("value").alias("max"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(stats, "column_name", "left")
    return out.select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).alias("count"), "mean", "std", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max")


def null_counts(df: DataFrame) -> DataFrame:
    """Null count of every column that has at least one null (one pass)."""
    counts = df.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], df.columns, "column_name", "nulls")
    return long.filter(F.col("nulls") > 0)


@dataclass
class PairMoments:
    """Moments of all column pairs over the rows that have both, as matrices that can be merged.

    Entry (i, j) of ``mean`` and ``spread`` (squared deviations) belongs to column i over the rows that column j has too.
    """

    n: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    common: np.ndarray

    @staticmethod
    def of(values: np.ndarray) -> PairMoments:
        """Moments of some rows (rows x columns, NaN for null)."""
        there = ~np.isnan(values)
        first = values[there.argmax(axis=0), np.arange(values.shape[1])]
        first = np.where(np.isnan(first), 0.0, first)
        # Differences to a value of the column keep sums small, and are exactly 0 in a constant column.
        x, m = np.where(there, values - first, 0.0), there.astype(float)
        n = m.T @ m
        total = x.T @ m
        mean = total / np.maximum(n, 1)
        return PairMoments(n, mean + first[:, None], (x * x).T @ m - total * mean, x.T @ x - total * mean.T)

    def __add__(self, other: PairMoments) -> PairMoments:
        """Chan, Golub and LeVeque (1979), for every pair at once."""
        n = self.n + other.n
        share = other.n / np.maximum(n, 1)
        apart = np.where((self.n > 0) & (other.n > 0), other.mean - self.mean, 0.0)
        weight = self.n * share
        mean = np.where(self.n > 0, self.mean + apart * share, other.mean)
        return PairMoments(n, mean, self.spread + other.spread + apart**2 * weight, self.common + other.common + apart * apart.T * weight)

    def flat(self) -> list[float]:
        return np.stack((self.n, self.mean, self.spread, self.common)).ravel().tolist()


def _merged(parts: Iterator[PairMoments]) -> PairMoments | None:
    first = next(parts, None)
    return first and functools.reduce(PairMoments.__add__, parts, first)


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    Each task turns its rows into a few small matrices, and one task merges these as they come. Null when
    fewer than two complete rows or either column is constant there. NaN counts as missing.
    """
    k = len(columns)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (PairMoments.of(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])) for batch in batches if batch.num_rows)
        total = _merged(parts)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.flat()], pa.list_(pa.float64()))], names=["moments"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (PairMoments(*np.reshape(row, (4, k, k))) for batch in batches for row in batch["moments"].to_pylist())
        total = _merged(rows) or PairMoments(*np.zeros((4, k, k)))
        scale = np.sqrt(total.spread * total.spread.T)
        known = (total.n > 1) & (scale > 0)
        corr = np.divide(total.common, scale, out=np.zeros((k, k)), where=known)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(columns, k)), pa.array(np.tile(columns, k)), pa.array(total.n.ravel().astype(np.int64)),
            pa.array(corr.ravel(), mask=~known.ravel())], names=["col_a", "col_b", "pairs", "corr"])

    own = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return own.mapInArrow(measured, "moments array<double>").repartition(1).mapInArrow(
        merged, "col_a string, col_b string, pairs long, corr double")


def approx_quartiles(df: DataFrame, key: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Exact non-null counts and approximate quartiles per group.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna sketch per group, so
    memory does not grow with the group; relative rank error is 1/accuracy.
    """
    return df.groupBy(key).agg(
        F.count(value).alias("count"),
        F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select(key, "count", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
             F.col("_q")[2].alias("q75"))
