"""Ordered per-team windows: trailing means and latest rows.

Windows partition by team, statistic and location; series too long for one task are split
by month as well. Frames are bounded ROWS frames, which Spark evaluates in one
streaming pass per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES_ROWS = 5_000_000  # of one series that a single task sorts
SERIES_KEYS = ["team_id", "statistic_type", "statistic_location"]


def match_number(col: str = "match_id") -> Column:
    """Match ids are numeric text; order them as numbers."""
    return F.col(col).try_cast("bigint")


def series_order() -> list[Column]:
    """Row order within a statistic series: date, match number, value, then the remaining columns.

    Nulls sort first. Once identical rows are removed the order is total, so
    the trailing frames do not depend on how rows arrive.
    """
    return [F.col("match_date").asc(), match_number().asc_nulls_first(), F.col("match_id").asc(),
            F.col("value").asc_nulls_first(), F.col("is_home").asc_nulls_first(),
            F.col("season_name").asc_nulls_first(), F.col("team_name").asc_nulls_first()]


def compat_order(df: DataFrame) -> list[Column]:
    """Row order of the team-only form window: date, then the landing order ``seq`` if present,
    else the series order extended by statistic and location."""
    if "seq" in df.columns:
        return [F.col("match_date").asc(), F.col("seq").asc()]
    return series_order() + [F.col("statistic_type").asc(), F.col("statistic_location").asc()]


def with_trailing_mean(df: DataFrame, value: str, n: int, out: str, keys: list[str] = SERIES_KEYS,
                       order: list[Column] | None = None) -> DataFrame:
    """Distinct rows with ``out`` = mean of the non-null ``value`` in a row and the ``n - 1`` before it.

    Rows without a date get null and stay out of frames. A table with no more rows than one task may sort needs a
    plain window. In larger ones, series beyond that length are split by month. Each of their months hands its last
    ``n - 1`` values on, one small row a month, and the first rows of a month take from them what they lack;
    undated rows are dealt out at random. Identical rows are removed on the same partitioning, so the fact table
    is shuffled once.
    """
    order = order or series_order()
    if df.count() <= SERIES_ROWS:
        frame = Window.partitionBy(*keys).orderBy(*order).rowsBetween(1 - n, 0)
        dated = F.col("match_date").isNotNull()
        # Nulls sort first, so undated values must not enter the frames of the first dated rows.
        mean = F.avg(F.when(dated, F.col(value))).over(frame)
        return df.repartition(*keys).distinct().withColumn(out, F.when(dated, mean))
    dated = df.filter(F.col("match_date").isNotNull())
    long = dated.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > SERIES_ROWS).select(*keys, F.lit(True).alias("_long"))
    undated = F.when(F.col("match_date").isNull(), F.xxhash64(*df.columns))
    part = F.struct(*keys, F.when(F.col("_long"), F.date_trunc("month", "match_date")).alias("month"), undated.alias("undated"))
    # The hash is no more than a short sort prefix in front of the exact key.
    by = ["_hash", "_part"]
    # The part holds the keys, so they are not shuffled a second time beside it.
    rows = df.join(F.broadcast(long), keys, "left").withColumn("_part", part) \
        .select(*[c for c in df.columns if c not in keys], F.xxhash64("_part").alias("_hash"), "_part").repartition(*by).distinct()
    w = Window.partitionBy(*by).orderBy(*order)
    here = F.struct(F.col(value).alias("v"))
    rows = rows.select("*", F.row_number().over(w).alias("_place"), F.lead(F.lit(False), 1, True).over(w).alias("_last"),
                       *[F.lag(here, k).over(w).alias(f"_back{k}") for k in range(1, n)])

    months = Window.partitionBy(*[f"_part.{k}" for k in keys]).orderBy("_part.month").rowsBetween(min(1 - n, -1), -1)
    newest = F.array_compact(F.array(*[f"_back{k}" for k in range(n - 2, 0, -1)], here))
    handed = rows.filter(F.col("_last") & F.col("_part.month").isNotNull()).select(*by, newest.alias("_newest")) \
        .select(*by, F.flatten(F.collect_list("_newest").over(months)).alias("_before"))
    rows = rows.join(handed, by, "left")

    def back(k: int) -> Column:
        """Value ``k`` rows before: from this month, or from the end of what earlier months handed on."""
        earlier = F.get("_before", F.size("_before") - (k + 1 - F.col("_place")))
        return F.when(F.col("_place") > k, F.col(f"_back{k}.v")).otherwise(earlier["v"])
    frame = [back(k) for k in range(n - 1, 0, -1)] + [F.col(value)]
    total = sum((F.coalesce(v, F.lit(0.0)) for v in frame), F.lit(0.0))
    mean = F.try_divide(total, sum((v.isNotNull().cast("double") for v in frame), F.lit(0.0)))
    columns = [F.col(f"_part.{c}") if c in keys else F.col(c) for c in df.columns]
    return rows.withColumn(out, F.when(F.col("match_date").isNotNull(), mean)).select(*columns, out)
