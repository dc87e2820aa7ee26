"""Weighted team strength and its min-max normalisation.

Strength of a team on a date weighs its season-to-date goals average (1.0),
goals conceded average (-0.8) and win percentage (1.2), summed over the
locations all, home and away. Normalisation uses the global minimum and
maximum, obtained as one scalar subquery so no cross join or global window is
needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRENGTH_WEIGHTS = {"Goals_average": 1.0, "Goals Conceded_average": -0.8, "Team Wins_percentage": 1.2}
STRENGTH_LOCATIONS = ["all", "home", "away"]


def strength_rows(stats: DataFrame) -> DataFrame:
    """Distinct dated rows of the statistics that make up strength, dealt out by team and date, so that ``team_strength`` need not move them again."""
    dated = stats.filter(F.col("match_date").isNotNull() & F.col("statistic_type").isin(*STRENGTH_WEIGHTS))
    return dated.repartition("team_id", "match_date").distinct()


def team_strength(stats: DataFrame, weights: dict[str, float] = STRENGTH_WEIGHTS,
                  keys: tuple[str, ...] = ("team_id", "match_date"), compat: bool = False,
                  also: tuple[Column, ...] = ()) -> DataFrame:
    """Per (team, date) weighted strength; null values add nothing.

    ``also`` holds further aggregates of the same rows, computed in the same pass.

    ``compat`` reproduces the older pipeline, whose join of form rows omitted
    the location: every row of a (team, date, statistic) group was counted
    once per row of that group, so with three locations the strength triples.
    """
    rows = stats.filter(F.col("match_date").isNotNull() & F.col("statistic_type").isin(*weights))
    weight = F.coalesce(*[F.when(F.col("statistic_type") == k, F.lit(v)) for k, v in weights.items()])
    term = F.when(F.col("statistic_location").isin(*STRENGTH_LOCATIONS),
                  weight * F.coalesce(F.col("value"), F.lit(0.0))).otherwise(F.lit(0.0))
    if not compat:
        return rows.groupBy(*keys).agg(F.sum(term).alias("strength"), *also)
    per_type = rows.groupBy(*keys, "statistic_type").agg((F.sum(term) * F.count(F.lit(1))).alias("_s"))
    return per_type.groupBy(*keys).agg(F.sum("_s").alias("strength"))


def minmax_normalize(df: DataFrame, col: str, out: str) -> DataFrame:
    """(x - min) / (max - min) over the whole frame; 0.5 when min equals max.

    Minimum and maximum come from one aggregate, read as a single scalar
    subquery holding both; it is bound once as a column, so the input is
    aggregated once however often the bounds are used.
    """
    bounds = df.agg(F.struct(F.min(col).alias("lo"), F.max(col).alias("hi"))).scalar()
    lo, hi = F.col("_bounds.lo"), F.col("_bounds.hi")
    return df.withColumn("_bounds", bounds) \
        .withColumn(out, F.when(hi == lo, F.lit(0.5)).otherwise((F.col(col) - lo) / (hi - lo))).drop("_bounds")
