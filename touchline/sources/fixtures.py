"""Current-fetch selection and side resolution for fixture payloads.

A fixture is fetched many times (before kick-off, at half time, after the
end, weeks later). The newest ``fetched_at`` is the truth; identical
redeliveries count once and, among distinct rows fetched at the same instant,
the greatest status wins. Selection is a per-key top-1: Spark plans
``row_number() == 1`` as a WindowGroupLimit, which trims each partition before
the shuffle, so only a handful of rows per fixture cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NOT_PLAYED = ("NS", "POSTP", "CANC", "TBA", "DELAYED")


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order`` (a top-1 per group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def current_fixtures(fixtures: DataFrame) -> DataFrame:
    """One row per fixture_id: latest fetched_at, then greatest status."""
    return latest_per_key(fixtures, ["fixture_id"],
                          [F.col("fetched_at").desc_nulls_last(), F.col("status").desc_nulls_last()])


def home_side(participants: str | Column = "participants") -> Column:
    """First participant whose location is 'home' (null if none)."""
    return F.try_element_at(F.filter(participants, lambda p: p["location"] == "home"), F.lit(1))


def away_side(participants: str | Column = "participants") -> Column:
    """First participant not marked home; a null location counts as away."""
    return F.try_element_at(
        F.filter(participants, lambda p: ~F.coalesce(p["location"] == "home", F.lit(False))), F.lit(1))


def with_sides(df: DataFrame) -> DataFrame:
    """Add home/away struct columns ``_home`` and ``_away`` resolved from participants."""
    return df.withColumn("_home", home_side()).withColumn("_away", away_side())


def played_score(side: Column, status: Column) -> Column:
    """A side's goals, null when the fixture was not played."""
    return F.when(~status.isin(*NOT_PLAYED), side["goals"])


def fixture_sides(fixtures: DataFrame, current: bool = False) -> DataFrame:
    """Current fixtures with flat home/away ids, names and scores (``current``: input is already current)."""
    cur = with_sides(fixtures if current else current_fixtures(fixtures))
    return cur.select(
        "*",
        F.col("_home.id").alias("home_team_id"), F.col("_home.name").alias("home_team"),
        played_score(F.col("_home"), F.col("status")).alias("home_score"),
        F.col("_away.id").alias("away_team_id"), F.col("_away.name").alias("away_team"),
        played_score(F.col("_away"), F.col("status")).alias("away_score"),
    ).drop("_home", "_away")


def finished_fixtures(fixtures: DataFrame) -> DataFrame:
    """Current fixtures with status FT, both sides present and both goals known."""
    sides = fixture_sides(fixtures)
    return sides.filter((F.col("status") == "FT") & F.col("home_team_id").isNotNull()
                        & F.col("away_team_id").isNotNull()
                        & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
