"""Scope filters: restrict any table to a league, season or team.

Equality on ids keeps the predicates simple enough to reach the Parquet scan
and, on tables partitioned by season, to prune partitions. Team names match
case-insensitively and ignore surrounding blanks, as names are landed with
stray white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_scope(df: DataFrame, league_id: int | None = None, season_id: int | None = None,
                 team_name: str | None = None, team_col: str = "team_name") -> DataFrame:
    """Rows of one league, season and/or team; an argument left as None does not filter."""
    if league_id is not None:
        df = df.filter(F.col("league_id") == F.lit(league_id))
    if season_id is not None:
        df = df.filter(F.col("season_id") == F.lit(season_id))
    if team_name is not None:
        df = df.filter(F.lower(F.trim(F.col(team_col))) == F.lit(team_name.strip().lower()))
    return df
