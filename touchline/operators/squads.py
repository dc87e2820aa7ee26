"""Squad-level aggregates of player-season rows.

All operators take player-season rows (one per player, team and season) and
aggregate to the team-season grain with a single hash aggregate each; partial
aggregation runs before the shuffle. Top-five sums use a partial
WindowGroupLimit so a huge squad never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.players import with_player_rates
from touchline.functions.text import start_year
from touchline.operators.topk import top_k_per_group

TEAM_SEASON = ["team_id", "season_name"]


def squad_totals(players: DataFrame, keys: list[str] = TEAM_SEASON) -> DataFrame:
    """Squad size, summed measures, key players, efficiency, experience, weighted contributions."""
    rated = with_player_rates(players)
    m = F.coalesce(F.col("minutes_played"), F.lit(0))
    minutes_sum = F.sum(m)
    return rated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("player_count"),
        F.sum(F.coalesce(F.col("appearances"), F.lit(0))).alias("total_appearances"),
        minutes_sum.alias("total_minutes"),
        F.sum(F.coalesce(F.col("goals"), F.lit(0))).alias("total_goals"),
        F.sum(F.coalesce(F.col("assists"), F.lit(0))).alias("total_assists"),
        F.sum("contributions").alias("total_contributions"),
        F.sum("key_player").cast("bigint").alias("key_players"),
        F.avg("efficiency").alias("avg_efficiency"),
        (minutes_sum / 1000.0).alias("experience"),
        (F.sum("key_player") / F.count(F.lit(1))).alias("key_player_ratio"),
        F.try_divide(F.sum(F.col("contributions_per_90") * m), minutes_sum.cast("double"))
         .alias("weighted_contributions"),
    )


def top_n_sum(df: DataFrame, keys: list[str], value: str, n: int, alias: str) -> DataFrame:
    """Sum of the ``n`` largest non-null ``value`` per group."""
    top = top_k_per_group(df.filter(F.col(value).isNotNull()), keys,
                          [F.col(value).desc()], n)
    return top.groupBy(*keys).agg(F.sum(value).alias(alias))


def squad_profile(players: DataFrame, keys: list[str] = TEAM_SEASON, top_n: int = 5) -> DataFrame:
    """Sizes, goal and assist means and maxima, top-n sums, minutes mean and deviation."""
    base = players.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_players"),
        F.count_if(F.col("appearances") >= 5).alias("players_min_5_appearances"),
        F.avg("goals").alias("avg_player_goals"),
        F.max("goals").alias("max_player_goals"),
        F.avg("assists").alias("avg_player_assists"),
        F.max("assists").alias("max_player_assists"),
        F.avg("minutes_played").alias("avg_minutes_played"),
        F.stddev_samp("minutes_played").alias("minutes_played_variation"),
    )
    contrib = players.withColumn("_contribution", F.col("goals") + F.col("assists"))
    goals_top = top_n_sum(players, keys, "goals", top_n, "total_goals_top5")
    contrib_top = top_n_sum(contrib, keys, "_contribution", top_n, "goal_contribution_top5")
    out = (base.join(goals_top, keys, "left").join(contrib_top, keys, "left")
           .withColumn("player_continuity", F.lit(1.0)))
    return out.select(*keys, "total_players", "players_min_5_appearances", "avg_player_goals",
                      "max_player_goals", "total_goals_top5", "avg_player_assists", "max_player_assists",
                      "goal_contribution_top5", "avg_minutes_played", "minutes_played_variation",
                      "player_continuity")


def season_order(players: DataFrame, season_col: str = "season_name") -> DataFrame:
    """Distinct seasons with their previous season by start year (one row per season)."""
    seasons = players.select(season_col).distinct().withColumn("_start", start_year(season_col))
    # Ordered over the distinct seasons only: a handful of rows, never the fact table.
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("_start").asc_nulls_first(), F.col(season_col))
    return seasons.withColumn("prev_season", F.lag(season_col).over(w)).drop("_start")


def player_retention(players: DataFrame) -> DataFrame:
    """Share of the previous season's squad retained, and of its goal contributions.

    The previous season is the one just before in the global start-year order
    of seasons present. Written as a union of current and previous-season
    squad rows followed by two aggregations, so no row-by-row lookups or
    self-joins of the player table are needed.
    """
    order = season_order(players)
    per_player = players.groupBy("team_id", "season_name", "player_id").agg(
        F.sum(F.coalesce(F.col("goals"), F.lit(0)) + F.coalesce(F.col("assists"), F.lit(0)))
         .alias("_contrib"))
    nxt = order.filter(F.col("prev_season").isNotNull()) \
        .select(F.col("prev_season").alias("season_name"), F.col("season_name").alias("_next"))
    prev_rows = per_player.join(nxt, "season_name").select(
        "team_id", F.col("_next").alias("season_name"), "player_id",
        F.lit(1).alias("_in_prev"), F.lit(0).alias("_in_cur"), "_contrib")
    cur_rows = per_player.select("team_id", "season_name", "player_id", F.lit(0).alias("_in_prev"),
                                 F.lit(1).alias("_in_cur"), F.lit(0).cast("bigint").alias("_contrib"))
    both = prev_rows.unionByName(cur_rows).groupBy("team_id", "season_name", "player_id").agg(
        F.max("_in_prev").alias("in_prev"), F.max("_in_cur").alias("in_cur"),
        F.sum("_contrib").alias("prev_contrib"))
    agg = both.groupBy("team_id", "season_name").agg(
        F.max("in_cur").alias("_has_cur"),
        F.sum("in_prev").alias("_prev_n"),
        F.sum(F.col("in_prev") * F.col("in_cur")).alias("_kept_n"),
        F.sum(F.when(F.col("in_prev") == 1, F.col("prev_contrib"))).alias("_prev_c"),
        F.sum(F.when((F.col("in_prev") == 1) & (F.col("in_cur") == 1), F.col("prev_contrib")))
         .alias("_kept_c"),
    ).filter(F.col("_has_cur") == 1)
    return agg.select(
        "team_id", "season_name",
        F.when(F.col("_prev_n") > 0, F.col("_kept_n") / F.col("_prev_n")).otherwise(F.lit(0.0))
         .alias("player_retention_rate"),
        F.when(F.coalesce(F.col("_prev_c"), F.lit(0)) > 0,
               F.coalesce(F.col("_kept_c"), F.lit(0)) / F.col("_prev_c")).otherwise(F.lit(0.0))
         .alias("retained_goal_contribution"),
    )


def most_frequent(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Most frequent non-null ``value`` per group, ties to the smallest."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).count()
    best = top_k_per_group(counts, keys, [F.col("count").desc(), F.col(value).asc()], 1)
    return best.select(*keys, F.col(value).alias(alias))
