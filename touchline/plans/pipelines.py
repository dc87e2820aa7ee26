"""Composed runs: the engineered dataset, the squad feature table and the exploration report.

Each run is one lazy chain of the library's operators that ends in written
tables. Outputs are written with overwrite semantics and read back, so a
rerun replaces the previous result and a later job never recomputes the
feature plan.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import calendar as cal
from touchline.functions.text import season_key
from touchline.operators import squads
from touchline.operators.asof import nearest_asof
from touchline.operators.strength import minmax_normalize, strength_rows, team_strength
from touchline.operators.windows import with_trailing_mean
from touchline.plans.fixtures import match_outcome_of, opponents_of
from touchline.plans.team_stats import BUILD_MODEL_FEATURES_SQL, FORM_STATISTICS, build_model_features
from touchline.session import output_path
from touchline.sources.player_files import read_player_files
from touchline.sources.tables import read_table
from touchline.sources.writers import read_back

SQUAD_COLUMNS = ["player_count", "experience", "key_players", "key_player_ratio", "avg_efficiency",
                 "weighted_contributions", "total_contributions"]


def engineered_dataset_of(stats: DataFrame, fixtures: DataFrame, players: DataFrame | None = None,
                          form_n: int = 3) -> DataFrame:
    """The long statistics table with every feature family attached.

    * form: trailing ``form_n``-row mean of goals, conceded and win rate per
      team, statistic and location;
    * strength: the team's weighted strength on the match date and its
      min-max normalised form;
    * opponent: the other side of the match's current fixture, and the
      opponent's normalised strength at the nearest date (earlier on ties);
    * calendar: weekday, month, weekend flag and tournament half;
    * outcome: 2 win, 1 draw, 0 loss of the team in a finished fixture;
    * squad: the team's squad totals of the season (when ``players`` is given).

    Identical statistics rows count once. Everything but the form belongs to a
    team's side of a match, of which there are far fewer than statistics rows:
    it is put together there and joined to the long table once.
    """
    rows = with_trailing_mean(stats, "value", form_n, "_form")
    rows = rows.withColumn("form_value", F.when(F.col("statistic_type").isin(*FORM_STATISTICS), F.col("_form"))).drop("_form")

    # Strength has its own narrow scan: its filter reaches the Parquet reader.
    strength = minmax_normalize(team_strength(strength_rows(stats)), "strength", "strength_norm")
    keys = ["match_id", "team_id", "is_home", "match_date", "season_name"]
    sides = nearest_asof(opponents_of(stats.select(*keys).distinct(), fixtures),
                         strength.select(F.col("team_id").alias("opponent_id"), "match_date", "strength_norm"),
                         "opponent_id", "match_date", "strength_norm", "opponent_strength")
    sides = sides.join(strength, ["team_id", "match_date"], "left")
    outcome = match_outcome_of(fixtures).select(F.col("fixture_id").cast("string").alias("match_id"), "team_id",
                                                F.col("outcome").alias("match_outcome"))
    sides = sides.join(outcome, ["match_id", "team_id"], "left")
    if players is not None:
        totals = squads.squad_totals(players.distinct()).select("team_id", season_key("season_name").alias("_season"), *SQUAD_COLUMNS)
        sides = sides.withColumn("_season", season_key("season_name")).join(totals, ["team_id", "_season"], "left").drop("_season")

    # Undated rows and rows without a home flag have an opponent too, so nulls match.
    sides = sides.withColumnsRenamed({k: f"_{k}" for k in keys})
    same_side = functools.reduce(lambda a, b: a & b, [rows[k].eqNullSafe(sides[f"_{k}"]) for k in keys])
    m = F.col("match_date")
    return rows.join(sides, same_side, "left").drop(*[f"_{k}" for k in keys]).select(
        "*", cal.weekday(m).alias("weekday"), F.month(m).cast("int").alias("month"),
        cal.is_weekend(m).alias("is_weekend"), cal.tournament(m).alias("tournament"),
        F.coalesce(F.col("is_home"), F.lit(False)).cast("int").alias("home_advantage"))


def build_engineered_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             with_squads: bool = True) -> DataFrame:
    """Write the engineered long table (overwriting), partitioned by season, and return it read back."""
    stats = read_table(spark, data_dir, "team_match_stats")
    players = read_table(spark, data_dir, "player_seasons") if with_squads else None
    out = engineered_dataset_of(stats, read_table(spark, data_dir, "fixtures"), players)
    path = output_path(spark, out_dir, "engineered")
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("season_name").parquet(path)
    return read_back(spark, path, out.schema)


def squad_features_of(players: DataFrame) -> DataFrame:
    """Squad profile plus retention per team and season, with the team's most frequent name.

    Identical rows count once. All three parts aggregate on (team, season),
    so the joins between them reuse one hash partitioning.
    """
    d = players.distinct()
    keys = squads.TEAM_SEASON
    profile = squads.squad_profile(d).select(*keys, "total_players", "avg_player_goals", "total_goals_top5",
                                             "goal_contribution_top5", "minutes_played_variation")
    retention = squads.player_retention(d)
    names = squads.most_frequent(d, keys, "team_name", "team_name")
    out = profile.join(names, keys, "left").join(retention, keys, "left")
    return out.select(*keys, "team_name", "total_players", "avg_player_goals", "total_goals_top5",
                      "goal_contribution_top5", "minutes_played_variation", "player_retention_rate",
                      "retained_goal_contribution")


def _squad_features_sql() -> str:
    from touchline.plans.players import PLAYER_RETENTION_SQL, SQUAD_PROFILE_SQL
    return f"""
WITH p AS ({SQUAD_PROFILE_SQL}),
r AS ({PLAYER_RETENTION_SQL}),
n AS (SELECT team_id, season_name, team_name FROM (
        SELECT team_id, season_name, team_name,
               row_number() OVER (PARTITION BY team_id, season_name ORDER BY count(*) DESC, team_name) AS rn
        FROM (SELECT DISTINCT * FROM player_seasons) WHERE team_name IS NOT NULL
        GROUP BY team_id, season_name, team_name) WHERE rn = 1)
SELECT p.team_id, p.season_name, n.team_name, p.total_players, p.avg_player_goals, p.total_goals_top5,
       p.goal_contribution_top5, p.minutes_played_variation, r.player_retention_rate, r.retained_goal_contribution
FROM p LEFT JOIN n ON p.team_id = n.team_id AND p.season_name = n.season_name
       LEFT JOIN r ON p.team_id = r.team_id AND p.season_name = r.season_name
"""


# The squad feature table over the landed player_seasons table.
SQUAD_FEATURES_SQL = _squad_features_sql()


def squad_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The squad feature table computed from the landed player-season table."""
    return squad_features_of(read_table(spark, data_dir, "player_seasons"))


def build_squad_features(spark: SparkSession, player_paths: list[str], out_dir: str | None = None,
                         fmt: str = "csv") -> DataFrame:
    """Read drifted player files aligned by name, write the squad feature table (overwriting), read it back."""
    players = read_player_files(spark, player_paths, fmt).drop("source_file")
    path = output_path(spark, out_dir, "squad_features")
    squad_features_of(players).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


SQUAD_FEATURES = ["total_players", "avg_player_goals", "total_goals_top5", "goal_contribution_top5", "minutes_played_variation",
                  "player_retention_rate", "retained_goal_contribution"]


def with_squad_features(rows: DataFrame, squad: DataFrame, fill: float | None = None) -> DataFrame:
    """Add the squad features of each row's team and season; with ``fill``, it stands for whatever is missing among them.

    Season names match with either separator. Where a team has a season under both, the one with a slash counts.
    """
    named = F.struct(F.contains("season_name", F.lit("/")).alias("slash"), *SQUAD_FEATURES)
    known = squad.groupBy("team_id", season_key("season_name").alias("season")).agg(F.max(named).alias("squad"))
    # Statistics have many rows a team and season, squads one, so the squads travel where they are few.
    joined = rows.withColumn("season", season_key("season_name")).join(known, ["team_id", "season"], "left")

    def value(name: str):
        own = F.col("squad")[name]
        return own if fill is None else F.coalesce(own, F.lit(fill).cast(squad.schema[name].dataType))
    return joined.select(*[F.col(c) for c in rows.columns], *[value(c).alias(c) for c in SQUAD_FEATURES])


def join_squad_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the match feature table with squad features, where 0 stands for what the join leaves empty.

    Both tables are stored first and read again, as later runs find them.
    """
    matches = build_model_features(spark, data_dir, out_dir)
    path = output_path(spark, out_dir, "squad_features")
    squad = squad_features(spark, data_dir)
    squad.write.mode("overwrite").parquet(path)
    out = with_squad_features(matches, read_back(spark, path, squad.schema), fill=0)
    path = output_path(spark, out_dir, "training_features")
    out.write.mode("overwrite").parquet(path)
    return read_back(spark, path, out.schema)


JOIN_SQUAD_FEATURES_SQL = f"""
WITH s AS (SELECT *, replace(season_name, '/', '-') AS season,
                  row_number() OVER (PARTITION BY team_id, replace(season_name, '/', '-') ORDER BY contains(season_name, '/') DESC) AS choice
           FROM ({SQUAD_FEATURES_SQL}))
SELECT m.*, """ + ", ".join(f"coalesce(s.{c}, 0) AS {c}" for c in SQUAD_FEATURES) + f"""
FROM ({BUILD_MODEL_FEATURES_SQL}) m
LEFT JOIN s ON s.team_id = m.team_id AND s.season = replace(m.season_name, '/', '-') AND s.choice = 1
"""


def exploration_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the landed statistics and player tables and write the summary and trend tables.

    Returns one row per written table with its row count and location.
    """
    from touchline.plans import players as pl
    from touchline.plans import team_stats as ts
    tables = {
        "null_counts": ts.null_counts,
        "distinct_profile": pl.distinct_profile,
        "describe_numeric": pl.describe_numeric,
        "team_season_summary": ts.team_season_summary,
        "season_trends": ts.season_trends,
        "team_metric_means": ts.team_metric_means,
        "season_features": ts.season_features,
        "top_correlations": pl.top_correlations,
        "player_leaderboards": pl.player_leaderboards,
        "career_top_scorers": pl.career_top_scorers,
        "efficient_scorers": pl.efficient_scorers,
        "position_breakdown": pl.position_breakdown,
    }
    root = output_path(spark, out_dir, "exploration")
    rows = []
    for name, job in tables.items():
        path = f"{root}/{name}"
        job(spark, data_dir).write.mode("overwrite").parquet(path)
        rows.append((name, path))
    written = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows",
                                                                                  F.lit(p).alias("path"))
               for n, p in rows]
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out
