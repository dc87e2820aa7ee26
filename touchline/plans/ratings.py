"""What results and line-ups say about teams: ratings that allow for the opponents met, and players' records before kick-off."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import calendar as cal
from touchline.plans.fixtures import SQL_KICKOFF, SQL_SIDES
from touchline.sources.fixtures import current_fixtures, finished_fixtures, with_sides
from touchline.sources.tables import read_table

LARGEST_ERROR = 1e-8
EPOCH = "1970-01-01 00:00:00"
LINEUP_MEASURES = {"minutes": "Minutes Played", "goals": "Goals", "assists": "Assists", "rating": "Rating"}


# ---- opponent-adjusted ratings -----------------------------------------------------------------

def season_ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    """Solve one season's ratings from its pairs of teams (team_id, opponent_id, fixtures, wins, losses).

    The ratings solve (2 + played) * rating = 1 + (wins - losses) / 2 + the sum of the opponents' ratings.
    Conjugate gradients need only the pairs. No eigenvalue of the system is under 2, so half of what is
    left of the right-hand side bounds the error, however many fixtures a team has.
    """
    teams, team = np.unique(pairs["team_id"].to_numpy(), return_inverse=True)
    opponent = np.searchsorted(teams, pairs["opponent_id"].to_numpy())
    met = pairs["fixtures"].to_numpy(float)
    played, wins, losses = (np.bincount(team, pairs[c].to_numpy(float)) for c in ("fixtures", "wins", "losses"))
    weight = 2 + played

    def applied(x: np.ndarray) -> np.ndarray:
        return weight * x - np.bincount(team, met * x[opponent])

    rating = np.full(len(teams), 0.5)
    left = 1 + (wins - losses) / 2 - applied(rating)
    step = scaled = left / weight
    while np.linalg.norm(left) > 2 * LARGEST_ERROR:
        change = applied(step)
        size = left @ scaled
        rating = rating + size / (step @ change) * step
        left = left - size / (step @ change) * change
        scaled = left / weight
        step = scaled + left @ scaled / size * step
    return pd.DataFrame({"season_id": pairs["season_id"].iloc[0], "team_id": teams, "played": played.astype(int),
                         "wins": wins.astype(int), "losses": losses.astype(int), "rating": rating})


def opponent_adjusted_ratings_of(fixtures: DataFrame) -> DataFrame:
    """Played, wins, losses and rating per season and team of the finished current fixtures.

    Fixtures are counted per pair of teams first, so a season's task grows with its pairs, not its fixtures.
    """
    lead = F.col("home_score") - F.col("away_score")
    sides = finished_fixtures(fixtures).select("season_id", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opponent_id"), lead.alias("lead")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_id"), (-lead).alias("lead")))))
    pairs = sides.groupBy("season_id", "team_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("fixtures"), F.count_if(F.col("lead") > 0).alias("wins"), F.count_if(F.col("lead") < 0).alias("losses"))
    return pairs.groupBy("season_id").applyInPandas(
        season_ratings, "season_id long, team_id long, played long, wins long, losses long, rating double")


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each season's teams by their results and by the ratings of the opponents they met."""
    return opponent_adjusted_ratings_of(read_table(spark, data_dir, "fixtures"))


# ---- line-ups ----------------------------------------------------------------------------------

def _greatest(detail: str) -> Column:
    """The greatest value of a named detail in a line-up entry; null if it has none."""
    return F.array_max(F.transform(F.filter("entry.details", lambda d: d["name"] == detail), lambda d: d["value"]))


def lineup_strength_of(fixtures: DataFrame) -> DataFrame:
    """Per finished fixture and side, what its line-up's players had shown in fixtures that began earlier.

    A player's entries become one row a fixture, and a running sum over them gives the record before each
    kick-off. Its groups are single players' careers. A side without players gets zeros.
    """
    used = with_sides(current_fixtures(fixtures)).withColumn("kickoff", cal.parse_kickoff("starting_at")).filter(
        (F.col("status") == "FT") & F.col("_home").isNotNull() & F.col("_away").isNotNull() & F.col("kickoff").isNotNull())
    second = F.timestamp_diff("SECOND", F.to_timestamp_ntz(F.lit(EPOCH)), F.col("kickoff"))
    entries = used.select("fixture_id", second.alias("began"), F.explode("lineups").alias("entry")).filter("entry.player_id is not null")
    games = entries.groupBy(F.col("entry.player_id").alias("player_id"), "began", "fixture_id").agg(
        F.collect_set("entry.team_id").alias("teams"), *[F.max(_greatest(d)).alias(c) for c, d in LINEUP_MEASURES.items()])

    earlier = Window.partitionBy("player_id").orderBy("began").rangeBetween(Window.unboundedPreceding, -1)
    records = games.select(
        "fixture_id", "teams", F.count("fixture_id").over(earlier).alias("games"), F.avg("rating").over(earlier).alias("rating"),
        *[F.sum(c).over(earlier).alias(c) for c in ("minutes", "goals", "assists")])
    known = records.select("*", F.explode("teams").alias("team_id")).groupBy("fixture_id", "team_id").agg(
        F.count(F.lit(1)).alias("players"), F.count_if(F.col("games") > 0).alias("experienced_players"),
        *[F.sum(c).alias(f"prior_{c}") for c in ("minutes", "goals", "assists")], F.avg("rating").alias("avg_rating"))
    sides = used.select("fixture_id", F.inline(F.array(
        F.struct(F.col("_home.id").alias("team_id"), F.lit(True).alias("is_home")),
        F.struct(F.col("_away.id").alias("team_id"), F.lit(False).alias("is_home")))))
    return sides.join(known, ["fixture_id", "team_id"], "left").select(
        "fixture_id", "team_id", "is_home", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("players", "experienced_players")],
        *[F.coalesce(f"prior_{c}", F.lit(0.0)).alias(f"prior_{c}") for c in ("minutes", "goals", "assists")], "avg_rating")


def lineup_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe both line-ups of every finished fixture by their players' records before kick-off."""
    return lineup_strength_of(read_table(spark, data_dir, "fixtures"))


LINEUP_STRENGTH_SQL = f"""
WITH f AS (SELECT fixture_id, {SQL_KICKOFF} AS kickoff, h, a, lineups FROM {SQL_SIDES}
           WHERE status = 'FT' AND h IS NOT NULL AND a IS NOT NULL AND ({SQL_KICKOFF}) IS NOT NULL),
e AS (SELECT fixture_id, kickoff, unnest(lineups) AS l FROM f),
p AS (SELECT DISTINCT fixture_id, kickoff, l.player_id AS player_id, l.team_id AS team_id FROM e WHERE l.player_id IS NOT NULL),
d AS (SELECT fixture_id, l.player_id AS player_id, unnest(l.details) AS d FROM e),
v AS (SELECT fixture_id, player_id, max(d.value) FILTER (WHERE d.name = 'Minutes Played') AS minutes,
             max(d.value) FILTER (WHERE d.name = 'Goals') AS goals, max(d.value) FILTER (WHERE d.name = 'Assists') AS assists,
             max(d.value) FILTER (WHERE d.name = 'Rating') AS rating FROM d GROUP BY ALL),
g AS (SELECT x.*, v.minutes, v.goals, v.assists, v.rating
      FROM (SELECT DISTINCT fixture_id, kickoff, player_id FROM p) x LEFT JOIN v USING (fixture_id, player_id)),
r AS (SELECT p.fixture_id, p.team_id, p.player_id, count(g.fixture_id) AS games, sum(g.minutes) AS minutes,
             sum(g.goals) AS goals, sum(g.assists) AS assists, avg(g.rating) AS rating
      FROM p LEFT JOIN g ON g.player_id = p.player_id AND g.kickoff < p.kickoff GROUP BY ALL),
s AS (SELECT fixture_id, h.id AS team_id, true AS is_home FROM f UNION ALL SELECT fixture_id, a.id, false FROM f)
SELECT s.fixture_id, s.team_id, s.is_home, count(r.player_id) AS players, count(*) FILTER (WHERE r.games > 0) AS experienced_players,
       coalesce(sum(r.minutes), 0.0::DOUBLE) AS prior_minutes, coalesce(sum(r.goals), 0.0::DOUBLE) AS prior_goals,
       coalesce(sum(r.assists), 0.0::DOUBLE) AS prior_assists, avg(r.rating) AS avg_rating
FROM s LEFT JOIN r ON r.fixture_id = s.fixture_id AND r.team_id = s.team_id GROUP BY ALL
"""
