"""Player-season jobs: activity filters, rates, squads, leaderboards, profiles.

Input is the landed ``player_seasons`` table (one row per player, team and
season). Where a job says "identical rows once", exact duplicate rows from
repeated landings are removed with a distinct before aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.players import with_player_rates
from touchline.functions.text import season_key, start_year, strip_accents as strip_text
from touchline.operators import profile, squads
from touchline.operators.topk import ranked_top, top_k_per_group
from touchline.sources.tables import BASIC_MEASURES, read_table

PLAYER_NUMERIC = ["appearances", "minutes_played", "goals", "assists", "position", "jersey_number",
                  "shots_total", "shots_on_target", "passes_total", "passes_accuracy", "tackles",
                  "interceptions"]
CORRELATION_COLUMNS = ["appearances", "minutes_played", "goals", "assists", "shots_total",
                       "shots_on_target", "passes_total", "passes_accuracy", "tackles", "interceptions"]

# Start year of a season name in DuckDB, shared by the reference SQL below.
SQL_START_YEAR = "TRY_CAST(split_part(replace({c}, '/', '-'), '-', 1) AS INTEGER)"


def _players(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    df = read_table(spark, data_dir, "player_seasons")
    return df.distinct() if distinct else df


def active_players_of(players: DataFrame, extended: bool = False) -> DataFrame:
    """Rows with any playing time; ``extended`` also keeps any goal or assist."""
    cond = (F.col("appearances") > 0) | (F.col("minutes_played") > 0)
    if extended:
        cond = cond | (F.col("goals") > 0) | (F.col("assists") > 0)
    return players.filter(F.coalesce(cond, F.lit(False)))


def active_players(spark: SparkSession, data_dir: str, extended: bool = False) -> DataFrame:
    out = active_players_of(_players(spark, data_dir), extended)
    return out.select("player_id", "season_name", "team_id", *BASIC_MEASURES)


ACTIVE_PLAYERS_SQL = """
SELECT player_id, season_name, team_id, appearances, minutes_played, goals, assists
FROM player_seasons
WHERE coalesce(appearances > 0 OR minutes_played > 0, false)
"""


def career_top_scorers(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Top ``k`` player names by total career goals (names as written)."""
    totals = (_players(spark, data_dir, True).filter(F.col("player_name").isNotNull())
              .groupBy("player_name").agg(F.sum(F.coalesce("goals", F.lit(0))).alias("goals")))
    top = ranked_top(totals, [F.col("goals").desc(), F.col("player_name").asc()], k)
    return top.select("rank", "player_name", "goals")


CAREER_TOP_SCORERS_SQL = """
WITH t AS (
  SELECT player_name, CAST(sum(coalesce(goals, 0)) AS BIGINT) AS goals
  FROM (SELECT DISTINCT * FROM player_seasons) WHERE player_name IS NOT NULL GROUP BY player_name)
SELECT CAST(row_number() OVER (ORDER BY goals DESC, player_name) AS INTEGER) AS rank, player_name, goals
FROM t ORDER BY goals DESC, player_name LIMIT 15
"""


def career_totals(spark: SparkSession, data_dir: str, min_appearances: int = 10) -> DataFrame:
    """Career sums per player with the name and team of the earliest season."""
    d = _players(spark, data_dir, True)
    first = F.min(F.struct(F.coalesce(start_year("season_name"), F.lit(2 ** 31 - 1)).alias("y"),
                           F.col("team_id").alias("t"), F.col("player_name").alias("n")))
    agg = d.groupBy("player_id").agg(
        first.alias("_first"),
        F.sum(F.coalesce("goals", F.lit(0))).alias("goals"),
        F.sum(F.coalesce("assists", F.lit(0))).alias("assists"),
        F.sum(F.coalesce("appearances", F.lit(0))).alias("appearances"))
    return agg.filter(F.col("appearances") > min_appearances).select(
        "player_id", F.col("_first.n").alias("player_name"), F.col("_first.t").alias("first_team_id"),
        "goals", "assists", "appearances")


CAREER_TOTALS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM player_seasons),
f AS (
  SELECT player_id, player_name, team_id, row_number() OVER (
    PARTITION BY player_id ORDER BY {SQL_START_YEAR.format(c='season_name')} NULLS LAST, team_id, player_name) AS rn
  FROM d),
t AS (
  SELECT player_id, CAST(sum(coalesce(goals, 0)) AS BIGINT) AS goals,
         CAST(sum(coalesce(assists, 0)) AS BIGINT) AS assists,
         CAST(sum(coalesce(appearances, 0)) AS BIGINT) AS appearances
  FROM d GROUP BY player_id)
SELECT t.player_id, f.player_name, f.team_id AS first_team_id, t.goals, t.assists, t.appearances
FROM t JOIN f ON f.player_id = t.player_id AND f.rn = 1
WHERE t.appearances > 10
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(_players(spark, data_dir), PLAYER_NUMERIC)


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean,
  stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min,
  quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,
  quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM player_seasons"""
    for c in PLAYER_NUMERIC)


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct teams, seasons and statistics of team stats; players and teams of player files."""
    tms = read_table(spark, data_dir, "team_match_stats").agg(
        F.count_distinct("team_id").alias("teams"), F.count_distinct("season_name").alias("seasons"),
        F.count_distinct("statistic_type").alias("statistics"))
    ps = _players(spark, data_dir).agg(F.count_distinct("player_id").alias("players"),
                                        F.count_distinct("team_id").alias("player_teams"))
    # The player-side counts enter as scalar subqueries: each runs once.
    return tms.select("teams", "seasons", "statistics",
                      ps.select("players").scalar().alias("players"),
                      ps.select("player_teams").scalar().alias("player_teams"))


DISTINCT_PROFILE_SQL = """
SELECT (SELECT count(DISTINCT team_id) FROM team_match_stats) AS teams,
       (SELECT count(DISTINCT season_name) FROM team_match_stats) AS seasons,
       (SELECT count(DISTINCT statistic_type) FROM team_match_stats) AS statistics,
       (SELECT count(DISTINCT player_id) FROM player_seasons) AS players,
       (SELECT count(DISTINCT team_id) FROM player_seasons) AS player_teams
"""


def efficient_scorers(spark: SparkSession, data_dir: str, min_goals: int = 5, k: int = 15) -> DataFrame:
    d = _players(spark, data_dir, True).filter(F.col("goals") >= min_goals)
    d = d.withColumn("minutes_per_goal", F.col("minutes_played") / F.col("goals"))
    top = ranked_top(d, [F.col("minutes_per_goal").asc_nulls_last(), "player_id", "season_id", "team_id"], k)
    return top.select("rank", "player_id", "season_id", "team_id", "minutes_per_goal")


EFFICIENT_SCORERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM player_seasons WHERE goals >= 5),
r AS (SELECT player_id, season_id, team_id, minutes_played / goals AS minutes_per_goal FROM d)
SELECT CAST(row_number() OVER (ORDER BY minutes_per_goal NULLS LAST, player_id, season_id, team_id) AS INTEGER) AS rank,
       player_id, season_id, team_id, minutes_per_goal
FROM r ORDER BY minutes_per_goal NULLS LAST, player_id, season_id, team_id LIMIT 15
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(_players(spark, data_dir), CORRELATION_COLUMNS)


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {both}) AS pairs,
  CASE WHEN count(*) FILTER (WHERE {both}) >= 2
        AND stddev_samp({a}::DOUBLE) FILTER (WHERE {both}) > 0
        AND stddev_samp({b}::DOUBLE) FILTER (WHERE {both}) > 0
       THEN corr({a}::DOUBLE, {b}::DOUBLE) FILTER (WHERE {both}) END AS corr
FROM player_seasons"""


CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    _corr_sql(a, b) for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)


def top_correlations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    m = correlation_matrix(spark, data_dir).filter((F.col("col_a") < F.col("col_b")) & F.col("corr").isNotNull())
    top = ranked_top(m, [F.col("corr").desc(), "col_a", "col_b"], k)
    return top.select("rank", "col_a", "col_b", "corr")


TOP_CORRELATIONS_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL})
SELECT CAST(row_number() OVER (ORDER BY corr DESC, col_a, col_b) AS INTEGER) AS rank, col_a, col_b, corr
FROM m WHERE col_a < col_b AND corr IS NOT NULL
ORDER BY corr DESC, col_a, col_b LIMIT 10
"""


def top_performers(spark: SparkSession, data_dir: str, quantile: float = 0.95) -> DataFrame:
    """Players whose career goals or assists lie strictly above the given percentile."""
    totals = _players(spark, data_dir, True).groupBy("player_id").agg(
        F.sum(F.coalesce("goals", F.lit(0))).alias("goals"),
        F.sum(F.coalesce("assists", F.lit(0))).alias("assists"))
    g_thr = totals.agg(F.percentile("goals", quantile)).scalar()
    a_thr = totals.agg(F.percentile("assists", quantile)).scalar()
    return totals.filter((F.col("goals") > g_thr) | (F.col("assists") > a_thr))


TOP_PERFORMERS_SQL = """
WITH t AS (
  SELECT player_id, CAST(sum(coalesce(goals, 0)) AS BIGINT) AS goals,
         CAST(sum(coalesce(assists, 0)) AS BIGINT) AS assists
  FROM (SELECT DISTINCT * FROM player_seasons) GROUP BY player_id)
SELECT player_id, goals, assists FROM t
WHERE goals > (SELECT quantile_cont(goals, 0.95) FROM t)
   OR assists > (SELECT quantile_cont(assists, 0.95) FROM t)
"""


def player_leaderboards(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` player-seasons by goals, by assists and by appearances."""
    d = _players(spark, data_dir, True)
    long = d.select("player_id", "season_id", "team_id",
                    F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("amount"))
                                        for m in ("goals", "assists", "appearances")])).alias("_m"))
    long = long.select("_m.measure", "player_id", "season_id", "team_id", "_m.amount") \
        .filter(F.col("amount").isNotNull())
    top = top_k_per_group(long, ["measure"], [F.col("amount").desc(), "player_id", "season_id", "team_id"],
                          k, rank_col="rank")
    return top.select("measure", F.col("rank").cast("int").alias("rank"), "player_id", "season_id",
                      "team_id", "amount")


PLAYER_LEADERBOARDS_SQL = "\nUNION ALL\n".join(f"""SELECT * FROM (
  SELECT '{m}' AS measure,
         CAST(row_number() OVER (ORDER BY {m} DESC, player_id, season_id, team_id) AS INTEGER) AS rank,
         player_id, season_id, team_id, {m} AS amount
  FROM (SELECT DISTINCT * FROM player_seasons) WHERE {m} IS NOT NULL) WHERE rank <= 10"""
    for m in ("goals", "assists", "appearances"))


def player_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = with_player_rates(_players(spark, data_dir, True))
    return rated.select("player_id", "season_name", "team_id", "contributions", "goals_per_minute",
                        "assists_per_minute", "contributions_per_90", "key_player", "efficiency")


PLAYER_RATES_SQL = """
WITH d AS (
  SELECT player_id, season_name, team_id, coalesce(goals, 0) AS g, coalesce(assists, 0) AS a,
         coalesce(minutes_played, 0) AS m, coalesce(appearances, 0) AS apps
  FROM (SELECT DISTINCT * FROM player_seasons))
SELECT player_id, season_name, team_id, g + a AS contributions,
       CASE WHEN m > 0 THEN g / m ELSE 0.0 END AS goals_per_minute,
       CASE WHEN m > 0 THEN a / m ELSE 0.0 END AS assists_per_minute,
       CASE WHEN m > 0 THEN (g + a) * 90.0 / m ELSE 0.0 END AS contributions_per_90,
       CASE WHEN apps >= 10 OR m >= 900 THEN 1 ELSE 0 END AS key_player,
       (0.6 * g + 0.4 * a + 0.2 * m / 1000.0) / (apps + 1) AS efficiency
FROM d
"""


def squad_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return squads.squad_totals(_players(spark, data_dir, True))


SQUAD_TOTALS_SQL = f"""
WITH r AS ({PLAYER_RATES_SQL.replace('SELECT player_id, season_name, team_id, g + a', 'SELECT player_id, season_name, team_id, apps, m, g, a, g + a')})
SELECT team_id, season_name, count(*) AS player_count, CAST(sum(apps) AS BIGINT) AS total_appearances,
       CAST(sum(m) AS BIGINT) AS total_minutes, CAST(sum(g) AS BIGINT) AS total_goals,
       CAST(sum(a) AS BIGINT) AS total_assists, CAST(sum(contributions) AS BIGINT) AS total_contributions,
       CAST(sum(key_player) AS BIGINT) AS key_players, avg(efficiency) AS avg_efficiency,
       sum(m) / 1000.0 AS experience, sum(key_player) / count(*) AS key_player_ratio,
       CASE WHEN sum(m) <> 0 THEN sum(contributions_per_90 * m) / sum(m) END AS weighted_contributions
FROM r GROUP BY team_id, season_name
"""


def squad_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return squads.squad_profile(_players(spark, data_dir, True))


SQUAD_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM player_seasons),
g AS (SELECT team_id, season_name, goals, goals + assists AS c,
        row_number() OVER (PARTITION BY team_id, season_name ORDER BY goals DESC NULLS LAST) AS rg,
        row_number() OVER (PARTITION BY team_id, season_name ORDER BY goals + assists DESC NULLS LAST) AS rc
      FROM d)
SELECT a.team_id, a.season_name, a.total_players, a.players_min_5_appearances, a.avg_player_goals,
       a.max_player_goals, t.total_goals_top5, a.avg_player_assists, a.max_player_assists,
       t.goal_contribution_top5, a.avg_minutes_played, a.minutes_played_variation, 1.0 AS player_continuity
FROM (SELECT team_id, season_name, count(*) AS total_players,
             count(*) FILTER (WHERE appearances >= 5) AS players_min_5_appearances,
             avg(goals) AS avg_player_goals, max(goals) AS max_player_goals,
             avg(assists) AS avg_player_assists, max(assists) AS max_player_assists,
             avg(minutes_played) AS avg_minutes_played, stddev_samp(minutes_played) AS minutes_played_variation
      FROM d GROUP BY team_id, season_name) a
JOIN (SELECT team_id, season_name,
             CAST(sum(goals) FILTER (WHERE rg <= 5) AS BIGINT) AS total_goals_top5,
             CAST(sum(c) FILTER (WHERE rc <= 5) AS BIGINT) AS goal_contribution_top5
      FROM g GROUP BY team_id, season_name) t
  ON a.team_id = t.team_id AND a.season_name = t.season_name
"""


def top_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _players(spark, data_dir, True)
    best = top_k_per_group(d, ["team_id", "season_name"],
                           [F.col("goals").desc_nulls_last(), "player_id", "player_name"], 1)
    return best.select("team_id", "season_name", "player_id", "player_name", "goals")


TOP_SCORER_SQL = """
SELECT team_id, season_name, player_id, player_name, goals FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id, season_name
                               ORDER BY goals DESC NULLS LAST, player_id, player_name) AS rn
  FROM (SELECT DISTINCT * FROM player_seasons)) WHERE rn = 1
"""


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return squads.player_retention(_players(spark, data_dir, True))


PLAYER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM player_seasons),
s AS (SELECT season_name, lag(season_name) OVER (ORDER BY y NULLS FIRST, season_name) AS prev
      FROM (SELECT DISTINCT season_name, {SQL_START_YEAR.format(c='season_name')} AS y FROM d)),
pp AS (SELECT team_id, season_name, player_id, sum(coalesce(goals, 0) + coalesce(assists, 0)) AS c
       FROM d GROUP BY ALL),
ts AS (SELECT DISTINCT d.team_id, d.season_name, s.prev FROM d JOIN s USING (season_name)),
calc AS (
  SELECT ts.team_id, ts.season_name,
         count(p.player_id) AS prev_n,
         count(p.player_id) FILTER (WHERE EXISTS (SELECT 1 FROM pp q WHERE q.team_id = ts.team_id
               AND q.season_name = ts.season_name AND q.player_id = p.player_id)) AS kept_n,
         sum(p.c) AS prev_c,
         sum(p.c) FILTER (WHERE EXISTS (SELECT 1 FROM pp q WHERE q.team_id = ts.team_id
               AND q.season_name = ts.season_name AND q.player_id = p.player_id)) AS kept_c
  FROM ts LEFT JOIN pp p ON p.team_id = ts.team_id AND p.season_name = ts.prev
  GROUP BY ts.team_id, ts.season_name)
SELECT team_id, season_name,
       CASE WHEN prev_n > 0 THEN kept_n / prev_n ELSE 0.0 END AS player_retention_rate,
       CASE WHEN coalesce(prev_c, 0) > 0 THEN coalesce(kept_c, 0) / prev_c ELSE 0.0 END AS retained_goal_contribution
FROM calc
"""


def position_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return _players(spark, data_dir).groupBy("position").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum(F.coalesce("goals", F.lit(0)) + F.coalesce("assists", F.lit(0))).alias("contributions"))


POSITION_BREAKDOWN_SQL = """
SELECT position, count(*) AS players, CAST(sum(coalesce(goals, 0) + coalesce(assists, 0)) AS BIGINT) AS contributions
FROM player_seasons GROUP BY position
"""


def strip_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove accents from every text column of the player-season table."""
    d = _players(spark, data_dir)
    return d.select("player_id", "season_id", "team_id", strip_text("player_name").alias("player_name"),
                    strip_text("season_name").alias("season_name"), strip_text("team_name").alias("team_name"),
                    "goals")


def season_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    names = (read_table(spark, data_dir, "team_match_stats").select("season_name")
             .union(_players(spark, data_dir).select("season_name"))
             .union(read_table(spark, data_dir, "seasons").select(F.col("name").alias("season_name")))
             .filter(F.col("season_name").isNotNull()).distinct())
    return names.select("season_name", season_key("season_name").alias("season_key"),
                        start_year("season_name").alias("start_year"))


SEASON_KEYS_SQL = f"""
SELECT season_name, replace(season_name, '/', '-') AS season_key,
       {SQL_START_YEAR.format(c='season_name')} AS start_year
FROM (SELECT season_name FROM team_match_stats UNION SELECT season_name FROM player_seasons
      UNION SELECT name FROM seasons) WHERE season_name IS NOT NULL
"""


def standardize(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Median-impute then z-score measures with the population deviation."""
    cols = columns or BASIC_MEASURES
    d = _players(spark, data_dir)
    medians = d.agg(F.struct(*[F.percentile(c, 0.5).alias(c) for c in cols])).scalar()
    filled = d.withColumn("_medians", medians).select(
        "player_id", "season_id", "team_id",
        *[F.coalesce(F.col(c).cast("double"), F.col(f"_medians.{c}")).alias(c) for c in cols])
    moments = filled.agg(F.struct(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("deviation")).alias(c)
                                    for c in cols])).scalar()
    names = {"minutes_played": "z_minutes"}

    def scaled(c: str) -> Column:
        deviation = F.col(f"_moments.{c}.deviation")
        return (F.col(c) - F.col(f"_moments.{c}.mean")) / F.when(deviation == 0, 1.0).otherwise(deviation)
    return filled.withColumn("_moments", moments).select(
        "player_id", "season_id", "team_id", *[scaled(c).alias(names.get(c, f"z_{c}")) for c in cols])


STANDARDIZE_SQL = """
WITH med AS (SELECT quantile_cont(appearances, 0.5) a, quantile_cont(minutes_played, 0.5) m,
                    quantile_cont(goals, 0.5) g, quantile_cont(assists, 0.5) s FROM player_seasons),
f AS (SELECT player_id, season_id, team_id, coalesce(appearances::DOUBLE, med.a) a,
             coalesce(minutes_played::DOUBLE, med.m) m, coalesce(goals::DOUBLE, med.g) g,
             coalesce(assists::DOUBLE, med.s) s FROM player_seasons, med),
st AS (SELECT avg(a) ma, stddev_pop(a) sa, avg(m) mm, stddev_pop(m) sm, avg(g) mg, stddev_pop(g) sg,
              avg(s) ms, stddev_pop(s) ss FROM f)
SELECT player_id, season_id, team_id,
       (a - ma) / CASE WHEN sa = 0 THEN 1 ELSE sa END AS z_appearances,
       (m - mm) / CASE WHEN sm = 0 THEN 1 ELSE sm END AS z_minutes,
       (g - mg) / CASE WHEN sg = 0 THEN 1 ELSE sg END AS z_goals,
       (s - ms) / CASE WHEN ss = 0 THEN 1 ELSE ss END AS z_assists
FROM f, st
"""


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing positions with the most frequent one and one-hot encode them.

    The categories are the distinct non-null positions seen in the data, as a
    fitted encoder would learn them; their list is bounded by the number of
    positions, not by the data size.
    """
    d = _players(spark, data_dir)
    mode = d.agg(F.mode("position", True)).scalar()
    filled = d.select("player_id", "season_id", F.coalesce(F.col("position"), mode).alias("position_filled"))
    categories = sorted(r[0] for r in d.filter(F.col("position").isNotNull())
                        .select("position").distinct().collect())
    return filled.select("player_id", "season_id", "position_filled",
                         *[F.when(F.col("position_filled") == p, F.lit(1)).otherwise(F.lit(0))
                            .alias(f"is_{p}") for p in categories])


IMPUTE_MODE_SQL = """
WITH m AS (SELECT position FROM player_seasons WHERE position IS NOT NULL
           GROUP BY position ORDER BY count(*) DESC, position LIMIT 1),
f AS (SELECT player_id, season_id, coalesce(p.position, m.position) AS position_filled FROM player_seasons p, m)
SELECT player_id, season_id, position_filled,
       CASE WHEN position_filled = 24 THEN 1 ELSE 0 END AS is_24,
       CASE WHEN position_filled = 25 THEN 1 ELSE 0 END AS is_25,
       CASE WHEN position_filled = 26 THEN 1 ELSE 0 END AS is_26,
       CASE WHEN position_filled = 27 THEN 1 ELSE 0 END AS is_27
FROM f
"""
