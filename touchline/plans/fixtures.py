"""Fixture jobs: kick-off parsing, referees, outcomes, opponents, ties, matchdays,
nearest-date opponent strength, squad match-ups and stand-in evaluation.

Fixture payloads are fetched repeatedly; every job below that speaks of the
"current" fixture keeps one row per fixture_id (newest fetch, greatest status).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import calendar as cal
from touchline.functions.text import season_key
from touchline.operators import metrics, squads
from touchline.operators.asof import nearest_asof
from touchline.operators.strength import minmax_normalize, team_strength as strength_of
from touchline.sources.fixtures import current_fixtures, finished_fixtures, fixture_sides, with_sides
from touchline.sources.tables import read_table

# DuckDB statement fragments shared by the SQL checks: the current fetch per fixture and its sides.
SQL_CURRENT = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
    ORDER BY fetched_at DESC NULLS LAST, status DESC NULLS LAST) AS _rn FROM fixtures) WHERE _rn = 1)"""
SQL_HOME = "list_filter(participants, lambda p: p.location = 'home')[1]"
SQL_AWAY = "list_filter(participants, lambda p: coalesce(p.location = 'home', false) = false)[1]"
SQL_SIDES = f"""(SELECT *, {SQL_HOME} AS h, {SQL_AWAY} AS a FROM {SQL_CURRENT})"""
SQL_PLAYED = "status NOT IN ('NS', 'POSTP', 'CANC', 'TBA', 'DELAYED')"
SQL_FINISHED = f"""(SELECT fixture_id, season_id, h.id AS home_id, a.id AS away_id, h.goals AS hg, a.goals AS ag
  FROM {SQL_SIDES} WHERE status = 'FT' AND h.id IS NOT NULL AND a.id IS NOT NULL
  AND h.goals IS NOT NULL AND a.goals IS NOT NULL)"""
SQL_KICKOFF = ("CASE WHEN regexp_full_match(starting_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
               "THEN try_strptime(starting_at, '%Y-%m-%d %H:%M:%S') END")


def _fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fixtures")


def parse_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetch row with its parsed kick-off and a parse flag."""
    f = _fixtures(spark, data_dir)
    k = cal.parse_kickoff("starting_at")
    return f.select("fixture_id", "fetched_at", "starting_at", k.alias("kickoff"), k.isNotNull().alias("parse_ok"))


PARSE_KICKOFF_SQL = f"""
SELECT fixture_id, fetched_at, starting_at, {SQL_KICKOFF} AS kickoff, ({SQL_KICKOFF}) IS NOT NULL AS parse_ok
FROM fixtures
"""


def referee_of(officials: str | Column = "officials") -> Column:
    """Last official with type_id 1 (the referee), or null."""
    return F.try_element_at(F.filter(officials, lambda o: o["type_id"] == 1), F.lit(-1))


def referee_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_fixtures(_fixtures(spark, data_dir))
    ref = referee_of()
    return cur.select("fixture_id", ref["id"].alias("referee_id"), ref["name"].alias("referee"),
                      F.coalesce(F.array_size("officials"), F.lit(0)).cast("bigint").alias("officials_count"))


REFEREE_ASSIGNMENTS_SQL = f"""
SELECT fixture_id, list_filter(officials, lambda o: o.type_id = 1)[-1].id AS referee_id,
       list_filter(officials, lambda o: o.type_id = 1)[-1].name AS referee,
       CAST(coalesce(len(officials), 0) AS BIGINT) AS officials_count
FROM {SQL_CURRENT}
"""


def match_outcome_of(fixtures: DataFrame) -> DataFrame:
    """Win 2 / draw 1 / loss 0 for both sides of each finished current fixture."""
    cur = with_sides(current_fixtures(fixtures)).filter(
        (F.col("status") == "FT") & F.col("_home").isNotNull() & F.col("_away").isNotNull())
    sides = cur.select("fixture_id", "season_id", F.inline(F.array(
        F.struct(F.col("_home.id").alias("team_id"), F.lit(True).alias("is_home"),
                 F.col("_home.goals").alias("goals_for"), F.col("_away.goals").alias("goals_against")),
        F.struct(F.col("_away.id").alias("team_id"), F.lit(False).alias("is_home"),
                 F.col("_away.goals").alias("goals_for"), F.col("_home.goals").alias("goals_against")))))
    return sides.withColumn("outcome", (F.signum(F.col("goals_for") - F.col("goals_against")) + 1).cast("int"))


def match_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_outcome_of(_fixtures(spark, data_dir)).select(
        "fixture_id", "team_id", "is_home", "goals_for", "goals_against", "outcome")


MATCH_OUTCOME_SQL = f"""
WITH s AS (SELECT * FROM {SQL_SIDES} WHERE status = 'FT' AND h IS NOT NULL AND a IS NOT NULL)
SELECT fixture_id, h.id AS team_id, true AS is_home, h.goals AS goals_for, a.goals AS goals_against,
       CAST(sign(h.goals - a.goals) + 1 AS INTEGER) AS outcome FROM s
UNION ALL
SELECT fixture_id, a.id, false, a.goals, h.goals, CAST(sign(a.goals - h.goals) + 1 AS INTEGER) FROM s
"""


def opponents_of(stats: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Add ``opponent_id`` to statistics rows from the current fixture of their match."""
    cur = with_sides(current_fixtures(fixtures)).select(
        F.col("fixture_id").cast("string").alias("_mid"), F.col("_home.id").alias("_hid"),
        F.col("_away.id").alias("_aid"))
    j = stats.join(cur, stats["match_id"] == cur["_mid"], "left")
    opp = F.when(F.col("is_home"), F.col("_aid")).when(~F.col("is_home"), F.col("_hid"))
    return j.withColumn("opponent_id", opp).drop("_mid", "_hid", "_aid")


def attach_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = read_table(spark, data_dir, "team_match_stats")
    return opponents_of(stats, _fixtures(spark, data_dir)).select(
        "match_id", "team_id", "is_home", "statistic_type", "statistic_location", "match_date", "value", "opponent_id")


ATTACH_OPPONENT_SQL = f"""
SELECT t.match_id, t.team_id, t.is_home, t.statistic_type, t.statistic_location, t.match_date, t.value,
       CASE WHEN t.is_home THEN s.a.id WHEN NOT t.is_home THEN s.h.id END AS opponent_id
FROM team_match_stats t LEFT JOIN {SQL_SIDES} s ON t.match_id = CAST(s.fixture_id AS VARCHAR)
"""


def two_leg_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide two-leg ties by points (3 win, 1 draw); level ties go to the first-listed side."""
    legs = fixture_sides(_fixtures(spark, data_dir)).filter(
        F.col("tie_id").isNotNull() & (F.col("status") == "FT") & F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull())
    hp = F.when(F.col("home_score") > F.col("away_score"), 3).when(F.col("home_score") == F.col("away_score"), 1) \
        .otherwise(0)
    ap = F.when(F.col("away_score") > F.col("home_score"), 3).when(F.col("home_score") == F.col("away_score"), 1) \
        .otherwise(0)
    points = legs.select("tie_id", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team"), hp.alias("pts")),
        F.struct(F.col("away_team_id").alias("team"), ap.alias("pts"))))) \
        .groupBy("tie_id", "team").agg(F.sum("pts").cast("bigint").alias("pts"))
    first = legs.groupBy("tie_id").agg(
        F.min(F.struct(F.coalesce(F.col("leg"), F.lit(2 ** 62)).alias("leg"), "fixture_id", "home_team_id",
                       "away_team_id")).alias("_f"),
        F.count(F.lit(1)).alias("legs"))
    first = first.select("tie_id", F.col("_f.home_team_id").alias("first_team"),
                         F.col("_f.away_team_id").alias("second_team"), "legs")
    p1 = points.select("tie_id", F.col("team").alias("first_team"), F.col("pts").alias("first_points"))
    p2 = points.select("tie_id", F.col("team").alias("second_team"), F.col("pts").alias("second_points"))
    out = first.join(p1, ["tie_id", "first_team"], "left").join(p2, ["tie_id", "second_team"], "left")
    out = out.select("tie_id", "first_team", "second_team", F.coalesce("first_points", F.lit(0)).alias("first_points"),
                     F.coalesce("second_points", F.lit(0)).alias("second_points"), "legs")
    return out.withColumn("winner", F.when(F.col("second_points") > F.col("first_points"), F.col("second_team"))
                          .otherwise(F.col("first_team")))


TWO_LEG_WINNERS_SQL = f"""
WITH l AS (SELECT fixture_id, tie_id, leg, h.id AS home_id, a.id AS away_id,
                  CASE WHEN {SQL_PLAYED} THEN h.goals END AS hs, CASE WHEN {SQL_PLAYED} THEN a.goals END AS aws
           FROM {SQL_SIDES} WHERE tie_id IS NOT NULL AND status = 'FT'),
legs AS (SELECT * FROM l WHERE hs IS NOT NULL AND aws IS NOT NULL),
p AS (SELECT tie_id, team, CAST(sum(pts) AS BIGINT) AS pts FROM (
        SELECT tie_id, home_id AS team, CASE WHEN hs > aws THEN 3 WHEN hs = aws THEN 1 ELSE 0 END AS pts FROM legs
        UNION ALL
        SELECT tie_id, away_id, CASE WHEN aws > hs THEN 3 WHEN hs = aws THEN 1 ELSE 0 END FROM legs) GROUP BY ALL),
f AS (SELECT tie_id, home_id AS first_team, away_id AS second_team, n AS legs FROM (
        SELECT *, row_number() OVER (PARTITION BY tie_id ORDER BY leg NULLS LAST, fixture_id) AS rn,
               count(*) OVER (PARTITION BY tie_id) AS n FROM legs) WHERE rn = 1)
SELECT f.tie_id, f.first_team, f.second_team, coalesce(p1.pts, 0) AS first_points, coalesce(p2.pts, 0) AS second_points,
       f.legs, CASE WHEN coalesce(p2.pts, 0) > coalesce(p1.pts, 0) THEN f.second_team ELSE f.first_team END AS winner
FROM f LEFT JOIN p p1 ON p1.tie_id = f.tie_id AND p1.team = f.first_team
       LEFT JOIN p p2 ON p2.tie_id = f.tie_id AND p2.team = f.second_team
"""


def matchdays_of(fixtures: DataFrame) -> DataFrame:
    """Matchday = dense rank of kick-off within season and tournament, with phase labels.

    Ranks are taken over distinct (season, tournament, kick-off) keys and
    joined back, so the window sorts kick-off times rather than fixtures.
    """
    cur = current_fixtures(fixtures).select("fixture_id", "season_id", cal.parse_kickoff("starting_at").alias("kickoff"))
    cur = cur.filter(F.col("kickoff").isNotNull()).withColumn("tournament", cal.tournament("kickoff"))
    keys = cur.select("season_id", "tournament", "kickoff").distinct()
    w = Window.partitionBy("season_id", "tournament").orderBy("kickoff")
    keys = keys.withColumn("matchday", F.dense_rank().over(w).cast("int"))
    out = cur.join(keys, ["season_id", "tournament", "kickoff"])
    md = F.col("matchday")
    return out.select("fixture_id", "season_id", "kickoff", "tournament", "matchday", cal.phase(md).alias("phase"),
                      cal.progress(md).alias("progress"), cal.phase_detail(md).alias("phase_detail"))


def matchday_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return matchdays_of(_fixtures(spark, data_dir))


SQL_MATCHDAYS = f"""
WITH c AS (SELECT fixture_id, season_id, {SQL_KICKOFF} AS kickoff FROM {SQL_CURRENT}),
k AS (SELECT *, CASE WHEN month(kickoff) >= 7 THEN 'Apertura' ELSE 'Clausura' END AS tournament
      FROM c WHERE kickoff IS NOT NULL),
m AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY season_id, tournament ORDER BY kickoff) AS INTEGER) AS matchday FROM k)
SELECT fixture_id, season_id, kickoff, tournament, matchday,
       CASE WHEN matchday > 17 THEN 'liguilla' ELSE 'regular_season' END AS phase,
       least(matchday / 17.0, 1.0) AS progress,
       CASE WHEN matchday <= 6 THEN 'early' WHEN matchday <= 12 THEN 'mid' WHEN matchday <= 17 THEN 'late'
            ELSE 'liguilla' END AS phase_detail
FROM m"""
MATCHDAY_NUMBERS_SQL = SQL_MATCHDAYS


def phase_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean win percentage of the teams in the regular season and in the playoffs, by statistic location."""
    wins = read_table(spark, data_dir, "team_match_stats").filter(F.col("statistic_type") == "Team Wins_percentage").distinct()
    phases = matchdays_of(_fixtures(spark, data_dir)).select(F.col("fixture_id").cast("string").alias("match_id"), "phase")
    return wins.join(phases, "match_id").groupBy("phase", "statistic_location").agg(
        F.count("value").alias("value_count"), F.avg("value").alias("mean_win_pct"))


PHASE_EFFECTS_SQL = f"""
WITH w AS (SELECT DISTINCT * FROM team_match_stats WHERE statistic_type = 'Team Wins_percentage')
SELECT phase, statistic_location, count(value) AS value_count, avg(value) AS mean_win_pct
FROM w JOIN ({SQL_MATCHDAYS}) m ON w.match_id = CAST(m.fixture_id AS VARCHAR) GROUP BY ALL
"""

PROGRESS_LABELS = ["Very Early", "Early", "Mid", "Late", "Very Late"]


def progress_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean win percentage in five right-closed equal-width bins of tournament progress."""
    md = matchdays_of(_fixtures(spark, data_dir)).select(F.col("fixture_id").cast("string").alias("match_id"),
                                                          "progress")
    wins = read_table(spark, data_dir, "team_match_stats").filter(
        (F.col("statistic_type") == "Team Wins_percentage") & (F.col("statistic_location") == "all")).distinct()
    rows = wins.join(md, "match_id").filter(F.col("progress").isNotNull())
    bounds = rows.agg(F.min("progress").alias("lo"), F.max("progress").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    n = len(PROGRESS_LABELS)
    width = (hi - lo) / F.lit(float(n))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.least(F.lit(n), F.ceil((F.col("progress") - lo) / width)))).cast("int")
    agg = rows.groupBy(b.alias("_bin")).agg(F.count(F.lit(1)).alias("rows"), F.avg("value").alias("mean_win_pct"))
    labels = spark.createDataFrame(list(enumerate(PROGRESS_LABELS, start=1)), "_bin int, label string")
    out = labels.join(agg, "_bin", "left")
    return out.select("label", F.coalesce(F.col("rows"), F.lit(0)).alias("rows"), "mean_win_pct")


PROGRESS_BINS_SQL = f"""
WITH md AS ({SQL_MATCHDAYS}),
r AS (SELECT w.value, md.progress FROM (SELECT DISTINCT * FROM team_match_stats
        WHERE statistic_type = 'Team Wins_percentage' AND statistic_location = 'all') w
      JOIN md ON w.match_id = CAST(md.fixture_id AS VARCHAR) WHERE md.progress IS NOT NULL),
b AS (SELECT min(progress) AS lo, max(progress) AS hi FROM r),
x AS (SELECT CAST(CASE WHEN hi = lo THEN 1 ELSE greatest(1, least(5, ceil((progress - lo) / ((hi - lo) / 5.0)))) END AS INTEGER) AS bin,
             value FROM r, b),
lab AS (SELECT * FROM (VALUES (1, 'Very Early'), (2, 'Early'), (3, 'Mid'), (4, 'Late'), (5, 'Very Late')) t(bin, label))
SELECT lab.label, count(x.bin) AS rows, avg(x.value) AS mean_win_pct FROM lab LEFT JOIN x ON x.bin = lab.bin
GROUP BY lab.label
"""


def fixture_team_stats_of(fixtures: DataFrame, current: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per statistics entry of each current fixture, with the team's name and side.

    ``current`` says the input already holds one current fetch per fixture; ``keep`` names fixture columns to add.
    """
    from touchline.functions.json_values import number_or_total
    cur = fixtures if current else current_fixtures(fixtures)
    ex = cur.select("fixture_id", *keep, "participants", F.explode("statistics").alias("s"))
    part = F.try_element_at(F.filter("participants", lambda p: p["id"] == F.col("s.participant_id")), F.lit(1))
    return ex.select("fixture_id", *keep, F.col("s.participant_id").alias("team_id"), part["name"].alias("team_name"),
                     F.coalesce(part["location"] == "home", F.lit(False)).alias("is_home"),
                     F.col("s.type_id").alias("type_id"), F.col("s.name").alias("name"), F.col("s.code").alias("code"),
                     number_or_total(F.col("s.value")).alias("value_num"))


def fixture_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixture_team_stats_of(_fixtures(spark, data_dir))


SQL_JSON_NUM = """CASE WHEN json_type(try_cast({v} AS JSON)) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    THEN CAST(try_cast({v} AS JSON) AS DOUBLE)
  WHEN json_type(try_cast({v} AS JSON)) = 'OBJECT'
   AND json_type(try_cast({v} AS JSON), '$.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    THEN CAST(json_extract(try_cast({v} AS JSON), '$.total') AS DOUBLE) END"""

FIXTURE_TEAM_STATS_SQL = f"""
WITH e AS (SELECT fixture_id, participants, unnest(statistics) AS s FROM {SQL_CURRENT}),
p AS (SELECT *, list_filter(participants, lambda x: x.id = s.participant_id)[1] AS pt FROM e)
SELECT fixture_id, s.participant_id AS team_id, pt.name AS team_name, coalesce(pt.location = 'home', false) AS is_home,
       s.type_id AS type_id, s.name AS name, s.code AS code, {SQL_JSON_NUM.format(v='s.value')} AS value_num
FROM p
"""


def fixture_lineups_of(fixtures: DataFrame, current: bool = False) -> DataFrame:
    """Appearance row plus one row per detail for every lineup entry of current fixtures."""
    # Lineups are wide and fetches few: dealt out first, rows are sorted in small parts and not in whole input splits.
    cur = fixtures if current else current_fixtures(fixtures.repartition("fixture_id"))
    ex = cur.select("fixture_id", "season_id", F.explode("lineups").alias("l"))
    stats = F.concat(
        F.array(F.struct(F.lit("appearance").alias("statistic_type"), F.lit(1.0).alias("value"))),
        F.transform(F.coalesce(F.col("l.details"), F.array().cast("array<struct<type_id:bigint,name:string,code:string,value:double>>")),
                    lambda d: F.struct(d["name"].alias("statistic_type"), d["value"].alias("value"))))
    return ex.select("fixture_id", "season_id", F.col("l.player_id").alias("player_id"),
                     F.col("l.player_name").alias("player_name"), F.col("l.team_id").alias("team_id"),
                     F.col("l.position").alias("position"), F.inline(stats))


def fixture_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixture_lineups_of(_fixtures(spark, data_dir))


FIXTURE_LINEUPS_SQL = f"""
WITH e AS (SELECT fixture_id, season_id, unnest(lineups) AS l FROM {SQL_CURRENT})
SELECT fixture_id, season_id, l.player_id AS player_id, l.player_name AS player_name, l.team_id AS team_id,
       l.position AS position, 'appearance' AS statistic_type, 1.0::DOUBLE AS value FROM e
UNION ALL
SELECT fixture_id, season_id, l.player_id, l.player_name, l.team_id, l.position, d.name, d.value
FROM (SELECT fixture_id, season_id, l, unnest(l.details) AS d FROM e)
"""


def approx_distinct_players(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct lineup players per season (HyperLogLog++, bounded memory)."""
    ex = _fixtures(spark, data_dir).select("season_id", F.explode("lineups.player_id").alias("player_id"))
    return ex.groupBy("season_id").agg(F.approx_count_distinct("player_id", rsd).alias("players"))


def ingest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season: player-season, finished-match and statistic row counts, zero when absent.

    The team-by-season grid is built by exploding the season list into each
    team row; the season list is bounded by the seasons dimension.
    """
    seasons = read_table(spark, data_dir, "seasons")
    keys = seasons.select(season_key("name").alias("season")).distinct()
    season_list = keys.agg(F.collect_set("season")).scalar()
    grid = read_table(spark, data_dir, "teams").select("team_id").distinct() \
        .select("team_id", F.explode(season_list).alias("season"))
    ps = read_table(spark, data_dir, "player_seasons").groupBy("team_id", season_key("season_name").alias("season")) \
        .agg(F.count(F.lit(1)).alias("player_stats"))
    fin = with_sides(current_fixtures(_fixtures(spark, data_dir))).filter(F.col("status") == "FT")
    names = seasons.select(F.col("id").alias("season_id"), season_key("name").alias("season"))
    part = fin.select("fixture_id", "season_id", F.explode("participants.id").alias("team_id")).join(names, "season_id")
    ms = part.groupBy("team_id", "season").agg(F.count_distinct("fixture_id").alias("match_stats"))
    ts = read_table(spark, data_dir, "team_match_stats").groupBy("team_id", season_key("season_name").alias("season")) \
        .agg(F.count(F.lit(1)).alias("team_stats"))
    out = grid.join(ps, ["team_id", "season"], "left").join(ms, ["team_id", "season"], "left") \
        .join(ts, ["team_id", "season"], "left")
    return out.select("team_id", "season", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                             for c in ("player_stats", "match_stats", "team_stats")])


INGEST_COVERAGE_SQL = f"""
WITH t AS (SELECT DISTINCT team_id FROM teams), s AS (SELECT DISTINCT replace(name, '/', '-') AS season FROM seasons),
ps AS (SELECT team_id, replace(season_name, '/', '-') AS season, count(*) AS n FROM player_seasons GROUP BY ALL),
fx AS (SELECT fixture_id, season_id, unnest(participants).id AS team_id FROM {SQL_CURRENT} WHERE status = 'FT'),
ms AS (SELECT fx.team_id, replace(se.name, '/', '-') AS season, count(DISTINCT fx.fixture_id) AS n
       FROM fx JOIN seasons se ON se.id = fx.season_id GROUP BY ALL),
ts AS (SELECT team_id, replace(season_name, '/', '-') AS season, count(*) AS n FROM team_match_stats GROUP BY ALL)
SELECT t.team_id, s.season, coalesce(ps.n, 0) AS player_stats, coalesce(ms.n, 0) AS match_stats,
       coalesce(ts.n, 0) AS team_stats
FROM t CROSS JOIN s
LEFT JOIN ps ON ps.team_id = t.team_id AND ps.season = s.season
LEFT JOIN ms ON ms.team_id = t.team_id AND ms.season = s.season
LEFT JOIN ts ON ts.team_id = t.team_id AND ts.season = s.season
"""


def _diff(h: Column, a: Column) -> Column:
    """Home minus away; a missing side counts as 0, both missing gives null."""
    return F.when(h.isNull() & a.isNull(), F.lit(None)).otherwise(F.coalesce(h, F.lit(0)) - F.coalesce(a, F.lit(0)))


def matchup_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away squad totals for each current fixture, with home-minus-away differences."""
    cur = with_sides(current_fixtures(_fixtures(spark, data_dir)))
    names = read_table(spark, data_dir, "seasons").select(F.col("id").alias("season_id"), F.col("name").alias("season_name"))
    fx = cur.select("fixture_id", "season_id", F.col("_home.id").alias("home_id"), F.col("_away.id").alias("away_id")) \
        .join(names, "season_id", "left")
    tot = squads.squad_totals(read_table(spark, data_dir, "player_seasons").distinct()).select(
        "team_id", "season_name", "experience", "key_players", "avg_efficiency", "weighted_contributions")
    h = tot.select(F.col("team_id").alias("home_id"), "season_name", *[F.col(c).alias(f"h_{c}") for c in tot.columns[2:]])
    a = tot.select(F.col("team_id").alias("away_id"), "season_name", *[F.col(c).alias(f"a_{c}") for c in tot.columns[2:]])
    j = fx.join(h, ["home_id", "season_name"], "left").join(a, ["away_id", "season_name"], "left")
    return j.select(
        "fixture_id", F.col("h_experience").alias("home_experience"), F.col("a_experience").alias("away_experience"),
        _diff(F.col("h_experience"), F.col("a_experience")).alias("diff_experience"),
        F.col("h_key_players").alias("home_key_players"), F.col("a_key_players").alias("away_key_players"),
        _diff(F.col("h_key_players"), F.col("a_key_players")).cast("bigint").alias("diff_key_players"),
        _diff(F.col("h_avg_efficiency"), F.col("a_avg_efficiency")).alias("diff_efficiency"),
        _diff(F.col("h_weighted_contributions"), F.col("a_weighted_contributions")).alias("diff_weighted_contributions"))


def nearest_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent's normalised strength at the match date, or at the nearest date (earlier wins ties).

    The lookup inputs are aggregates (one strength per team and date, one
    probe per match row), so the per-team windows sort calendars, not the
    statistics table.
    """
    stats = read_table(spark, data_dir, "team_match_stats")
    s = minmax_normalize(strength_of(stats.distinct()), "strength", "strength_norm") \
        .select("team_id", "match_date", "strength_norm")
    probes = opponents_of(stats.select("match_id", "team_id", "is_home", "match_date").distinct(),
                          _fixtures(spark, data_dir))
    looked = nearest_asof(probes, s.withColumnRenamed("team_id", "opponent_id"), "opponent_id", "match_date",
                          "strength_norm", "opponent_strength")
    own = s.withColumnRenamed("strength_norm", "_own")
    out = looked.join(own, ["team_id", "match_date"], "left")
    return out.select("match_id", "team_id", "match_date", "opponent_id", "opponent_strength",
                      (F.col("_own") - F.col("opponent_strength")).alias("relative_strength"))


# ---- stand-in predictions for exercising the evaluation operators -------------------------

def stand_in_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished fixtures with a rule-based outcome prediction from the sides' win rates.

    label: 2 home win, 1 draw, 0 home loss. diff = home minus away mean win
    percentage (location all) of the match's statistics rows; a fixture
    lacking either side's rate is dropped; diff is rounded to 9 decimals. prediction: 2 if diff > 10, 0 if
    diff < -10, else 1. Class scores: s = logistic(diff / 20); p2 = 0.8 s,
    p1 = 0.2, p0 = 0.8 (1 - s).
    """
    fin = finished_fixtures(_fixtures(spark, data_dir))
    fin = fin.select(F.col("fixture_id").cast("string").alias("match_id"), "home_team_id", "away_team_id",
                     "home_score", "away_score")
    win = read_table(spark, data_dir, "team_match_stats").filter(
        (F.col("statistic_type") == "Team Wins_percentage") & (F.col("statistic_location") == "all")) \
        .groupBy("match_id", "team_id").agg(F.avg("value").alias("w"))
    hw = win.select("match_id", F.col("team_id").alias("home_team_id"), F.col("w").alias("hw"))
    aw = win.select("match_id", F.col("team_id").alias("away_team_id"), F.col("w").alias("aw"))
    j = fin.join(hw, ["match_id", "home_team_id"]).join(aw, ["match_id", "away_team_id"]) \
        .filter(F.col("hw").isNotNull() & F.col("aw").isNotNull())
    # Rounded so that sides with equal rates tie exactly, whatever the summation order.
    diff = F.round(F.col("hw") - F.col("aw"), 9)
    s = 1.0 / (1.0 + F.exp(-diff / 20.0))
    return j.select("match_id", (F.signum(F.col("home_score") - F.col("away_score")) + 1).cast("int").alias("label"),
                    diff.alias("diff"),
                    F.when(diff > 10, 2).when(diff < -10, 0).otherwise(1).cast("int").alias("prediction"),
                    (0.8 * (1 - s)).alias("p0"), F.lit(0.2).alias("p1"), (0.8 * s).alias("p2"))


SQL_STAND_IN = f"""
WITH fin AS {SQL_FINISHED},
w AS (SELECT match_id, team_id, avg(value) AS w FROM team_match_stats
      WHERE statistic_type = 'Team Wins_percentage' AND statistic_location = 'all' GROUP BY ALL),
j AS (SELECT fin.*, round(hw.w - aw.w, 9) AS diff FROM fin
      JOIN w hw ON hw.match_id = CAST(fin.fixture_id AS VARCHAR) AND hw.team_id = fin.home_id
      JOIN w aw ON aw.match_id = CAST(fin.fixture_id AS VARCHAR) AND aw.team_id = fin.away_id
      WHERE hw.w IS NOT NULL AND aw.w IS NOT NULL)
SELECT fixture_id, CAST(sign(hg - ag) + 1 AS INTEGER) AS label, diff,
       CASE WHEN diff > 10 THEN 2 WHEN diff < -10 THEN 0 ELSE 1 END AS prediction,
       0.8 * (1 - 1 / (1 + exp(-diff / 20))) AS p0, 0.2 AS p1, 0.8 / (1 + exp(-diff / 20)) AS p2
FROM j"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(stand_in_outcomes(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
WITH p AS ({SQL_STAND_IN}), g AS (SELECT a.l AS label, b.l AS prediction FROM range(3) a(l), range(3) b(l))
SELECT CAST(g.label AS INTEGER) AS label, CAST(g.prediction AS INTEGER) AS prediction, count(p.label) AS count
FROM g LEFT JOIN p ON p.label = g.label AND p.prediction = g.prediction GROUP BY g.label, g.prediction
"""


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.class_report(stand_in_outcomes(spark, data_dir))


SQL_CLASS_ROWS = f"""
WITH p AS ({SQL_STAND_IN}),
c AS (SELECT c, count(*) FILTER (WHERE label = c) AS t, count(*) FILTER (WHERE prediction = c) AS pr,
             count(*) FILTER (WHERE label = c AND prediction = c) AS tp, count(*) AS n
      FROM p, range(3) r(c) GROUP BY c),
k AS (SELECT c, t, n, CASE WHEN pr > 0 THEN tp / pr ELSE 0.0 END AS prec, CASE WHEN t > 0 THEN tp / t ELSE 0.0 END AS rec FROM c),
f AS (SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1 FROM k)"""

CLASS_REPORT_SQL = SQL_CLASS_ROWS + """
SELECT CAST(c AS VARCHAR) AS class_name, prec AS precision, rec AS recall, f1, t AS support FROM f
UNION ALL SELECT 'macro avg', avg(prec), avg(rec), avg(f1), max(n) FROM f
UNION ALL SELECT 'weighted avg', sum(prec * t) / max(n), sum(rec * t) / max(n), sum(f1 * t) / max(n), max(n) FROM f
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_metrics(stand_in_outcomes(spark, data_dir), "stand_in")


CLASSIFICATION_METRICS_SQL = SQL_CLASS_ROWS + f"""
SELECT 'stand_in' AS model, (SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) FROM ({SQL_STAND_IN})) AS accuracy,
       sum(prec * t) / max(n) AS precision, sum(rec * t) / max(n) AS recall, sum(f1 * t) / max(n) AS f1 FROM f
"""


def melt_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide metric rows to (model, variable, value)."""
    wide = classification_metrics(spark, data_dir)
    return wide.unpivot(["model"], ["accuracy", "precision", "recall", "f1"], "variable", "value")


MELT_METRICS_SQL = f"""
UNPIVOT ({CLASSIFICATION_METRICS_SQL}) ON accuracy, precision, recall, f1 INTO NAME variable VALUE value
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-averaged and per-class one-vs-rest ROC area of the stand-in class probabilities."""
    p = stand_in_outcomes(spark, data_dir)
    pairs = p.select(F.inline(F.array(*[F.struct(F.lit(str(c)).alias("cls"), F.col(f"p{c}").alias("score"),
                                                 (F.col("label") == c).alias("positive")) for c in (0, 1, 2)])))
    micro = metrics.binary_auc(pairs).select(F.lit("micro").alias("scope"), "auc")
    per_class = metrics.binary_auc(pairs, group="cls").select(F.col("cls").alias("scope"), "auc")
    return micro.unionByName(per_class)


def _sql_auc(src: str, group: str) -> str:
    return f"""SELECT {group} AS scope, sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) AS auc FROM (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {group} ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM (SELECT {group}, score, count(*) FILTER (WHERE positive) AS pos, count(*) FILTER (WHERE NOT positive) AS neg
        FROM {src} GROUP BY ALL)) GROUP BY {group}"""


ROC_AUC_SQL = f"""
WITH p AS ({SQL_STAND_IN}),
pairs AS (SELECT CAST(c AS VARCHAR) AS cls, CASE c WHEN 0 THEN p0 WHEN 1 THEN p1 ELSE p2 END AS score, label = c AS positive
          FROM p, range(3) r(c))
{_sql_auc("(SELECT 'micro' AS g, * FROM pairs)", "g")}
UNION ALL
{_sql_auc("pairs", "cls")}
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of a stand-in home-goals predictor: the home team's season goals average at home."""
    fin = finished_fixtures(_fixtures(spark, data_dir)).select(
        F.col("fixture_id").cast("string").alias("match_id"), F.col("home_team_id").alias("team_id"), "home_score")
    g = read_table(spark, data_dir, "team_match_stats").filter(
        (F.col("statistic_type") == "Goals_average") & (F.col("statistic_location") == "home")).distinct() \
        .groupBy("match_id", "team_id").agg(F.avg("value").alias("yhat"))
    j = fin.join(g, ["match_id", "team_id"]).filter(F.col("yhat").isNotNull())
    return metrics.regression_metrics(j, "stand_in", label="home_score", prediction="yhat")


REGRESSION_METRICS_SQL = f"""
WITH fin AS {SQL_FINISHED},
g AS (SELECT match_id, team_id, avg(value) AS yhat FROM (SELECT DISTINCT * FROM team_match_stats)
      WHERE statistic_type = 'Goals_average' AND statistic_location = 'home' GROUP BY ALL),
j AS (SELECT hg::DOUBLE AS y, yhat FROM fin JOIN g ON g.match_id = CAST(fin.fixture_id AS VARCHAR) AND g.team_id = fin.home_id
      WHERE yhat IS NOT NULL)
SELECT 'stand_in' AS model, avg((y - yhat) ^ 2) AS mse, sqrt(avg((y - yhat) ^ 2)) AS rmse, avg(abs(y - yhat)) AS mae,
       CASE WHEN var_pop(y) * count(y) > 0 THEN 1 - sum((y - yhat) ^ 2) / (var_pop(y) * count(y)) END AS r2
FROM j
"""


MATCHUP_SQUADS_SQL = f"""
WITH c AS (SELECT s.fixture_id, se.name AS season_name, s.h.id AS home_id, s.a.id AS away_id
           FROM {SQL_SIDES} s LEFT JOIN seasons se ON se.id = s.season_id),
d AS (SELECT team_id, season_name, coalesce(minutes_played, 0) AS m, coalesce(goals, 0) AS g, coalesce(assists, 0) AS a,
             coalesce(appearances, 0) AS apps FROM (SELECT DISTINCT * FROM player_seasons)),
t AS (SELECT team_id, season_name, sum(m) / 1000.0 AS experience,
             CAST(sum(CASE WHEN apps >= 10 OR m >= 900 THEN 1 ELSE 0 END) AS BIGINT) AS key_players,
             avg((0.6 * g + 0.4 * a + 0.2 * m / 1000.0) / (apps + 1)) AS eff,
             CASE WHEN sum(m) <> 0 THEN sum(CASE WHEN m > 0 THEN (g + a) * 90.0 / m ELSE 0.0 END * m) / sum(m) END AS wc
      FROM d GROUP BY ALL)
SELECT c.fixture_id, h.experience AS home_experience, a.experience AS away_experience,
       CASE WHEN h.experience IS NULL AND a.experience IS NULL THEN NULL
            ELSE coalesce(h.experience, 0) - coalesce(a.experience, 0) END AS diff_experience,
       h.key_players AS home_key_players, a.key_players AS away_key_players,
       CASE WHEN h.key_players IS NULL AND a.key_players IS NULL THEN NULL
            ELSE coalesce(h.key_players, 0) - coalesce(a.key_players, 0) END AS diff_key_players,
       CASE WHEN h.eff IS NULL AND a.eff IS NULL THEN NULL ELSE coalesce(h.eff, 0) - coalesce(a.eff, 0) END AS diff_efficiency,
       CASE WHEN h.wc IS NULL AND a.wc IS NULL THEN NULL ELSE coalesce(h.wc, 0) - coalesce(a.wc, 0) END AS diff_weighted_contributions
FROM c LEFT JOIN t h ON h.team_id = c.home_id AND h.season_name = c.season_name
       LEFT JOIN t a ON a.team_id = c.away_id AND a.season_name = c.season_name
"""

# Brute force: every opponent observation is ranked by distance to the probe date.
NEAREST_STRENGTH_SQL = """
WITH s AS (SELECT team_id, match_date, strength,
                  CASE WHEN max(strength) OVER () = min(strength) OVER () THEN 0.5
                       ELSE (strength - min(strength) OVER ()) / (max(strength) OVER () - min(strength) OVER ()) END AS sn
           FROM (SELECT team_id, match_date,
                   sum(CASE WHEN statistic_location IN ('all', 'home', 'away') THEN
                     CASE statistic_type WHEN 'Goals_average' THEN 1.0 WHEN 'Goals Conceded_average' THEN -0.8 ELSE 1.2 END
                     * coalesce(value, 0.0) ELSE 0.0 END) AS strength
                 FROM (SELECT DISTINCT * FROM team_match_stats)
                 WHERE match_date IS NOT NULL
                   AND statistic_type IN ('Goals_average', 'Goals Conceded_average', 'Team Wins_percentage')
                 GROUP BY team_id, match_date)),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, status DESC) AS rn
                       FROM fixtures) WHERE rn = 1),
sides AS (SELECT CAST(fixture_id AS VARCHAR) AS mid, list_filter(participants, lambda p: p.location = 'home')[1].id AS hid,
                 list_filter(participants, lambda p: coalesce(p.location = 'home', false) = false)[1].id AS aid FROM cur),
pr AS (SELECT DISTINCT t.match_id, t.team_id, t.is_home, t.match_date,
              CASE WHEN t.is_home THEN sides.aid WHEN NOT t.is_home THEN sides.hid END AS opponent_id
       FROM team_match_stats t LEFT JOIN sides ON sides.mid = t.match_id),
cand AS (SELECT pr.*, s.sn, row_number() OVER (PARTITION BY pr.match_id, pr.team_id, pr.is_home, pr.match_date
               ORDER BY abs(epoch_us(s.match_date) - epoch_us(pr.match_date)), s.match_date) AS rk
         FROM pr LEFT JOIN s ON s.team_id = pr.opponent_id AND pr.match_date IS NOT NULL)
SELECT c.match_id, c.team_id, c.match_date, c.opponent_id, CASE WHEN c.match_date IS NOT NULL THEN c.sn END AS opponent_strength,
       own.sn - CASE WHEN c.match_date IS NOT NULL THEN c.sn END AS relative_strength
FROM cand c LEFT JOIN s own ON own.team_id = c.team_id AND own.match_date = c.match_date
WHERE c.rk = 1
"""


# ---- landing fixture payloads as typed tables ------------------------------------------------

MATCH_COLUMNS = ["fixture_id", "league_id", "season_id", "kickoff", "status", "stage", "round", "home_team_id",
                 "home_team", "away_team_id", "away_team", "home_score", "away_score", "venue", "referee", "outcome",
                 "fetched_at"]


def match_rows(fixtures: DataFrame, current: bool = False) -> DataFrame:
    """One typed match row per fixture_id from its current fetch."""
    m = fixture_sides(fixtures, current)
    ref = referee_of()
    outcome = (F.when((F.col("status") != "FT") | F.col("home_score").isNull() | F.col("away_score").isNull(), F.lit(None))
               .when(F.col("home_score") > F.col("away_score"), "home")
               .when(F.col("home_score") < F.col("away_score"), "away").otherwise("draw"))
    return m.select("fixture_id", "league_id", "season_id", cal.parse_kickoff("starting_at").alias("kickoff"), "status",
                    "stage", "round", "home_team_id", "home_team", "away_team_id", "away_team", "home_score",
                    "away_score", F.col("venue.name").alias("venue"), ref["name"].alias("referee"),
                    outcome.alias("outcome"), "fetched_at")


def ingest_fixtures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land fixture payloads: current fetches (upserted, newest wins), matches, team details, lineups, quarantine.

    A landing may hold any part of the fixtures, such as a season's newest ones: what earlier landings
    brought stays. Every table is partitioned by season and read with ``VersionedTable``. Fetches whose
    kick-off text does not parse are also copied to a quarantine table for inspection; their match
    row is still kept, with a null kick-off. Rerunning on the same input, also after a stop, leaves
    the same tables.
    """
    from touchline.session import output_path
    from touchline.sources.writers import VersionedTable, upsert_latest

    raw = _fixtures(spark, data_dir)
    root = output_path(spark, out_dir, "fixtures_landed")

    def table(name: str) -> VersionedTable:
        return VersionedTable(spark, f"{root}/{name}", ["season_id"])
    unparsed, known = raw.filter(cal.parse_kickoff("starting_at").isNull()), table("quarantine").read()
    table("quarantine").commit((unparsed if known is None else known.unionByName(unparsed)).distinct())
    # The current fetch per fixture is landed once (one shuffle of the raw
    # fetches); the match, team and lineup tables are projections of it, and
    # each re-read prunes the nested columns it does not need.
    upsert_latest(table("current"), raw, ["fixture_id"], [F.col("fetched_at").desc_nulls_last(), F.col("status").desc_nulls_last()])
    cur = table("current").read()
    table("matches").commit(match_rows(cur, current=True))
    table("team_stats").commit(fixture_team_stats_of(cur, current=True, keep=("season_id",)))
    table("lineups").commit(fixture_lineups_of(cur, current=True))
    return table("matches").read().select(*MATCH_COLUMNS)


INGEST_FIXTURES_SQL = f"""
SELECT fixture_id, league_id, season_id, {SQL_KICKOFF} AS kickoff, status, stage, round, h.id AS home_team_id,
       h.name AS home_team, a.id AS away_team_id, a.name AS away_team,
       CASE WHEN {SQL_PLAYED} THEN h.goals END AS home_score, CASE WHEN {SQL_PLAYED} THEN a.goals END AS away_score,
       venue.name AS venue, list_filter(officials, lambda o: o.type_id = 1)[-1].name AS referee,
       CASE WHEN status <> 'FT' OR h.goals IS NULL OR a.goals IS NULL THEN NULL
            WHEN h.goals > a.goals THEN 'home' WHEN h.goals < a.goals THEN 'away' ELSE 'draw' END AS outcome,
       fetched_at
FROM {SQL_SIDES}
"""


FIXTURE_RESULTS_STREAM_SQL = f"""
SELECT fixture_id, status, fetched_at, h.id AS home_team_id, a.id AS away_team_id,
       CASE WHEN {SQL_PLAYED} THEN h.goals END AS home_score, CASE WHEN {SQL_PLAYED} THEN a.goals END AS away_score
FROM {SQL_SIDES}
"""

MATCH_OUTCOMES_STREAM_SQL = f"""
WITH f AS (SELECT * FROM {SQL_FINISHED}),
s AS (SELECT season_id, home_id AS team_id, hg AS gf, ag AS ga FROM f UNION ALL SELECT season_id, away_id, ag, hg FROM f)
SELECT season_id, team_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS wins,
       count(*) FILTER (WHERE gf = ga) AS draws, count(*) FILTER (WHERE gf < ga) AS losses,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
       CAST(3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS BIGINT) AS points
FROM s GROUP BY season_id, team_id
"""


def league_table(spark: SparkSession, data_dir: str, stage: str = "Regular Season") -> DataFrame:
    """Season standings from finished current fixtures of one stage (the regular season by default).

    Per league, season and team: played, won, drawn, lost, goals for and
    against, goal difference and points (3 win, 1 draw); rank orders points,
    goal difference and goals scored, descending, then team id. Both sides of
    a fixture come from one generator over its row, and the ranking window
    runs over team aggregates, never over fixture rows.
    """
    f = finished_fixtures(_fixtures(spark, data_dir)).filter(F.col("stage") == stage)
    sides = f.select("league_id", "season_id", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team").alias("team_name"),
                 F.col("home_score").alias("gf"), F.col("away_score").alias("ga"), F.col("fetched_at").alias("at")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team").alias("team_name"),
                 F.col("away_score").alias("gf"), F.col("home_score").alias("ga"), F.col("fetched_at").alias("at")))))
    won, drawn = F.col("gf") > F.col("ga"), F.col("gf") == F.col("ga")
    t = sides.groupBy("league_id", "season_id", "team_id").agg(
        F.max_by("team_name", F.struct("at", "team_name")).alias("team_name"),
        F.count(F.lit(1)).alias("played"), F.count_if(won).alias("won"), F.count_if(drawn).alias("drawn"),
        F.count_if(F.col("gf") < F.col("ga")).alias("lost"), F.sum("gf").alias("goals_for"),
        F.sum("ga").alias("goals_against"))
    t = t.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")) \
        .withColumn("points", 3 * F.col("won") + F.col("drawn"))
    w = Window.partitionBy("league_id", "season_id").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(), F.col("team_id"))
    return t.withColumn("rank", F.row_number().over(w)).select(
        "league_id", "season_id", "rank", "team_id", "team_name", "played", "won", "drawn", "lost", "goals_for",
        "goals_against", "goal_difference", "points")


LEAGUE_TABLE_SQL = f"""
WITH f AS (SELECT * FROM {SQL_SIDES} WHERE status = 'FT' AND stage = 'Regular Season' AND h.id IS NOT NULL
           AND a.id IS NOT NULL AND h.goals IS NOT NULL AND a.goals IS NOT NULL),
s AS (SELECT league_id, season_id, h.id AS team_id, h.name AS team_name, h.goals AS gf, a.goals AS ga, fetched_at AS ts FROM f
      UNION ALL
      SELECT league_id, season_id, a.id, a.name, a.goals, h.goals, fetched_at FROM f),
t AS (SELECT league_id, season_id, team_id, arg_max(team_name, row(ts, team_name)) AS team_name, count(*) AS played,
             count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
             count(*) FILTER (WHERE gf < ga) AS lost, CAST(sum(gf) AS BIGINT) AS goals_for,
             CAST(sum(ga) AS BIGINT) AS goals_against
      FROM s GROUP BY league_id, season_id, team_id)
SELECT league_id, season_id,
       CAST(row_number() OVER (PARTITION BY league_id, season_id
            ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC, team_id) AS INTEGER) AS rank,
       team_id, team_name, played, won, drawn, lost, goals_for, goals_against,
       goals_for - goals_against AS goal_difference, CAST(3 * won + drawn AS BIGINT) AS points
FROM t
"""
