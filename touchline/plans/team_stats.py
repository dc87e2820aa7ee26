"""Jobs over the long team statistics table (match, team, statistic, location).

Values are a team's season-to-date figures at each match. "Identical rows
once" removes exact duplicates from repeated landings before any aggregate.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import calendar as cal
from touchline.operators import profile
from touchline.operators.strength import STRENGTH_WEIGHTS, minmax_normalize, team_strength as strength_of
from touchline.operators.topk import top_k_per_group
from touchline.operators.windows import SERIES_KEYS, compat_order, match_number, with_trailing_mean
from touchline.session import output_path
from touchline.sources.tables import read_table
from touchline.sources.writers import read_back

FORM_STATISTICS = list(STRENGTH_WEIGHTS)
# The five modelled statistics and the short codes used in wide column names.
MODEL_STATISTICS = {"Goals_average": "goals", "Goals Conceded_average": "conceded",
                    "Team Wins_percentage": "wins", "Cleansheets_percentage": "cleansheets",
                    "Failed To Score_percentage": "failed"}
SUMMARY_STATISTICS = ["Team Wins_percentage", "Goals_average", "Goals Conceded_average",
                      "Cleansheets_percentage"]


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team_match_stats")


def _distinct_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats(spark, data_dir).distinct()


# Reference SQL fragments shared by the statements below.
SQL_DISTINCT = "(SELECT DISTINCT * FROM team_match_stats)"
SQL_STRENGTH = """
SELECT team_id, match_date,
       sum(CASE WHEN statistic_location IN ('all', 'home', 'away') THEN
             CASE statistic_type WHEN 'Goals_average' THEN 1.0 WHEN 'Goals Conceded_average' THEN -0.8
                                 ELSE 1.2 END * coalesce(value, 0.0) ELSE 0.0 END) AS strength
FROM (SELECT DISTINCT * FROM team_match_stats)
WHERE match_date IS NOT NULL
  AND statistic_type IN ('Goals_average', 'Goals Conceded_average', 'Team Wins_percentage')
GROUP BY team_id, match_date"""
SQL_STRENGTH_NORM = f"""
WITH s AS ({SQL_STRENGTH}), b AS (SELECT min(strength) AS lo, max(strength) AS hi FROM s)
SELECT team_id, match_date, strength,
       CASE WHEN hi = lo THEN 0.5 ELSE (strength - lo) / (hi - lo) END AS strength_norm
FROM s, b"""


def team_strength(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Weighted strength per team and match date, with its min-max normalised form.

    ``compat`` reproduces the older pipeline's tripled strength (see the operator).
    """
    s = strength_of(_distinct_stats(spark, data_dir), compat=compat)
    return minmax_normalize(s, "strength", "strength_norm")


TEAM_STRENGTH_SQL = SQL_STRENGTH_NORM


def _series(spark: SparkSession, data_dir: str, types: list[str] | None) -> DataFrame:
    df = _stats(spark, data_dir)
    if types:
        df = df.filter(F.col("statistic_type").isin(*types))
    return df.filter(F.col("match_date").isNotNull())


def team_form(spark: SparkSession, data_dir: str, n: int = 3, compat: bool = False) -> DataFrame:
    """Trailing three-match mean of goals, conceded and win rate per team, statistic and location.

    ``compat`` reproduces the older pipeline, whose window ran over all of a
    team's rows (statistics and locations mixed) in date and landing order.
    """
    series = _series(spark, data_dir, FORM_STATISTICS)
    if compat:
        d = with_trailing_mean(series, "value", n, "form_value", ["team_id"], compat_order(series))
    else:
        d = with_trailing_mean(series, "value", n, "form_value")
    return d.select("match_id", "team_id", "match_date", "statistic_type", "statistic_location", "value",
                    "form_value")


def _rolling_sql(n: int, out: str, types: list[str] | None) -> str:
    where = "match_date IS NOT NULL"
    if types:
        where += " AND statistic_type IN (" + ", ".join(f"'{t}'" for t in types) + ")"
    return f"""
SELECT match_id, team_id, match_date, statistic_type, statistic_location, value,
       avg(value) OVER (PARTITION BY team_id, statistic_type, statistic_location
                        ORDER BY match_date, TRY_CAST(match_id AS BIGINT) NULLS FIRST, match_id, value NULLS FIRST,
                                 is_home NULLS FIRST, season_name NULLS FIRST, team_name NULLS FIRST
                        ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS {out}
FROM {SQL_DISTINCT} WHERE {where}"""


TEAM_FORM_SQL = _rolling_sql(3, "form_value", FORM_STATISTICS)


def rolling_mean(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Trailing n-row mean of every statistic per team, statistic and location."""
    d = with_trailing_mean(_series(spark, data_dir, None), "value", n, "value_rolling")
    return d.select("match_id", "team_id", "match_date", "statistic_type", "statistic_location", "value",
                    "value_rolling")


ROLLING_MEAN_SQL = _rolling_sql(3, "value_rolling", None)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, month, weekend flag, tournament half and home flag per match and team."""
    g = _stats(spark, data_dir).groupBy("match_id", "team_id", "match_date").agg(
        F.max(F.coalesce(F.col("is_home"), F.lit(False)).cast("int")).alias("home_advantage"))
    d = F.col("match_date")
    return g.select("match_id", "team_id", "match_date", cal.weekday(d).alias("weekday"),
                    F.month(d).cast("int").alias("month"), cal.is_weekend(d).alias("is_weekend"),
                    cal.tournament(d).alias("tournament"), F.col("home_advantage").cast("int"))


CALENDAR_FEATURES_SQL = """
SELECT match_id, team_id, match_date, CAST(isodow(match_date) - 1 AS INTEGER) AS weekday,
       CAST(month(match_date) AS INTEGER) AS month,
       CASE WHEN match_date IS NULL THEN NULL WHEN isodow(match_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN match_date IS NULL THEN NULL WHEN month(match_date) >= 7 THEN 'Apertura' ELSE 'Clausura' END AS tournament,
       CAST(max(CASE WHEN is_home THEN 1 ELSE 0 END) AS INTEGER) AS home_advantage
FROM team_match_stats GROUP BY match_id, team_id, match_date
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(_stats(spark, data_dir))


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM team_match_stats) WHERE nulls > 0"
    for c in ["match_id", "season_name", "match_date", "team_id", "team_name", "is_home", "statistic_type",
              "statistic_location", "value"])


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _distinct_stats(spark, data_dir).filter(
        F.col("statistic_type").isin(*SUMMARY_STATISTICS) & F.col("statistic_location").isin("all", "home", "away"))
    return d.groupBy("team_id", "season_name", "statistic_type").agg(F.avg("value").alias("mean_value"))


TEAM_SEASON_SUMMARY_SQL = f"""
SELECT team_id, season_name, statistic_type, avg(value) AS mean_value FROM {SQL_DISTINCT}
WHERE statistic_type IN ('Team Wins_percentage', 'Goals_average', 'Goals Conceded_average', 'Cleansheets_percentage')
  AND statistic_location IN ('all', 'home', 'away')
GROUP BY team_id, season_name, statistic_type
"""


def _mean_of(stat: str):
    return F.avg(F.when(F.col("statistic_type") == stat, F.col("value")))


def season_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    from touchline.functions.text import start_year
    d = _distinct_stats(spark, data_dir).filter(F.col("statistic_location") == "all")
    g = d.groupBy("team_id", "season_name").agg(
        _mean_of("Team Wins_percentage").alias("win_pct"), _mean_of("Goals_average").alias("goals"),
        _mean_of("Goals Conceded_average").alias("conceded"),
        _mean_of("Cleansheets_percentage").alias("cleansheet_pct"))
    out = g.select("team_id", "season_name", start_year("season_name").alias("start_year"), "win_pct", "goals",
                   "conceded", "cleansheet_pct")
    return out.orderBy("team_id", "start_year")


SEASON_TRENDS_SQL = f"""
SELECT team_id, season_name, TRY_CAST(split_part(replace(season_name, '/', '-'), '-', 1) AS INTEGER) AS start_year,
       avg(value) FILTER (WHERE statistic_type = 'Team Wins_percentage') AS win_pct,
       avg(value) FILTER (WHERE statistic_type = 'Goals_average') AS goals,
       avg(value) FILTER (WHERE statistic_type = 'Goals Conceded_average') AS conceded,
       avg(value) FILTER (WHERE statistic_type = 'Cleansheets_percentage') AS cleansheet_pct
FROM {SQL_DISTINCT} WHERE statistic_location = 'all'
GROUP BY team_id, season_name ORDER BY team_id, start_year
"""


def team_metric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means behind the team charts, by team and season and by team and home flag.

    Both breakdowns come from one scan with grouping sets.
    """
    d = _distinct_stats(spark, data_dir).filter(F.col("statistic_location") == "all")
    g = d.groupingSets([["team_id", "season_name"], ["team_id", "is_home"]], "team_id", "season_name", "is_home") \
        .agg(F.grouping_id().alias("_gid"), _mean_of("Goals_average").alias("goals"),
             _mean_of("Goals Conceded_average").alias("conceded"),
             _mean_of("Team Wins_percentage").alias("win_pct"))
    by_season = F.col("_gid") == 1  # is_home is the aggregated-away column
    return g.select(
        F.when(by_season, F.lit("season")).otherwise(F.lit("home")).alias("grouping"), "team_id",
        F.when(by_season, F.col("season_name")).alias("season_name"),
        F.when(~by_season, F.col("is_home")).alias("is_home"), "goals",
        F.when(by_season, F.col("conceded")).alias("conceded"),
        F.when(by_season, F.col("win_pct")).alias("win_pct"))


TEAM_METRIC_MEANS_SQL = f"""
SELECT 'season' AS "grouping", team_id, season_name, CAST(NULL AS BOOLEAN) AS is_home,
       avg(value) FILTER (WHERE statistic_type = 'Goals_average') AS goals,
       avg(value) FILTER (WHERE statistic_type = 'Goals Conceded_average') AS conceded,
       avg(value) FILTER (WHERE statistic_type = 'Team Wins_percentage') AS win_pct
FROM {SQL_DISTINCT} WHERE statistic_location = 'all' GROUP BY team_id, season_name
UNION ALL
SELECT 'home', team_id, NULL, is_home, avg(value) FILTER (WHERE statistic_type = 'Goals_average'), NULL, NULL
FROM {SQL_DISTINCT} WHERE statistic_location = 'all' GROUP BY team_id, is_home
"""


def season_features_of(stats: DataFrame) -> DataFrame:
    return stats.groupBy("team_id", "season_name").agg(
        *[_mean_of(s).alias(f"value_{code}") for s, code in MODEL_STATISTICS.items()])


def season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season, mean value of each modelled statistic as a column."""
    return season_features_of(_distinct_stats(spark, data_dir))


SEASON_FEATURES_SQL = f"""
SELECT team_id, season_name,
""" + ",\n".join(f"  avg(value) FILTER (WHERE statistic_type = '{s}') AS value_{c}" for s, c in MODEL_STATISTICS.items()) + f"""
FROM {SQL_DISTINCT} GROUP BY team_id, season_name
"""


def latest_team_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest statistics row of every series. One row is picked, so identical ones need not be removed before."""
    d = _stats(spark, data_dir).filter(F.col("match_date").isNotNull())
    best = top_k_per_group(d, SERIES_KEYS, [F.col("match_date").desc(), match_number().desc_nulls_last(),
                                            F.col("match_id").desc(), F.col("value").desc_nulls_last()], 1)
    return best.select("team_id", "statistic_type", "statistic_location", "match_id", "match_date", "value")


LATEST_TEAM_ROW_SQL = f"""
SELECT team_id, statistic_type, statistic_location, match_id, match_date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id, statistic_type, statistic_location
    ORDER BY match_date DESC, TRY_CAST(match_id AS BIGINT) DESC NULLS LAST, match_id DESC, value DESC NULLS LAST) AS rn
  FROM {SQL_DISTINCT} WHERE match_date IS NOT NULL) WHERE rn = 1
"""

MODEL_KEYS = ["team_id", "match_id", "match_date", "season_name", "is_home"]


def model_features_of(stats: DataFrame, form_n: int = 3) -> DataFrame:
    """Wide model table: per team and match, mean value and form of the modelled statistics.

    The pivot is a conditional-average aggregate with partial aggregation before its
    shuffle. Null keys are kept as groups. A match with other statistics only keeps its
    row; those statistics pass the form window by.
    """
    modelled = F.coalesce(F.col("statistic_type").isin(*MODEL_STATISTICS), F.lit(False))
    d = with_trailing_mean(stats.filter(modelled), "value", form_n, "_form")
    d = d.withColumn("form_value", F.when(F.col("statistic_type").isin(*FORM_STATISTICS), F.col("_form")))
    others = stats.filter(~modelled).select(*MODEL_KEYS).distinct()
    d = d.select(*MODEL_KEYS, "statistic_type", "value", "form_value").unionByName(others, allowMissingColumns=True)
    aggs = [_mean_of(s).alias(f"value_{c}") for s, c in MODEL_STATISTICS.items()]
    aggs += [F.avg(F.when(F.col("statistic_type") == s, F.col("form_value"))).alias(f"form_value_{MODEL_STATISTICS[s]}")
             for s in FORM_STATISTICS]
    return d.groupBy(*MODEL_KEYS).agg(*aggs)


def build_model_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the model feature table (overwriting) and return it as read back."""
    path = output_path(spark, out_dir, "model_features")
    model_features_of(_stats(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


BUILD_MODEL_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM team_match_stats),
f AS (SELECT *, CASE WHEN match_date IS NOT NULL AND statistic_type IN ('Goals_average', 'Goals Conceded_average', 'Team Wins_percentage')
        THEN avg(value) OVER (PARTITION BY team_id, statistic_type, statistic_location, match_date IS NULL
             ORDER BY match_date, TRY_CAST(match_id AS BIGINT) NULLS FIRST, match_id, value NULLS FIRST,
                                 is_home NULLS FIRST, season_name NULLS FIRST, team_name NULLS FIRST
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS form_value FROM d)
SELECT team_id, match_id, match_date, season_name, is_home,
""" + ",\n".join(f"  avg(value) FILTER (WHERE statistic_type = '{s}') AS value_{c}" for s, c in MODEL_STATISTICS.items()) + ",\n" + \
    ",\n".join(f"  avg(form_value) FILTER (WHERE statistic_type = '{s}') AS form_value_{MODEL_STATISTICS[s]}" for s in FORM_STATISTICS) + """
FROM f GROUP BY team_id, match_id, match_date, season_name, is_home
"""


def chronological_positions(rows: DataFrame, date_col: str = "match_date",
                            tie_order: list | None = None) -> DataFrame:
    """Add ``_pos``: the 1-based position of each row in time order (null dates last).

    Rows are dealt into ranges of the whole order, so neither a busy date nor the undated rows meet in
    one task. They are stored in order with their place in the range; what the ranges before hold is added.
    Finding the ranges reads them once more, so they are stored before that too.
    """
    path = output_path(rows.sparkSession, None, "rows-to-order")
    rows.write.parquet(path)
    rows = read_back(rows.sparkSession, path, rows.schema)
    tie_order = tie_order or [match_number("match_id").asc_nulls_last(), F.col("match_id"), F.col("team_id")]
    order = [F.col(date_col).asc_nulls_last(), *tie_order]
    # The id counts a range's rows in its low 33 bits and the ranges above them.
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    path = output_path(rows.sparkSession, None, "rows-in-order")
    placed.write.parquet(path)
    placed = read_back(rows.sparkSession, path, placed.schema).withColumn("_range", F.shiftright("_id", 33))
    # One row a range.
    earlier = Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")) \
        .select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_id").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(sizes), "_range").select(*rows.columns, (F.col("_before") + place).alias("_pos"))


def chronological_split_of(rows: DataFrame, test_size: float = 0.2, date_col: str = "match_date",
                           tie_order: list | None = None) -> DataFrame:
    """Label the earliest ``floor((1 - test_size) * n)`` rows 'train', the rest 'test'."""
    pos = chronological_positions(rows, date_col, tie_order)
    n = pos.agg(F.count(F.lit(1))).scalar()  # of the stored rows, not worked out again
    keep = F.floor(n.cast("decimal(38,0)") * F.lit(Decimal(str(1 - test_size)))).cast("bigint")
    return pos.withColumn("split", F.when(F.col("_pos") <= keep, F.lit("train")).otherwise(F.lit("test"))).drop("_pos")


def chronological_folds(rows: DataFrame, folds: int, date_col: str = "match_date",
                        tie_order: list | None = None) -> DataFrame:
    """Add ``_fold`` in 0..folds-1: contiguous blocks of rows in time order."""
    pos = chronological_positions(rows, date_col, tie_order)
    n = pos.agg(F.count(F.lit(1))).scalar()
    return pos.withColumn("_fold", F.least(F.floor((F.col("_pos") - 1) * folds / n), F.lit(folds - 1)).cast("int"))


def split_rows(stats: DataFrame) -> DataFrame:
    """Distinct (match, team) pairs with their latest known match date."""
    return stats.groupBy("match_id", "team_id").agg(F.max("match_date").alias("match_date"))


def chronological_split(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    out = chronological_split_of(split_rows(_stats(spark, data_dir)), test_size)
    return out.select("match_id", "team_id", "match_date", "split")


CHRONOLOGICAL_SPLIT_SQL = """
WITH r AS (SELECT match_id, team_id, max(match_date) AS match_date FROM team_match_stats GROUP BY match_id, team_id),
o AS (SELECT *, row_number() OVER (ORDER BY match_date NULLS LAST, TRY_CAST(match_id AS BIGINT) NULLS LAST, match_id, team_id) AS pos,
             count(*) OVER () AS n FROM r)
SELECT match_id, team_id, match_date, CASE WHEN pos <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM o
"""


def strength_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of raw team strength, every bin listed."""
    s = strength_of(_distinct_stats(spark, data_dir)).filter(F.col("strength").isNotNull())
    bounds = s.agg(F.min("strength").alias("lo"), F.max("strength").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("strength") - lo) / width) + 1, F.lit(bins))).cast("int")
    counts = s.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select("bin", (lo + (F.col("bin") - 1) * width).alias("bin_lo"), (lo + F.col("bin") * width).alias("bin_hi"),
                      F.coalesce(F.col("count"), F.lit(0)).alias("count"))


STRENGTH_HISTOGRAM_SQL = f"""
WITH s AS (SELECT * FROM ({SQL_STRENGTH}) WHERE strength IS NOT NULL),
b AS (SELECT min(strength) AS lo, max(strength) AS hi, (max(strength) - min(strength)) / 20.0 AS w FROM s),
c AS (SELECT CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((strength - lo) / w) + 1, 20) END AS INTEGER) AS bin,
             count(*) AS cnt FROM s, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS bin_lo, lo + g.bin * w AS bin_hi,
       coalesce(c.cnt, 0) AS count
FROM range(1, 21) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
"""


def context_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean normalised strength per team; mean win rate by home flag and by tournament."""
    d = _distinct_stats(spark, data_dir)
    s = minmax_normalize(strength_of(d), "strength", "strength_norm")
    by_team = s.groupBy("team_id").agg(F.avg("strength_norm").alias("mean_value")).select(
        F.lit("team").alias("dimension"), F.col("team_id").cast("string").alias("level"), "mean_value")
    wins = d.filter((F.col("statistic_type") == "Team Wins_percentage") & (F.col("statistic_location") == "all"))
    by_home = wins.groupBy("is_home").agg(F.avg("value").alias("mean_value")).select(
        F.lit("home").alias("dimension"), F.col("is_home").cast("string").alias("level"), "mean_value")
    by_tour = wins.filter(F.col("match_date").isNotNull()).groupBy(cal.tournament("match_date").alias("level")) \
        .agg(F.avg("value").alias("mean_value")).select(F.lit("tournament").alias("dimension"), "level", "mean_value")
    return by_team.unionByName(by_home).unionByName(by_tour)


CONTEXT_EFFECTS_SQL = f"""
WITH s AS ({SQL_STRENGTH_NORM}),
w AS (SELECT * FROM {SQL_DISTINCT} WHERE statistic_type = 'Team Wins_percentage' AND statistic_location = 'all')
SELECT 'team' AS dimension, CAST(team_id AS VARCHAR) AS level, avg(strength_norm) AS mean_value FROM s GROUP BY team_id
UNION ALL
SELECT 'home', CASE WHEN is_home IS NULL THEN NULL WHEN is_home THEN 'true' ELSE 'false' END, avg(value) FROM w GROUP BY is_home
UNION ALL
SELECT 'tournament', CASE WHEN month(match_date) >= 7 THEN 'Apertura' ELSE 'Clausura' END, avg(value)
FROM w WHERE match_date IS NOT NULL GROUP BY 2
"""


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts and approximate quartiles of values per statistic type (bounded memory)."""
    return profile.approx_quartiles(_stats(spark, data_dir), "statistic_type", "value")
