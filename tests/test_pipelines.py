"""The engineered long table agrees with the standalone feature jobs, row for row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.plans import fixtures as FX
from touchline.plans import pipelines as PP
from touchline.plans import team_stats as TS
from touchline.sources.tables import read_table

from .conftest import assert_same_rows

KEY = ["match_id", "team_id", "match_date", "statistic_type", "statistic_location", "value"]


@pytest.fixture(scope="module")
def engineered(spark, sf001):
    stats = read_table(spark, sf001, "team_match_stats")
    return PP.engineered_dataset_of(stats, read_table(spark, sf001, "fixtures"),
                                    read_table(spark, sf001, "player_seasons")).cache()


def test_keeps_every_distinct_statistics_row_once(spark, sf001, engineered):
    assert engineered.count() == read_table(spark, sf001, "team_match_stats").distinct().count()


def test_form_matches_team_form(spark, sf001, engineered):
    form = TS.team_form(spark, sf001).select(*KEY, F.round("form_value", 9).alias("f"))
    rows = engineered.filter(F.col("statistic_type").isin(*TS.FORM_STATISTICS) & F.col("match_date").isNotNull())
    got = rows.select(*KEY, F.round("form_value", 9).alias("f"))
    assert got.count() == form.count()
    assert got.exceptAll(form).count() == 0 and form.exceptAll(got).count() == 0


def test_strength_matches_team_strength(spark, sf001, engineered):
    s = TS.team_strength(spark, sf001).select("team_id", "match_date", F.col("strength_norm").alias("s"))
    got = engineered.filter(F.col("match_date").isNotNull()).select("team_id", "match_date", "strength_norm").distinct()
    j = got.join(s, ["team_id", "match_date"], "left")
    assert j.filter(~F.col("strength_norm").eqNullSafe(F.col("s")) & (F.abs(F.col("strength_norm") - F.col("s")) > 1e-9)
                    | F.col("s").isNull() & F.col("strength_norm").isNotNull()).count() == 0


def test_opponent_strength_matches_nearest_strength(spark, sf001, engineered):
    n = FX.nearest_strength(spark, sf001).select("match_id", "team_id", "match_date", "opponent_id",
                                                 F.col("opponent_strength").alias("o"))
    got = engineered.select("match_id", "team_id", "match_date", "opponent_id", "opponent_strength").distinct()
    j = got.join(n, ["match_id", "team_id", "match_date", "opponent_id"], "left")
    bad = j.filter(~(F.col("opponent_strength").eqNullSafe(F.col("o"))
                     | (F.abs(F.col("opponent_strength") - F.col("o")) < 1e-9)))
    assert bad.count() == 0


def test_outcome_matches_match_outcome(spark, sf001, engineered):
    o = FX.match_outcome(spark, sf001).select(F.col("fixture_id").cast("string").alias("match_id"), "team_id",
                                              F.col("outcome").alias("o"))
    got = engineered.select("match_id", "team_id", "match_outcome").distinct()
    j = got.join(o, ["match_id", "team_id"], "left")
    assert j.filter(~F.col("match_outcome").eqNullSafe(F.col("o"))).count() == 0
    assert got.filter(F.col("match_outcome").isNotNull()).count() > 0


def test_exploration_report_counts_what_it_wrote(spark, sf0001):
    import tempfile
    out = PP.exploration_report(spark, sf0001, tempfile.mkdtemp(prefix="explore-"))
    rows = {r["table"]: r for r in out.collect()}
    assert rows["null_counts"]["rows"] == TS.null_counts(spark, sf0001).count()
    assert rows["season_features"]["rows"] == TS.season_features(spark, sf0001).count()
    for r in rows.values():
        assert spark.read.parquet(r["path"]).count() == r["rows"]


def test_undated_rows_keep_their_opponent(spark, sf0001):
    stats, fixtures = read_table(spark, sf0001, "team_match_stats"), read_table(spark, sf0001, "fixtures")
    undated = stats.withColumn("match_date", F.when(F.col("team_id") % 2 == 0, F.col("match_date")))
    out = PP.engineered_dataset_of(undated, fixtures).filter("match_date is null")
    assert out.filter("opponent_id is not null").count() > 0.9 * out.count() > 0


def test_squad_join_fills_only_its_own_columns(spark, sf001):
    assert_same_rows(PP.join_squad_features(spark, sf001), sf001, PP.JOIN_SQUAD_FEATURES_SQL)


def test_squads_of_a_season_under_both_spellings(spark):
    squad = spark.createDataFrame([(1, "2023-2024", 5), (1, "2023/2024", 9), (2, "2023-2024", 7)], "team_id long, season_name string, total_players long")
    squad = squad.select("*", *[F.lit(None).cast("double").alias(c) for c in PP.SQUAD_FEATURES[1:]])
    rows = spark.createDataFrame([(1, "2023-2024"), (2, "2023/2024"), (3, None), (1, None)], "team_id long, season_name string")
    found = PP.with_squad_features(rows, squad, fill=0)
    assert {(r["team_id"], r["season_name"], r["total_players"], r["avg_player_goals"]) for r in found.collect()} == {
        (1, "2023-2024", 9, 0.0), (2, "2023/2024", 7, 0.0), (3, None, 0, 0.0), (1, None, 0, 0.0)}
    assert PP.with_squad_features(rows, squad).filter("total_players is null").count() == 2
