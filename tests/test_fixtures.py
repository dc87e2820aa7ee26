"""Fixture jobs against reference SQL; the as-of lookup against brute force; edge rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from touchline.plans import fixtures as FX
from touchline.sources.fixtures import current_fixtures
from touchline.sources.tables import read_table
from touchline.sources.writers import VersionedTable

from .conftest import assert_same_rows, run_sql

CASES = [
    (FX.parse_kickoff, FX.PARSE_KICKOFF_SQL),
    (FX.referee_assignments, FX.REFEREE_ASSIGNMENTS_SQL),
    (FX.match_outcome, FX.MATCH_OUTCOME_SQL),
    (FX.attach_opponent, FX.ATTACH_OPPONENT_SQL),
    (FX.two_leg_winners, FX.TWO_LEG_WINNERS_SQL),
    (FX.matchday_numbers, FX.MATCHDAY_NUMBERS_SQL),
    (FX.progress_bins, FX.PROGRESS_BINS_SQL),
    (FX.phase_effects, FX.PHASE_EFFECTS_SQL),
    (FX.fixture_team_stats, FX.FIXTURE_TEAM_STATS_SQL),
    (FX.fixture_lineups, FX.FIXTURE_LINEUPS_SQL),
    (FX.ingest_coverage, FX.INGEST_COVERAGE_SQL),
    (FX.matchup_squads, FX.MATCHUP_SQUADS_SQL),
    (FX.nearest_strength, FX.NEAREST_STRENGTH_SQL),
    (FX.confusion_matrix, FX.CONFUSION_MATRIX_SQL),
    (FX.class_report, FX.CLASS_REPORT_SQL),
    (FX.classification_metrics, FX.CLASSIFICATION_METRICS_SQL),
    (FX.melt_metrics, FX.MELT_METRICS_SQL),
    (FX.roc_auc, FX.ROC_AUC_SQL),
    (FX.regression_metrics, FX.REGRESSION_METRICS_SQL),
    (FX.ingest_fixtures, FX.INGEST_FIXTURES_SQL),
    (FX.league_table, FX.LEAGUE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_approx_distinct_players_within_5pct(spark, sf001):
    got = dict(FX.approx_distinct_players(spark, sf001).collect())
    _, exact = run_sql(sf001, "SELECT season_id, count(DISTINCT l.player_id) FROM "
                              "(SELECT season_id, unnest(lineups) AS l FROM fixtures) GROUP BY 1")
    for season, n in exact:
        assert abs(got[season] - n) <= 0.05 * n


def test_current_fixture_prefers_latest_then_status(spark):
    rows = [(1, "2024-01-01 10:00:00", "NS"), (1, "2024-01-02 10:00:00", "FT"),
            (1, "2024-01-02 10:00:00", "HT"), (2, "2024-01-01 10:00:00", "NS")]
    df = spark.createDataFrame(rows, "fixture_id bigint, fetched_at string, status string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    got = {r["fixture_id"]: r["status"] for r in current_fixtures(df).collect()}
    assert got == {1: "HT", 2: "NS"}


def test_lineups_are_dealt_out_before_they_are_sorted(spark):
    lineup = "array<struct<player_id:bigint,player_name:string,team_id:bigint,position:string,details:array<struct<type_id:bigint,name:string,code:string,value:double>>>>"
    rows = spark.range(4).selectExpr("id % 2 AS fixture_id", "7L AS season_id", "id AS fetched_at", "'FT' AS status",
                                     f"from_json('[{{\"player_id\": ' || id || '}}]', '{lineup}') AS lineups")
    found = FX.fixture_lineups_of(rows)
    assert sorted((r["fixture_id"], r["player_id"]) for r in found.collect()) == [(0, 2), (1, 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan.split("Exchange")[-1]  # a split holds far more lineups than a part


def test_ingest_fixtures_rerun_is_stable(spark, sf0001, tmp_path):
    out = str(tmp_path)
    first = sorted(tuple(r) for r in FX.ingest_fixtures(spark, sf0001, out).collect())
    again = sorted(tuple(r) for r in FX.ingest_fixtures(spark, sf0001, out).collect())
    assert first == again
    assert len(first) == len({r[0] for r in first})


def test_ingest_fixtures_keeps_what_earlier_landings_brought(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "fixtures")
    late = F.col("fixture_id") % 2 == 0
    for name, part in (("late", raw.filter(late)), ("early", raw.filter(~late)), ("whole", raw)):
        part.write.parquet(f"{tmp_path}/{name}/fixtures.parquet")
    for name, out in (("late", "parts"), ("early", "parts"), ("late", "parts"), ("whole", "once")):
        FX.ingest_fixtures(spark, f"{tmp_path}/{name}", f"{tmp_path}/{out}")
    for table in ("quarantine", "current", "matches", "team_stats", "lineups"):
        parts, once = (sorted(map(str, VersionedTable(spark, f"{tmp_path}/{out}/fixtures_landed/{table}").read().collect()))
                       for out in ("parts", "once"))
        assert parts == once and (once or table == "quarantine"), table


def test_filter_scope_pushes_ids_and_matches_names_loosely(spark, sf001):
    from touchline.operators.scope import filter_scope
    df = spark.createDataFrame([(1, 10, "Club A "), (1, 11, "club a"), (2, 10, "Club B")],
                               "league_id bigint, season_id bigint, team_name string")
    assert filter_scope(df, league_id=1, team_name="CLUB A").count() == 2
    assert filter_scope(df, league_id=1, season_id=10, team_name="club a").count() == 1
    assert filter_scope(df).count() == 3
    plan = filter_scope(read_table(spark, sf001, "fixtures"), league_id=1, season_id=2)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "EqualTo(league_id,1)" in plan and "EqualTo(season_id,2)" in plan
