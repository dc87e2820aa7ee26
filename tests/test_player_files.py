"""Drifted player files: alias resolution, union by name and conforming, on small CSV files written here."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from touchline.plans import pipelines as PP
from touchline.sources import player_files as pf
from touchline.sources.tables import PLAYER_SEASONS

from .conftest import assert_same_rows

# Made-up player rows for the test; one file per header layout.
WIDE = ("\ufeffplayer_id,player_name,season_id,season_name,team_id,team_name,position,jersey_number,appearances,"
        "minutes_played,goals,assists,shots_total,shots_on_target,passes_total,passes_accuracy,tackles,interceptions\n"
        "1,Ana Pe\u0301rez,10,2023/2024,7,Club A ,25,9,12,900,5,2,20,8,300,81.5,10,4\n"
        "2,Bo,10,2023/2024,7,Club A,26,,3,120,0,0,,,,,,\n")
BASIC = ("team_id,team_name,player_id,name,season,position,apps,minutes,goals,assists\n"
         "8,Club B,3,Cy,2023/2024,24,30,2500,11,4\n"
         "8,Club B,4,,2023/2024,,0,0,0,0\n")


@pytest.fixture(scope="module")
def files():
    root = tempfile.mkdtemp(prefix="player-files-")
    paths = []
    for name, text in [("wide", WIDE), ("basic", BASIC)]:
        folder = os.path.join(root, name)
        os.makedirs(folder)
        with open(os.path.join(folder, "players.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
        paths.append(folder)
    return paths


def test_resolve_aliases_prefers_declared_names(spark):
    df = spark.createDataFrame([(1, "x", "y", "2023")], "player_id int, name string, player_name string, season string")
    out = pf.resolve_aliases(df, pf.PLAYER_ALIASES, pf.PLAYER_SUBSTRINGS)
    assert out.columns == ["player_id", "name", "player_name", "season_name"]


def test_substring_rule_finds_a_match_column(spark):
    df = spark.createDataFrame([("5", "2023")], "the_match_id string, season_label string")
    out = pf.resolve_aliases(df, substrings=pf.MATCH_SUBSTRINGS)
    assert out.columns == ["match_id", "season_name"]


def test_union_by_name_fills_missing_columns_with_null(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(3,)], "y int")
    assert {tuple(r) for r in pf.union_by_name([a, b]).collect()} == {(1, 2), (None, 3)}


def test_read_player_files_aligns_and_types(spark, files):
    df = pf.read_player_files(spark, files)
    assert df.columns == PLAYER_SEASONS.fieldNames() + ["source_file"]
    assert [(f.name, f.dataType) for f in df.drop("source_file").schema] == \
        [(f.name, f.dataType) for f in PLAYER_SEASONS]
    rows = {r["player_id"]: r for r in df.collect()}
    assert len(rows) == 4
    # Header byte-order mark dropped, blanks and decomposed accents kept as written.
    assert rows[1]["player_name"] == "Ana Pe\u0301rez" and rows[1]["team_name"] == "Club A "
    assert rows[1]["passes_accuracy"] == 81.5 and rows[1]["jersey_number"] == 9
    # Basic layout: aliases resolved, extended measures null (carried by another file).
    assert rows[3]["season_name"] == "2023/2024" and rows[3]["minutes_played"] == 2500
    assert rows[3]["appearances"] == 30 and rows[3]["shots_total"] is None
    assert rows[4]["player_name"] is None and rows[4]["position"] is None
    assert rows[2]["jersey_number"] is None
    assert all(r["source_file"].endswith("players.csv") for r in rows.values())


def test_conform_adds_absent_measures_as_zero_and_descriptors_as_empty(spark):
    df = spark.createDataFrame([(1, 7, "5")], "player_id long, team_id long, goals string")
    out = pf.conform_schema(df, PLAYER_SEASONS, measures=pf.PLAYER_MEASURES, descriptors=pf.PLAYER_DESCRIPTORS,
                            required=pf.PLAYER_KEYS)
    r = out.first()
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in PLAYER_SEASONS]
    assert (r["goals"], r["appearances"], r["minutes_played"], r["assists"]) == (5, 0, 0, 0)
    assert (r["player_name"], r["team_name"], r["season_name"]) == ("", "", "")
    assert r["position"] is None and r["shots_total"] is None


def test_conform_bad_number_becomes_null(spark):
    df = spark.createDataFrame([(1, 7, "n/a")], "player_id long, team_id long, goals string")
    assert pf.conform_schema(df, PLAYER_SEASONS).first()["goals"] is None


def test_conform_raises_on_missing_key(spark):
    df = spark.createDataFrame([(1,)], "player_id long")
    with pytest.raises(ValueError):
        pf.conform_schema(df, PLAYER_SEASONS, required=pf.PLAYER_KEYS)


def test_squad_features_match_sql(spark, sf001):
    assert_same_rows(PP.squad_features(spark, sf001), sf001, PP.SQUAD_FEATURES_SQL)


def test_build_squad_features_from_files(spark, files):
    out_dir = tempfile.mkdtemp(prefix="squad-out-")
    df = PP.build_squad_features(spark, files, out_dir)
    rows = {(r["team_id"], r["season_name"]): r for r in df.collect()}
    assert set(rows) == {(7, "2023/2024"), (8, "2023/2024")}
    assert rows[(8, "2023/2024")]["total_players"] == 2 and rows[(8, "2023/2024")]["avg_player_goals"] == 5.5
    # Written with overwrite: a rerun replaces the table instead of appending.
    again = PP.build_squad_features(spark, files, out_dir)
    assert again.count() == 2
    assert again.filter(F.col("team_name").isNull()).count() == 0


def test_category_files_take_season_and_category_from_the_path(spark):
    root = tempfile.mkdtemp(prefix="categories-")
    # Made-up category files, written with a byte-order mark as spreadsheet tools do.
    for season, category, rows in [("2022-2023", "scoring", "7,Club A,goals,all,count,30\n"),
                                   ("2023-2024", "defensive", "8,Club B,cleansheets,home,percentage,41.5\n")]:
        folder = os.path.join(root, f"team_stats_{season}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"team_{category}_stats_{season}.csv"), "w", encoding="utf-8") as fh:
            fh.write("\ufeffteam_id,team_name,statistic,location,metric,value\n" + rows)
    df = pf.read_category_files(spark, os.path.join(root, "team_stats_*", "*.csv"))
    got = {(r["team_id"], r["season_name"], r["category"], r["value"]) for r in df.collect()}
    assert got == {("7", "2022-2023", "scoring", "30"), ("8", "2023-2024", "defensive", "41.5")}
