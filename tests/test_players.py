"""Player-season jobs against their reference SQL, plus golden values on inline rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.operators import squads
from touchline.operators.profile import correlation_matrix
from touchline.operators.quantiles import exact_quantiles
from touchline.plans import players as P

from .conftest import assert_same_rows

CASES = [
    (P.active_players, P.ACTIVE_PLAYERS_SQL),
    (P.career_top_scorers, P.CAREER_TOP_SCORERS_SQL),
    (P.career_totals, P.CAREER_TOTALS_SQL),
    (P.describe_numeric, P.DESCRIBE_NUMERIC_SQL),
    (P.distinct_profile, P.DISTINCT_PROFILE_SQL),
    (P.efficient_scorers, P.EFFICIENT_SCORERS_SQL),
    (P.correlation_matrix, P.CORRELATION_MATRIX_SQL),
    (P.top_correlations, P.TOP_CORRELATIONS_SQL),
    (P.top_performers, P.TOP_PERFORMERS_SQL),
    (P.player_leaderboards, P.PLAYER_LEADERBOARDS_SQL),
    (P.player_rates, P.PLAYER_RATES_SQL),
    (P.squad_totals, P.SQUAD_TOTALS_SQL),
    (P.squad_profile, P.SQUAD_PROFILE_SQL),
    (P.top_scorer, P.TOP_SCORER_SQL),
    (P.player_retention, P.PLAYER_RETENTION_SQL),
    (P.position_breakdown, P.POSITION_BREAKDOWN_SQL),
    (P.season_keys, P.SEASON_KEYS_SQL),
    (P.standardize, P.STANDARDIZE_SQL),
    (P.impute_mode, P.IMPUTE_MODE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def _rows(spark, rows):
    cols = "player_id bigint, player_name string, season_id bigint, season_name string, team_id bigint, " \
           "team_name string, position bigint, appearances bigint, minutes_played bigint, goals bigint, assists bigint"
    return spark.createDataFrame(rows, cols)


def test_squad_profile_golden(spark):
    rows = [(i, f"p{i}", 1, "2023/2024", 7, "T", 25, 20, 1500, g, 1) for i, g in enumerate([32, 10, 29, 23])]
    out = squads.squad_profile(_rows(spark, rows)).collect()[0]
    assert out["avg_player_goals"] == 23.5
    assert out["total_goals_top5"] == 94
    assert out["goal_contribution_top5"] == 98
    assert out["total_players"] == 4


def test_retention_golden(spark):
    # Previous season: four players whose contributions total 101; three stay (78).
    prev = [(1, "a", 1, "2022/2023", 7, "T", 25, 10, 900, 40, 10),
            (2, "b", 1, "2022/2023", 7, "T", 25, 10, 900, 20, 8),
            (3, "c", 1, "2022/2023", 7, "T", 25, 10, 900, 0, 0),
            (4, "d", 1, "2022/2023", 7, "T", 25, 10, 900, 20, 3)]
    cur = [(1, "a", 2, "2023/2024", 7, "T", 25, 10, 900, 1, 1),
           (2, "b", 2, "2023/2024", 7, "T", 25, 10, 900, 1, 1),
           (3, "c", 2, "2023/2024", 7, "T", 25, 10, 900, 1, 1),
           (9, "z", 2, "2023/2024", 7, "T", 25, 10, 900, 1, 1)]
    out = {r["season_name"]: r for r in squads.player_retention(_rows(spark, prev + cur)).collect()}
    assert out["2023/2024"]["player_retention_rate"] == 0.75
    assert abs(out["2023/2024"]["retained_goal_contribution"] - 78 / 101) < 1e-9
    assert out["2022/2023"]["player_retention_rate"] == 0.0


def test_strip_accents_idempotent(spark, sf001):
    out = P.strip_accents(spark, sf001)
    again = out.select(*[F.col(c) for c in out.columns])
    from touchline.functions.text import strip_accents
    twice = again.select(strip_accents("player_name").alias("x"), "player_name")
    assert twice.filter(F.col("x") != F.col("player_name")).count() == 0
    # Composed and decomposed spellings (made up for the test) give one result.
    df = spark.createDataFrame([("José",), ("José",), (None,)], "n string")
    vals = [r[0] for r in df.select(strip_accents("n")).collect()]
    assert vals == ["Jose", "Jose", None]


def test_correlation_with_a_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0)], "a double, b double, c double")
    found = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert abs(found["a", "b"] - 1) < 1e-12 and found["a", "c"] is None and found["c", "c"] is None


@pytest.mark.parametrize("share", [0.5, 0.0, 0.25, 0.999, 1.0])
@pytest.mark.parametrize("sorted_rows", [100_000, 3])
def test_quantiles_are_exact_whatever_is_left_to_sort(spark, share, sorted_rows):
    rng = np.random.default_rng(2)
    columns = {"normal": rng.normal(size=2001), "ties": rng.integers(0, 3, 2001).astype(float), "halves": np.repeat([1.0, 2.0], 1001)[:2001],
               "wide": 10.0 ** rng.uniform(-200, 200, 2001), "gaps": np.where(rng.random(2001) < 0.6, np.nan, rng.random(2001))}
    rows = [[None if np.isnan(v) else float(v) for v in row] for row in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).selectExpr("*", "cast(null as double) empty")
    found = exact_quantiles(df, [*columns, "empty"], share, sorted_rows)
    assert found.pop("empty") is None
    assert found == {c: pytest.approx(np.nanquantile(v, share), rel=1e-12) for c, v in columns.items()}


def test_correlations_of_constant_and_sparse_columns(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(1e6, 1, 500)
    rows = [(float(a), float(a * 2 + b), 0.1, None if i % 3 else float(b), None) for i, (a, b) in enumerate(zip(x, rng.normal(size=500)))]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double").repartition(6)
    found = {(r["col_a"], r["col_b"]): r for r in correlation_matrix(df, list("abcde")).collect()}
    assert len(found) == 25
    assert found["a", "b"]["corr"] == pytest.approx(np.corrcoef(x, [r[1] for r in rows])[0, 1], rel=1e-9)
    sparse = [(r[0], r[3]) for r in rows if r[3] is not None]
    assert found["d", "a"]["corr"] == pytest.approx(np.corrcoef(*zip(*sparse))[0, 1], rel=1e-9) and found["a", "d"]["pairs"] == len(sparse)
    assert found["a", "c"]["corr"] is None and found["e", "e"]["pairs"] == 0 and found["e", "a"]["corr"] is None
