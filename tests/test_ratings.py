"""Opponent-adjusted ratings against a direct solution; line-up records against reference SQL."""

import itertools

import numpy as np
import pandas as pd
import pytest

from tests.conftest import assert_same_rows
from touchline.plans import ratings as ra
from touchline.sources.fixtures import finished_fixtures
from touchline.sources.tables import read_table


def solved(games: list[tuple[int, int, int]]) -> dict[int, float]:
    """Ratings of (home, away, home lead) games by the dense system."""
    teams = sorted({t for g in games for t in g[:2]})
    system, right = 2 * np.eye(len(teams)), np.ones(len(teams))
    for home, away, lead in games:
        h, a = teams.index(home), teams.index(away)
        system[h, h] += 1
        system[a, a] += 1
        system[h, a] -= 1
        system[a, h] -= 1
        right[h] += np.sign(lead) / 2
        right[a] -= np.sign(lead) / 2
    return dict(zip(teams, np.linalg.solve(system, right)))


def test_ratings_solve_the_system_of_every_season(spark, sf001):
    games: dict[int, list] = {}
    for r in finished_fixtures(read_table(spark, sf001, "fixtures")).collect():
        games.setdefault(r["season_id"], []).append((r["home_team_id"], r["away_team_id"], r["home_score"] - r["away_score"]))
    got = {(r["season_id"], r["team_id"]): r for r in ra.opponent_adjusted_ratings(spark, sf001).collect()}
    want = {(s, t): v for s, g in games.items() for t, v in solved(g).items()}
    assert got.keys() == want.keys()
    for (season, team), r in got.items():
        mine = [lead if home == team else -lead for home, away, lead in games[season] if team in (home, away)]
        assert r["rating"] == pytest.approx(want[season, team], abs=1e-6)
        assert (r["played"], r["wins"], r["losses"]) == (len(mine), sum(x > 0 for x in mine), sum(x < 0 for x in mine))


def pairs(games: list[tuple[int, int, int, int]]) -> pd.DataFrame:
    """Made-up pairs of teams: (team, opponent, wins, losses), seen from both."""
    rows = [(1, t, o, w + x, w, x) for t, o, w, x in games] + [(1, o, t, w + x, x, w) for t, o, w, x in games]
    return pd.DataFrame(rows, columns=["season_id", "team_id", "opponent_id", "fixtures", "wins", "losses"])


def test_one_fixture_and_very_many():
    assert ra.season_ratings(pairs([(7, 9, 1, 0)]))["rating"].tolist() == pytest.approx([0.625, 0.375])
    many = pairs([(t, o, 3_000_000 * (t + o) % 7_000_001, 1_000_000) for t, o in itertools.combinations(range(12), 2)] + [(11, 12, 1, 0)])
    got = ra.season_ratings(many)
    system = np.diag(2.0 + got["played"].to_numpy())
    for r in many.itertuples():
        system[r.team_id, r.opponent_id] -= r.fixtures
    want = np.linalg.solve(system, 1 + (got["wins"] - got["losses"]) / 2)
    assert got["rating"].tolist() == pytest.approx(want.tolist(), abs=1e-6)
    assert got["rating"].mean() == pytest.approx(0.5, abs=1e-6)


def test_lineup_strength_matches_sql(spark, sf001):
    assert_same_rows(ra.lineup_strength(spark, sf001), sf001, ra.LINEUP_STRENGTH_SQL)


def test_lineup_records_are_of_earlier_fixtures_only(spark, sf001):
    def fixture(no, at, entries, status="FT"):
        lineups = [(p, None, t, None, None, [(None, n, None, v) for n, v in details]) for p, t, details in entries]
        return (no, 1, at, status, [(1, "A", "home", 1), (2, "B", "away", 0)], lineups)
    # Made-up fixtures: 2 and 3 start together; one player changes sides, one is listed twice, one has no id.
    rows = [fixture(1, "2024-01-01 18:00:00", [(5, 1, [("Goals", 1.0), ("Goals", 2.0), ("Rating", None)]), (6, 2, [("Rating", 8.0)])]),
            fixture(2, "2024-01-08 18:00:00", [(5, 2, [("Goals", 4.0)]), (5, 2, [("Goals", 3.0)]), (None, 2, []), (6, 2, [])]),
            fixture(3, "2024-01-08 18:00:00", [(5, 1, [])]), fixture(4, "2024-01-09 18:00:00", [(5, 1, [])]),
            fixture(5, "no time", [(5, 1, [("Goals", 9.0)])]), fixture(6, "2024-01-01 10:00:00", [(5, 1, [("Goals", 9.0)])], "CANC")]
    schema = read_table(spark, sf001, "fixtures").schema
    made_up = [tuple({"fixture_id": r[0], "season_id": r[1], "starting_at": r[2], "status": r[3], "participants": r[4],
                      "lineups": r[5]}.get(c) for c in schema.fieldNames()) for r in rows]
    got = {(r["fixture_id"], r["is_home"]): tuple(r)[3:] for r in ra.lineup_strength_of(spark.createDataFrame(made_up, schema)).collect()}
    assert got == {(1, True): (1, 0, 0.0, 0.0, 0.0, None), (1, False): (1, 0, 0.0, 0.0, 0.0, None),
                   (2, True): (0, 0, 0.0, 0.0, 0.0, None), (2, False): (2, 2, 0.0, 2.0, 0.0, 8.0),
                   (3, True): (1, 1, 0.0, 2.0, 0.0, None), (3, False): (0, 0, 0.0, 0.0, 0.0, None),
                   (4, True): (1, 1, 0.0, 6.0, 0.0, None), (4, False): (0, 0, 0.0, 0.0, 0.0, None)}
