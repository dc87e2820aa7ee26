"""Team statistics jobs against their reference SQL, with golden and property checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.operators.strength import team_strength as strength_of
from touchline.plans import team_stats as TS

from .conftest import assert_same_rows, run_sql

CASES = [
    (TS.team_strength, TS.TEAM_STRENGTH_SQL),
    (TS.team_form, TS.TEAM_FORM_SQL),
    (TS.rolling_mean, TS.ROLLING_MEAN_SQL),
    (TS.calendar_features, TS.CALENDAR_FEATURES_SQL),
    (TS.null_counts, TS.NULL_COUNTS_SQL),
    (TS.team_season_summary, TS.TEAM_SEASON_SUMMARY_SQL),
    (TS.season_trends, TS.SEASON_TRENDS_SQL),
    (TS.team_metric_means, TS.TEAM_METRIC_MEANS_SQL),
    (TS.season_features, TS.SEASON_FEATURES_SQL),
    (TS.latest_team_row, TS.LATEST_TEAM_ROW_SQL),
    (TS.build_model_features, TS.BUILD_MODEL_FEATURES_SQL),
    (TS.chronological_split, TS.CHRONOLOGICAL_SPLIT_SQL),
    (TS.strength_histogram, TS.STRENGTH_HISTOGRAM_SQL),
    (TS.context_effects, TS.CONTEXT_EFFECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_strength_golden(spark):
    rows = []
    for loc, g, c, w in [("all", 1.15, 1.13, 40.0), ("home", 1.4, 1.1, 50.0), ("away", 0.9, 1.15, 50.0)]:
        rows += [("1", "2023-2024", 7, loc, "Goals_average", g), ("1", "2023-2024", 7, loc, "Goals Conceded_average", c),
                 ("1", "2023-2024", 7, loc, "Team Wins_percentage", w)]
    df = spark.createDataFrame(rows, "match_id string, season_name string, team_id bigint, statistic_location string, "
                                     "statistic_type string, value double") \
        .withColumn("match_date", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    out = strength_of(df).collect()[0]
    assert abs(out["strength"] - 168.746) < 1e-9


def test_strength_compat_golden(spark):
    rows = []
    for loc, g, c, w in [("all", 1.15, 1.13, 40.0), ("home", 1.4, 1.1, 50.0), ("away", 0.9, 1.15, 50.0)]:
        rows += [("1", 7, loc, "Goals_average", g), ("1", 7, loc, "Goals Conceded_average", c),
                 ("1", 7, loc, "Team Wins_percentage", w)]
    df = spark.createDataFrame(rows, "match_id string, team_id bigint, statistic_location string, "
                                     "statistic_type string, value double") \
        .withColumn("match_date", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    assert abs(strength_of(df, compat=True).first()["strength"] - 506.238) < 1e-9


def test_form_compat_golden(spark):
    from touchline.operators.windows import compat_order, with_trailing_mean
    cells = [("Team Wins_percentage", [36.84, 71.43, 28.57]), ("Goals_average", [1.39, 1.58, 1.21]),
             ("Goals Conceded_average", [1.47, 1.16, 1.79])]
    rows = [(i * 3 + j, stype, loc, v) for i, (stype, vals) in enumerate(cells)
            for j, (loc, v) in enumerate(zip(["all", "home", "away"], vals))]
    df = spark.createDataFrame(rows, "seq bigint, statistic_type string, statistic_location string, value double") \
        .withColumn("team_id", F.lit(7).cast("bigint")).withColumn("match_id", F.lit("1")) \
        .withColumn("match_date", F.lit("2023-08-01 00:00:00").cast("timestamp_ntz")) \
        .withColumn("is_home", F.col("statistic_location") == "home") \
        .withColumn("season_name", F.lit("2023-2024")).withColumn("team_name", F.lit("Club"))
    compat = with_trailing_mean(df, "value", 3, "f", ["team_id"], compat_order(df))
    means = {r[0]: r[1] for r in compat.groupBy("statistic_type").agg(F.avg("f")).collect()}
    assert abs(means["Team Wins_percentage"] - 45.529444) < 1e-6
    assert abs(means["Goals_average"] - 15.234444) < 1e-6
    assert abs(means["Goals Conceded_average"] - 1.391111) < 1e-6
    # By default each series starts here, so every row's form is its own value.
    own = with_trailing_mean(df, "value", 3, "f")
    assert own.filter(F.abs(F.col("f") - F.col("value")) > 1e-12).count() == 0


def test_approx_quartiles_within_rank_error(spark, sf001):
    got = {r["statistic_type"]: r for r in TS.approx_numeric_profile(spark, sf001).collect()}
    _, vals = run_sql(sf001, "SELECT statistic_type, list(value ORDER BY value) FROM team_match_stats "
                             "WHERE value IS NOT NULL GROUP BY 1")
    for stype, ordered in vals:
        row = got[stype]
        assert row["count"] == len(ordered)
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            v = row[name]
            assert v in ordered
            lo = ordered.index(v) + 1
            hi = len(ordered) - ordered[::-1].index(v)
            target = q * len(ordered)
            tol = 0.01 * len(ordered)
            assert lo - tol <= target <= hi + tol


def test_split_survives_repartition(spark, sf001):
    a = TS.chronological_split(spark, sf001)
    counts = dict(a.groupBy("split").count().collect())
    n = counts["train"] + counts["test"]
    assert counts["train"] == int(n * 0.8)


@pytest.mark.parametrize("series_rows", [5_000_000, 9, 3])
def test_trailing_mean_across_months(spark, monkeypatch, series_rows):
    """Frames reach over empty and short months, keep null values in place and leave undated rows out."""
    import datetime as dt

    from touchline.operators import windows
    from touchline.operators.windows import with_trailing_mean
    monkeypatch.setattr(windows, "SERIES_ROWS", series_rows)  # from no series split by month to all
    days = [(1, 5), (1, 30), (2, 10), (5, 1), (6, 1), (6, 2), (6, 3), (6, 4), (9, 9)]
    values = [1.0, None, 3.0, 5.0, None, None, None, 8.0, 2.0]
    rows = [(str(i), "s", dt.datetime(2024, m, d), team, "T", True, "G", "all", v)
            for team in (1, None) for i, ((m, d), v) in enumerate(zip(days, values))]
    rows.append(("99", "s", None, 1, "T", True, "G", "all", 7.0))
    df = spark.createDataFrame(rows + rows[:3], "match_id string, season_name string, match_date timestamp_ntz, team_id long, "
                                                "team_name string, is_home boolean, statistic_type string, statistic_location string, value double")
    for n in (1, 2, 3, 5):
        got = {(r["team_id"], r["match_id"]): r["f"] for r in with_trailing_mean(df, "value", n, "f").collect()}
        assert len(got) == len(rows) and got.pop((1, "99")) is None
        for (_, i), mean in got.items():
            known = [v for v in values[max(0, int(i) - n + 1):int(i) + 1] if v is not None]
            assert mean == (sum(known) / len(known) if known else None)


def test_latest_rows_are_picked_before_any_shuffle(spark, sf0001):
    plan = TS.latest_team_row(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.index("Final") < plan.index("Exchange") < plan.index("Partial")


def test_rows_to_split_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch
    rows = spark.range(500).selectExpr("cast(id as string) match_id", "id team_id", "timestamp_ntz'2024-01-01' match_date")
    split = TS.chronological_split_of(rows.mapInArrow(count, rows.schema))
    assert split.where("split = 'train'").count() == 400 and split.where("split = 'test'").count() == 100
    assert seen.value == 500


def test_positions_spread_a_busy_date_and_undated_rows(spark):
    days = [None] * 300 + ["2024-01-02"] * 400 + ["2024-01-01"] * 50 + ["2024-02-01"] * 5
    rows = [(str(i * 7919 % 1000), i, d) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "match_id string, team_id long, d string").select("match_id", "team_id", F.col("d").cast("timestamp_ntz").alias("match_date"))
    out = TS.chronological_positions(df.repartition(7))
    expected = sorted(rows, key=lambda r: (r[2] is None, r[2] or "", int(r[0]), r[0], r[1]))
    got = {r["team_id"]: r["_pos"] for r in out.collect()}
    assert [got[r[1]] for r in expected] == list(range(1, len(rows) + 1))
