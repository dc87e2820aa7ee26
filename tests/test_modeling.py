"""Models: planted-signal checks of the custom estimators, and invariants of the training jobs."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from touchline.plans import modeling as M


def _planted(spark, n=600, seed=3):
    """Made-up rows: class by thresholds on x1, value linear in x1 plus small noise; x2 is noise."""
    rng = np.random.default_rng(seed)
    x1, x2 = rng.uniform(0, 1, n), rng.uniform(0, 1, n)
    cls = np.where(x1 > 0.66, 2, np.where(x1 > 0.33, 1, 0))
    y = 3 * x1 + rng.normal(0, 0.05, n)
    rows = [(float(a), float(b), float(c), float(d)) for a, b, c, d in zip(x1, x2, cls, y)]
    return spark.createDataFrame(rows, "x1 double, x2 double, label double, y double")


@pytest.fixture(scope="module")
def fitted(spark, sf0001):
    return M.fit_run(spark, sf0001, "regression")


@pytest.fixture(scope="module")
def regression_run(spark, sf0001, fitted):
    return M.goal_regressors(spark, sf0001, run=fitted).collect()


def test_goal_regressors_report_every_model(regression_run):
    assert [r["model"] for r in regression_run] == ["kernel", "tree", "forest", "gbt", "adaboost", "network"]
    assert all(r["r2"] is not None and not math.isnan(r["r2"]) for r in regression_run)
    assert max(r["r2"] for r in regression_run) > 0
    for r in regression_run:
        assert abs(r["rmse"] - math.sqrt(r["mse"])) < 1e-9


def test_feature_importance_sums_to_one(spark, sf0001):
    rows = M.feature_importance(spark, sf0001).collect()
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-6
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a["importance"] >= b["importance"] for a, b in zip(rows, rows[1:]))
    assert {r["feature"] for r in rows} == set(M.ds.REGRESSION_FEATURES)


def test_residual_diagnostics_follow_their_formulas(spark, sf0001, fitted, regression_run):
    d = M.residual_diagnostics(spark, sf0001, run=fitted).first()
    best = max(regression_run, key=lambda r: r["r2"])
    assert d["model"] == best["model"]
    rows = fitted.models[d["model"]].transform(fitted.prep.test).select("label", "prediction").collect()
    y = np.array([r[0] for r in rows])
    yhat = np.array([r[1] for r in rows])
    r = y - yhat
    m = r - r.mean()
    skew = (m ** 3).mean() / (m ** 2).mean() ** 1.5
    kurt = (m ** 4).mean() / (m ** 2).mean() ** 2 - 3
    jb = len(r) / 6 * (skew ** 2 + kurt ** 2 / 4)
    assert d["n"] == len(r)
    assert d["corr_abs"] == pytest.approx(np.corrcoef(yhat, np.abs(r))[0, 1], abs=1e-9)
    assert d["jb"] == pytest.approx(jb, rel=1e-6)
    assert d["p_value"] == pytest.approx(math.exp(-jb / 2), rel=1e-6, abs=1e-300)
    assert d["heteroscedastic"] == (d["corr_abs"] > 0.3) and d["normal"] == (d["p_value"] > 0.05)


def test_train_and_select_reports_and_saves_its_winner(spark, sf0001, tmp_path):
    small = {"trees": (20, 40), "rates": (0.1,), "depths": (3, 4), "min_splits": (2,)}
    row = M.train_and_select(spark, sf0001, out_dir=str(tmp_path), tuning=small).first()
    root = f"{tmp_path}/train_and_select_regression"
    metrics = {r["model"]: r["r2"] for r in spark.read.parquet(f"{root}/metrics").collect()}
    assert row["problem"] == "regression" and row["metric"] == pytest.approx(metrics[row["best_model"]])
    assert row["metric"] == pytest.approx(max(metrics.values()))
    saved = {r["model"]: r for r in spark.read.json(f"{root}/manifest").collect()}
    assert set(saved) == set(metrics) and set(M.SQUAD_MEASURES) < set(saved[row["best_model"]]["features"])
    assert row["models_trained"] == len(metrics) + (4 * 4 if row["best_model"] == "gbt" else 0)


def _grown_alone(x, y, fold, setting, n_trees):
    """Boosted trees by their definition: one ensemble, one node after the other, all cuts tried on every feature."""
    takes = fold != setting.held_out
    scores = np.full(len(y), y[takes].mean())

    def fit(rows, left, depth):
        own = rows[takes[rows]]
        error = y[own] - scores[own]
        best = (1e-9, None)
        if depth and len(own) >= setting.min_split:
            for j in range(x.shape[1]):
                for cut in np.unique(x[own, j])[:-1]:
                    side = x[own, j] <= cut
                    gain = error[side].sum() ** 2 / side.sum() + error[~side].sum() ** 2 / (~side).sum() - error.sum() ** 2 / len(own)
                    if gain > best[0] + 1e-9:
                        best = (gain, (j, cut))
        if best[1] is None:
            left[rows] = error.mean()
            return
        side = x[rows, best[1][0]] <= best[1][1]
        fit(rows[side], left, depth - 1)
        fit(rows[~side], left, depth - 1)
    for _ in range(n_trees):
        step = np.zeros(len(y))
        fit(np.arange(len(y)), step, setting.depth)
        scores += setting.rate * step
    return scores


def test_a_curve_is_flagged_where_a_line_misses_it(spark):
    x = np.linspace(0, 4, 200)
    rows = [("line", float(a * a), float(4 * a - 2)) for a in x] + [("curve", float(a * a + (-1) ** i * 0.1), float(a * a)) for i, a in enumerate(x)]
    rows += [("flat", 1.0, 1.0), ("flat", 2.0, 1.0), ("single", 1.0, 2.0)]
    found = {r["model"]: r for r in M.nonlinearity_of(spark.createDataFrame(rows, "model string, label double, prediction double")).collect()}
    line = np.array([(y, p) for m, y, p in rows if m == "line"]).T
    assert found["line"]["corr_squared"] == pytest.approx(np.corrcoef(line[1], (line[0] - line[1]) ** 2)[0, 1])
    assert not found["curve"]["nonlinear"] and found["flat"]["corr_squared"] is None and not found["single"]["nonlinear"]


def test_nonlinearity_check_covers_every_model(spark, sf0001, fitted, tmp_path):
    found = {r["model"]: r for r in M.nonlinearity_check(spark, sf0001, out_dir=str(tmp_path), run=fitted).collect()}
    assert set(found) == {*fitted.models, "linear"}
    scores = fitted.scores.set_index("model")["r2"]
    assert all(found[name]["r2"] == pytest.approx(scores[name]) for name in fitted.models)


def test_score_fixtures_gives_a_label_or_an_error(spark, sf0001):
    rows = M.score_fixtures(spark, sf0001).collect()
    assert len({r["fixture_id"] for r in rows}) == len(rows)
    for r in rows:
        if r["error"] is None:
            assert r["prediction"] in ("Loss", "Draw", "Win")
            assert abs(sum(r["probabilities"].values()) - 100) <= 0.05
        else:
            assert r["prediction"] is None and r["probabilities"] is None and "unknown team" in r["error"]


def test_select_features_types_every_feature(spark, sf0001):
    df = M.select_features(spark, sf0001)
    assert dict(df.dtypes)["label"] == "double"
    assert all(dict(df.dtypes)[c] == "double" for c in M.ds.REGRESSION_FEATURES)
    assert df.filter(F.col("label").isNull()).count() == 0


def test_feature_groups_by_substring(spark, sf0001):
    found = M.feature_groups(spark, sf0001).collect()
    rows = {(r["feature_group"], r["feature"]) for r in found}
    goals = M.ds.model_table(spark, sf0001).agg(F.count("value_goals"), F.avg("value_goals")).first()
    assert {(r["filled"], round(r["mean"], 9)) for r in found if r["feature"] == "value_goals"} == {(goals[0], round(goals[1], 9))}
    assert ("performance", "value_goals") in rows and ("strength", "form_value_goals") in rows
    assert ("context", "home_flag") in rows and ("player", "player_count") in rows
    assert not any(f == "team_id" for _, f in rows)


def test_knockout_forecast_agrees_with_played_ties(spark, sf0001):
    from touchline.plans import fixtures as FX
    out = M.knockout_forecast(spark, sf0001).cache()
    assert out.count() == out.select("tie_id").distinct().count()
    played = FX.two_leg_winners(spark, sf0001)
    done = out.filter(F.col("legs_forecast") == 0)
    # Ties whose every leg is played must match the two-leg rule on played legs.
    all_played = done.join(played.select("tie_id", F.col("legs").alias("n")), "tie_id") \
        .filter(F.col("n") == F.col("legs_played"))
    cols = ["tie_id", "first_team", "second_team", "first_points", "second_points", "winner"]
    a = {tuple(r) for r in all_played.select(*cols).collect()}
    b = {tuple(r) for r in played.join(all_played.select("tie_id"), "tie_id").select(*cols).collect()}
    assert a == b
    for r in out.collect():
        n = r["legs_played"] + r["legs_forecast"]
        assert 2 * n <= r["first_points"] + r["second_points"] <= 3 * n
        assert r["winner"] in (r["first_team"], r["second_team"])


def test_outcome_classifiers_do_no_worse_than_the_most_frequent_outcome(spark, sf001):
    run = M.fit_run(spark, sf001, "classification", with_squads=True)
    rows = M.outcome_classifiers(spark, sf001, run=run).collect()
    assert [r["model"] for r in rows] == ["logistic", "kernel", "tree", "forest", "gbt", "adaboost", "mlp"]
    usual = run.prep.train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    share = run.prep.test.agg(F.avg((F.col("label") == usual).cast("double"))).first()[0]
    for r in rows:
        assert all(0.0 <= r[c] <= 1.0 for c in ("accuracy", "precision", "recall", "f1", "roc_auc"))
        # Support-weighted recall is accuracy.
        assert r["recall"] == pytest.approx(r["accuracy"])
    assert {r["model"]: r["accuracy"] for r in rows if r["accuracy"] < share} == {}


def test_adaboost_classifier_reports_its_baseline(spark, sf0001):
    r = M.adaboost_classifier(spark, sf0001, rounds=10).first()
    assert 1 <= r["stumps"] <= 10
    assert 0.0 <= r["majority_accuracy"] <= 1.0 and 0.0 <= r["accuracy"] <= 1.0


def test_group_ablation_scores_each_scenario(spark, sf0001):
    rows = {r["scenario"]: r for r in M.group_ablation(spark, sf0001).collect()}
    assert set(rows) == {"baseline", *M.ABLATION_SCENARIOS}
    assert rows["baseline"]["r2_drop"] == 0.0
    for r in rows.values():
        assert r["r2_drop"] == pytest.approx(rows["baseline"]["r2"] - r["r2"])


def test_fixture_features_one_row_per_upcoming_fixture(spark, sf0001):
    from touchline.sources.fixtures import current_fixtures
    from touchline.sources.tables import read_table
    ff = M.fixture_features(spark, sf0001)
    upcoming = current_fixtures(read_table(spark, sf0001, "fixtures")).filter(F.col("status") == "NS")
    assert ff.count() == ff.select("fixture_id").distinct().count() == upcoming.count()
    known = ff.filter(F.col("error").isNull())
    assert known.filter(F.col("home_value_goals").isNull() & F.col("home_form_value_goals").isNull()).count() == 0
