"""Modelling jobs: goal regressors, outcome classifiers, importances, diagnostics,
selection, features of upcoming fixtures, knockout ties and feature ablation.

The jobs on one problem can share a fitted run: make it with ``fit_run`` and pass
it as ``run``. Without it, a job fits what it needs on the data as it is now.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import pandas as pd
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import calendar as cal
from touchline.functions.text import season_key
from touchline.ml import dataset as ds
from touchline.ml import joint_trees
from touchline.ml import models as zoo
from touchline.operators.topk import top_k_per_group
from touchline.operators.windows import match_number
from touchline.plans.forecasts import score_fixtures, upcoming_matches
from touchline.plans.pipelines import squad_features
from touchline.plans.team_stats import chronological_folds
from touchline.session import output_path

# Squad measures of a team's season, which join each match row as features.
SQUAD_MEASURES = ["total_players", "avg_player_goals", "total_goals_top5", "goal_contribution_top5",
                  "minutes_played_variation", "player_retention_rate", "retained_goal_contribution"]


@dataclass
class FittedRun:
    """Prepared rows, the models fitted on them by name, and their hold-out metrics (a few numbers a model)."""

    prep: zoo.Prepared
    models: dict
    scores: pd.DataFrame


def fit_run(spark: SparkSession, data_dir: str, problem: str, with_squads: bool = False,
            only: list[str] | None = None) -> FittedRun:
    """Fit the models of ``problem`` ('regression' or 'classification'), or ``only`` some of them, and score them."""
    regression = problem == "regression"
    rows = (ds.regression_rows if regression else ds.classification_rows)(spark, data_dir)
    feats = list(ds.REGRESSION_FEATURES if regression else ds.CLASSIFICATION_FEATURES)
    if with_squads:
        measures = squad_features(spark, data_dir).select("team_id", season_key("season_name").alias("season_name"), *SQUAD_MEASURES)
        rows, feats = rows.join(measures, ["team_id", "season_name"], "left"), feats + SQUAD_MEASURES
    prep = zoo.prepare(rows, feats)
    models = zoo.fit_all(prep, (zoo.regressors if regression else zoo.classifiers)(len(feats), prep.imputed), only)
    scores = (zoo.regression_scores if regression else zoo.classification_scores)(models, prep.test)
    return FittedRun(prep, models, scores.toPandas())


def _scores_frame(spark: SparkSession, scores) -> DataFrame:
    return spark.createDataFrame(scores)


def goal_regressors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    run: FittedRun | None = None) -> DataFrame:
    """Fit six regressors of a team's goals average; save them and the hold-out metrics table."""
    run = run or fit_run(spark, data_dir, "regression")
    root = output_path(spark, out_dir, "goal_regressors")
    zoo.save_models(spark, run.models, run.prep, root, "regression")
    out = _scores_frame(spark, run.scores).select("model", "mse", "rmse", "mae", "r2")
    out.coalesce(1).write.mode("overwrite").parquet(f"{root}/metrics")
    return spark.read.parquet(f"{root}/metrics")


def outcome_classifiers(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        run: FittedRun | None = None) -> DataFrame:
    """Fit seven outcome classifiers; save them with their feature list and the hold-out metrics."""
    run = run or fit_run(spark, data_dir, "classification", with_squads=True)
    root = output_path(spark, out_dir, "outcome_classifiers")
    zoo.save_models(spark, run.models, run.prep, root, "classification")
    out = _scores_frame(spark, run.scores).select("model", "accuracy", "precision", "recall", "f1", "roc_auc")
    out.coalesce(1).write.mode("overwrite").parquet(f"{root}/metrics")
    return spark.read.parquet(f"{root}/metrics")


def feature_importance(spark: SparkSession, data_dir: str, run: FittedRun | None = None) -> DataFrame:
    """Impurity importances of the forest regressor, named from the assembled feature metadata."""
    run = run or fit_run(spark, data_dir, "regression", only=["forest"])
    forest = run.models["forest"].model
    attrs = run.prep.train.schema["raw_features"].metadata["ml_attr"]["attrs"]
    names = {a["idx"]: a["name"] for kind in attrs.values() for a in kind}
    imps = forest.featureImportances.toArray()
    rows = [(names.get(i, f"f{i}").removesuffix("__imp"), float(v)) for i, v in enumerate(imps)]
    rows.sort(key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


def _best(scores, metric: str) -> str:
    order = list(scores["model"])
    best = scores.sort_values(metric, ascending=False, kind="stable")
    top = best[metric].max()
    return [m for m in order if scores.set_index("model").loc[m, metric] == top][0]


def residual_diagnostics(spark: SparkSession, data_dir: str, run: FittedRun | None = None) -> DataFrame:
    """Heteroscedasticity, and a Jarque-Bera normality p-value, of the best regressor's hold-out residuals."""
    run = run or fit_run(spark, data_dir, "regression")
    name = _best(run.scores, "r2")
    pred = run.models[name].transform(run.prep.test).select(F.col("label").alias("y"), F.col("prediction").alias("yhat"))
    r = F.col("y") - F.col("yhat")
    agg = pred.select(r.alias("r"), "yhat").agg(
        F.count("r").alias("n"),
        F.try_divide(F.covar_samp("yhat", F.abs("r")), F.stddev_samp("yhat") * F.stddev_samp(F.abs("r"))).alias("corr_abs"),
        F.skewness("r").alias("_s"), F.kurtosis("r").alias("_k"))
    jb = F.col("n") / 6.0 * (F.col("_s") * F.col("_s") + F.col("_k") * F.col("_k") / 4.0)
    out = agg.select(F.lit(name).alias("model"), "n", "corr_abs", (F.col("corr_abs") > 0.3).alias("heteroscedastic"),
                     jb.alias("jb"))
    out = out.withColumn("p_value", F.exp(-F.col("jb") / 2.0))
    return out.withColumn("normal", F.col("p_value") > 0.05)


def nonlinearity_check(spark: SparkSession, data_dir: str, out_dir: str | None = None, run: FittedRun | None = None) -> DataFrame:
    """Whether each goals model, a least-squares line among them, misses structure: squared errors that follow its predictions.

    Where a straight line is flagged and a flexible model is not, the target bends. Every model's hold-out
    predictions are written beside the actual values, and the figures are computed from there.
    """
    run = run or fit_run(spark, data_dir, "regression")
    models = run.models | {"linear": LinearRegression().fit(run.prep.train)}
    path = output_path(spark, out_dir, "hold_out_predictions")
    spark.createDataFrame([], "model string, label double, prediction double").write.mode("overwrite").parquet(path)
    for name, model in models.items():
        model.transform(run.prep.test).select(F.lit(name).alias("model"), F.col("label").cast("double"), "prediction").write.mode("append").parquet(path)
    rows = spark.read.schema("model string, label double, prediction double").parquet(path)
    return nonlinearity_of(spark.createDataFrame([(name,) for name in models], "model string").join(rows, "model", "left"))


def nonlinearity_of(predictions: DataFrame) -> DataFrame:
    """Per model: hold-out rows, R-squared, and the correlation of predictions (yhat) with squared errors."""
    error = F.col("label") - F.col("prediction")

    def differ(name: str) -> Column:
        """Whether values lie further apart than rounding alone puts equal ones."""
        return F.max(name) - F.min(name) > 1e-9 * F.max(F.abs(name))
    found = predictions.withColumns({"error": error, "squared": error * error}).groupBy("model").agg(
        F.count("label").alias("n"), (1 - F.try_divide(F.sum("squared"), F.var_pop("label") * F.count("label"))).alias("r2"),
        # A correlation needs values that differ.
        F.when(differ("prediction") & differ("squared"),
               F.try_divide(F.covar_pop("prediction", "squared"), F.stddev_pop("prediction") * F.stddev_pop("squared"))).alias("corr_squared"))
    return found.withColumn("nonlinear", F.coalesce(F.abs("corr_squared") > 0.3, F.lit(False)))


def train_and_select(spark: SparkSession, data_dir: str, problem: str = "regression",
                     out_dir: str | None = None, tuning: dict | None = None) -> DataFrame:
    """Split, preprocess once, fit every model, evaluate, pick the best, save all with a manifest.

    Squad measures of the team's season are features too. When boosted trees win a
    regression, they are tuned over the whole grid of ``gbt_grid_search_of``, or the part of it that ``tuning``
    names by the same arguments, and refitted. If the refit does better on the
    hold-out rows, it takes their place in the saved models, the metrics and the result.
    """
    run = fit_run(spark, data_dir, problem, with_squads=True)
    metric = "r2" if problem == "regression" else "f1"
    best, trained = _best(run.scores, metric), len(run.models)
    root = output_path(spark, out_dir, f"train_and_select_{problem}")
    if problem == "regression" and best == "gbt":
        grid = gbt_grid_search_of(run.prep, **(tuning or {}), refit_path=f"{root}/gbt_tuned")
        # One ensemble serves every tree count of a setting: one a fold, and one on all rows.
        trained += 4 * grid.select("rate", "depth", "min_split", "subsample").distinct().count()
        tuned = {"gbt": zoo._Wrapped(joint_trees.BoostedTrees.load(spark, f"{root}/gbt_tuned"))}
        score = zoo.regression_scores(tuned, run.prep.test).toPandas()
        if score.loc[0, "r2"] > run.scores.set_index("model").loc["gbt", "r2"]:
            run.models |= tuned
            run.scores = pd.concat([run.scores[run.scores["model"] != "gbt"], score], ignore_index=True)
    zoo.save_models(spark, run.models, run.prep, root, problem)
    _scores_frame(spark, run.scores).coalesce(1).write.mode("overwrite").parquet(f"{root}/metrics")
    value = float(run.scores.set_index("model").loc[best, metric])
    return spark.createDataFrame([(problem, best, value, trained)],
                                 "problem string, best_model string, metric double, models_trained int")


def gbt_grid_search_of(prep, trees=(50, 100, 200), rates=(0.01, 0.05, 0.1), depths=(3, 5, 7),
                       min_splits=(2, 5, 10), subsamples=(0.8, 1.0), folds: int = 3,
                       refit_path: str | None = None) -> DataFrame:
    """Grid search over boosted-tree settings with contiguous time folds; refit and save the best.

    The ensembles of all settings and folds grow together, and with them one of each setting on all rows, so
    the best is at hand as soon as it is known. Smaller tree counts are scored on the way to the largest.
    """
    spark = prep.train.sparkSession
    order = [match_number("match_id").asc_nulls_last(), F.col("match_id"), F.col("team_id"),
             F.col("is_home").asc_nulls_first(), F.col("season_name")]
    train = ds.materialize(chronological_folds(prep.train, folds, "match_date", order).select("features", "label", F.col("_fold").alias("fold")))
    settings = list(product(rates, depths, min_splits, subsamples))
    held_out = [*range(folds), -1] if refit_path else list(range(folds))
    grown = joint_trees.grow(train, [joint_trees.Setting(*s, fold) for s in settings for fold in held_out], max(trees), judged=tuple(trees))
    scores = {t: grown.r2[t].reshape(len(settings), -1)[:, :folds].mean(axis=1).tolist() for t in trees}
    # In grid order: trees, then rate, depth, minimum split and subsample.
    results = [(t, *map(float, s[:1]), *s[1:3], float(s[3]), scores[t][i]) for t in trees for i, s in enumerate(settings)]
    best = max(range(len(results)), key=lambda i: (-math.inf if math.isnan(results[i][5]) else results[i][5], -i))
    if refit_path:
        grown.model(best % len(settings) * len(held_out) + folds, results[best][0]).save(spark, refit_path)
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(results)],
                                 "trees int, rate double, depth int, min_split int, subsample double, mean_r2 double, best boolean")


def gbt_grid_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three-fold grid search over boosted-tree settings on the goal regression training rows."""
    rows = ds.regression_rows(spark, data_dir)
    return gbt_grid_search_of(zoo.prepare(rows, ds.REGRESSION_FEATURES), refit_path=output_path(spark, out_dir, "gbt_tuned"))


# ---- features for upcoming fixtures -------------------------------------------------------------

MODEL_VALUE_COLUMNS = ["value_goals", "value_conceded", "value_wins", "value_cleansheets", "value_failed",
                       "form_value_goals", "form_value_conceded", "form_value_wins"]


def latest_team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's most recent model row (by match date, then match number)."""
    t = ds.model_table(spark, data_dir).filter(F.col("match_date").isNotNull())
    return top_k_per_group(t, ["team_id"], [F.col("match_date").desc(), match_number("match_id").desc_nulls_last(),
                                            F.col("match_id").desc(), F.col("is_home").desc_nulls_last()], 1)


def fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per upcoming fixture: both sides' latest figures, strengths, squad differences, phase, and an error."""
    latest = latest_team_features(spark, data_dir).select("team_id", *MODEL_VALUE_COLUMNS)
    rows = upcoming_matches(spark, data_dir).drop("status", "home_goals", "away_goals")
    for side in ("home", "away"):
        rows = rows.join(latest.toDF(f"{side}_team_id", *[f"{side}_{c}" for c in MODEL_VALUE_COLUMNS]), f"{side}_team_id", "left")
    return rows.select("*", cal.tournament("kickoff").alias("tournament"), cal.phase("round").alias("phase"))


# ---- feature selection, groups and ablation ---------------------------------------------------

def select_features(spark: SparkSession, data_dir: str, problem: str = "regression") -> DataFrame:
    """Model rows with the chosen target as ``label`` and the feature columns typed as doubles."""
    rows = ds.regression_rows(spark, data_dir) if problem == "regression" else ds.classification_rows(spark, data_dir)
    feats = ds.REGRESSION_FEATURES if problem == "regression" else ds.CLASSIFICATION_FEATURES
    return rows.select("team_id", "match_id", "match_date", "split", F.col("label").cast("double").alias("label"),
                       *[F.col(c).cast("double").alias(c) for c in feats])


def feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the model table by family, each with how many rows hold it, its mean and its deviation.

    Families go by parts of the column name; a feature can belong to several.
    """
    table = ds.model_table(spark, data_dir, with_squads=True)
    groups = ds.feature_groups_of(table.columns)
    features = sorted({c for _, c in groups})
    measured = table.agg(*[F.struct(F.lit(c).alias("feature"), F.count(c).alias("filled"), F.avg(F.col(c).cast("double")).alias("mean"),
                                    F.stddev_samp(F.col(c).cast("double")).alias("deviation")).alias(c) for c in features])
    named = spark.createDataFrame(groups, "feature_group string, feature string")
    return named.join(measured.select(F.inline(F.array(*features))), "feature").select(
        "feature_group", "feature", "filled", "mean", "deviation")


ABLATION_SCENARIOS = {
    "all_player_features": ds.PLAYER_FEATURES,
    "efficiency": ["avg_efficiency"],
    "key_players": ["key_players", "key_player_ratio"],
    "experience": ["experience"],
    "contributions": ["weighted_contributions", "total_contributions"],
    "player_count": ["player_count"],
}


def group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop in hold-out R-squared of a forest when groups of squad features are set to zero (no refit).

    Scenarios are rows of one exploded frame, masked with column expressions
    and scored by a single transform and a grouped aggregate.
    """
    feats = ds.REGRESSION_FEATURES + ds.PLAYER_FEATURES
    prep = zoo.prepare(ds.regression_rows(spark, data_dir, with_squads=True), feats)
    forest = zoo.regressors(len(feats), prep.imputed)["forest"](prep.train)
    test = prep.test.select("label", *feats)
    names = ["baseline", *ABLATION_SCENARIOS]
    ex = test.withColumn("scenario", F.explode(F.array(*[F.lit(n) for n in names])))
    masked = ex.select("label", "scenario", *[
        F.when(F.col("scenario").isin(*[n for n, cols in ABLATION_SCENARIOS.items() if c in cols]), F.lit(0.0))
         .otherwise(F.col(c)).alias(c) for c in feats])
    pred = forest.transform(prep.preprocessing.transform(masked))
    y, yhat = F.col("label"), F.col("prediction")
    agg = pred.groupBy("scenario").agg(F.sum((y - yhat) * (y - yhat)).alias("sse"), F.var_pop(y).alias("v"),
                                       F.count(y).alias("n"))
    r2 = agg.select("scenario", (1 - F.col("sse") / (F.col("v") * F.col("n"))).alias("r2"))
    base = r2.filter(F.col("scenario") == "baseline").select("r2").scalar()
    return r2.select("scenario", "r2", (base - F.col("r2")).alias("r2_drop"))


def adaboost_classifier(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    """Boost one hundred stumps (SAMME) on match outcome; hold-out metrics with the majority baseline."""
    from touchline.ml import boosting
    feats = ds.CLASSIFICATION_FEATURES
    prep = zoo.prepare(ds.classification_rows(spark, data_dir), feats)
    model = boosting.fit_samme(prep.train, prep.imputed, rounds=rounds)
    scores = zoo.classification_scores({"adaboost": zoo._Wrapped(model)}, prep.test)
    majority = prep.train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    base = prep.test.agg(F.avg((F.col("label") == majority).cast("double"))).scalar()
    return scores.withColumn("stumps", F.lit(len(model.stumps))).withColumn("majority_accuracy", base)


# ---- knockout ties: played legs plus forecast legs --------------------------------------------

PREDICTED_HOME_POINTS = {"Win": 3, "Draw": 1, "Loss": 0}


def knockout_forecast(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Decide every knockout tie from its played legs and the outcome model's forecast of its open legs.

    Played legs (status FT, both scores known) give 3 points to the winner and
    1 each for a draw. An upcoming leg (status NS) is scored for its home side
    by the outcome model and its predicted result counts the same way; a leg
    the model cannot score (unknown team), or one that is neither played nor
    upcoming, counts nothing. first_team is the home side of the earliest leg
    (smallest leg number, then fixture id); the side with more points wins and
    level ties go to first_team. Ties whose legs are all played need no model.
    """
    from touchline.plans.fixtures import _fixtures
    from touchline.sources.fixtures import fixture_sides
    legs = fixture_sides(_fixtures(spark, data_dir)).filter(F.col("tie_id").isNotNull())
    played = (F.col("status") == "FT") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    legs = legs.withColumn("_played", played)
    open_ties = legs.filter(F.col("status") == "NS").select("tie_id").distinct()
    if open_ties.limit(1).count():
        preds = score_fixtures(spark, data_dir, model_dir).select("fixture_id", F.col("prediction").alias("_pred"))
        legs = legs.join(preds, "fixture_id", "left")
    else:
        legs = legs.withColumn("_pred", F.lit(None).cast("string"))
    table = F.create_map(*[x for k, v in PREDICTED_HOME_POINTS.items() for x in (F.lit(k), F.lit(v))])
    hp = F.when(F.col("_played"), F.when(F.col("home_score") > F.col("away_score"), 3)
                .when(F.col("home_score") == F.col("away_score"), 1).otherwise(0)) \
        .when(F.col("status") == "NS", table[F.col("_pred")])
    ap = F.when(hp.isNotNull(), F.when(hp == 1, 1).when(hp == 3, 0).otherwise(3))
    forecast = ~F.col("_played") & hp.isNotNull()
    per_tie = legs.groupBy("tie_id").agg(
        F.min(F.struct(F.coalesce(F.col("leg"), F.lit(2 ** 62)).alias("leg"), "fixture_id", "home_team_id",
                       "away_team_id")).alias("_f"),
        F.count_if(F.col("_played")).alias("legs_played"),
        F.count_if(forecast).alias("legs_forecast"))
    points = legs.select("tie_id", F.inline(F.array(F.struct(F.col("home_team_id").alias("team"), hp.alias("pts")),
                                                    F.struct(F.col("away_team_id").alias("team"), ap.alias("pts"))))) \
        .groupBy("tie_id", "team").agg(F.sum("pts").cast("bigint").alias("pts"))
    out = per_tie.select("tie_id", F.col("_f.home_team_id").alias("first_team"),
                         F.col("_f.away_team_id").alias("second_team"), "legs_played", "legs_forecast")
    p1 = points.select("tie_id", F.col("team").alias("first_team"), F.col("pts").alias("first_points"))
    p2 = points.select("tie_id", F.col("team").alias("second_team"), F.col("pts").alias("second_points"))
    out = out.join(p1, ["tie_id", "first_team"], "left").join(p2, ["tie_id", "second_team"], "left")
    out = out.select("tie_id", "first_team", "second_team",
                     F.coalesce("first_points", F.lit(0).cast("bigint")).alias("first_points"),
                     F.coalesce("second_points", F.lit(0).cast("bigint")).alias("second_points"),
                     "legs_played", "legs_forecast")
    return out.withColumn("winner", F.when(F.col("second_points") > F.col("first_points"), F.col("second_team"))
                          .otherwise(F.col("first_team")))
