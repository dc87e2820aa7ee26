"""Model tables: features, targets, chronological split and preprocessing.

The model table is the wide per-team, per-match feature table. Regression
predicts a team's season goals average (``value_goals``); classification
predicts the match outcome (2 win, 1 draw, 0 loss) of the team's fixture.
Rows are split in time (earliest 80 percent train) and the prepared rows are
checkpointed to the cluster's checkpoint folder, so every model fit reads
the same materialised data and a lost executor never recomputes the
feature plan.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import squads
from touchline.operators.windows import match_number
from touchline.plans.fixtures import match_outcome_of
from touchline.plans.team_stats import chronological_split_of, model_features_of
from touchline.session import checkpoint_root
from touchline.sources.tables import read_table

REGRESSION_TARGET = "value_goals"
CLASSIFICATION_TARGET = "label"
REGRESSION_FEATURES = ["value_conceded", "value_wins", "value_cleansheets", "value_failed", "form_value_goals",
                       "form_value_conceded", "form_value_wins", "home_flag"]
CLASSIFICATION_FEATURES = ["value_goals"] + REGRESSION_FEATURES
PLAYER_FEATURES = ["player_count", "experience", "key_players", "key_player_ratio", "avg_efficiency",
                   "weighted_contributions", "total_contributions"]
# Feature families by case-insensitive substring; a column may belong to several.
FEATURE_GROUPS = {
    "performance": ["goals", "wins", "cleansheets", "score", "failed", "conceded"],
    "strength": ["strength", "form"],
    "context": ["tournament", "is_home", "home_flag", "matchday", "phase", "home_advantage"],
    "player": ["player", "efficiency", "experience", "key_player", "contributions"],
}
ID_COLUMNS = ["team_id", "match_id", "match_date", "season_name", "is_home", "split"]


def model_table(spark: SparkSession, data_dir: str, with_squads: bool = False) -> DataFrame:
    """Wide model rows with a numeric home flag; optionally the team's squad totals of the season."""
    feats = model_features_of(read_table(spark, data_dir, "team_match_stats"))
    feats = feats.withColumn("home_flag", F.col("is_home").cast("double"))
    if with_squads:
        tot = squads.squad_totals(read_table(spark, data_dir, "player_seasons").distinct()) \
            .withColumn("season_name", F.translate("season_name", "/", "-"))
        feats = feats.join(tot.select("team_id", "season_name", *PLAYER_FEATURES), ["team_id", "season_name"], "left")
    return feats


def with_split(rows: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Chronological split: date (nulls last), match number, team, then remaining keys."""
    order = [match_number("match_id").asc_nulls_last(), F.col("match_id"), F.col("team_id"),
             F.col("is_home").asc_nulls_first(), F.col("season_name")]
    return chronological_split_of(rows, test_size, "match_date", order)


def regression_rows(spark: SparkSession, data_dir: str, with_squads: bool = False) -> DataFrame:
    t = model_table(spark, data_dir, with_squads).filter(F.col(REGRESSION_TARGET).isNotNull())
    return with_split(t.withColumn("label", F.col(REGRESSION_TARGET)))


def classification_rows(spark: SparkSession, data_dir: str, with_squads: bool = False) -> DataFrame:
    t = model_table(spark, data_dir, with_squads)
    out = match_outcome_of(read_table(spark, data_dir, "fixtures")).select(
        F.col("fixture_id").cast("string").alias("match_id"), "team_id", F.col("outcome").alias("label"))
    t = t.join(out, ["match_id", "team_id"]).filter(F.col("label").isNotNull())
    return with_split(t.withColumn("label", F.col("label").cast("double")))


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: a reliable checkpoint in the cluster's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def preprocessor(features: list[str], scale: bool = True) -> Pipeline:
    """Median imputation, assembly and standard scaling (fitted on training rows only)."""
    imputed = [f"{c}__imp" for c in features]
    stages = [Imputer(inputCols=features, outputCols=imputed, strategy="median"),
              VectorAssembler(inputCols=imputed, outputCol="raw_features" if scale else "features",
                              handleInvalid="keep")]
    if scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True))
    return Pipeline(stages=stages)


def cast_features(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select(*[c for c in df.columns if c not in features],
                     *[F.col(c).cast("double").alias(c) for c in features])


def feature_groups_of(columns: list[str]) -> list[tuple[str, str]]:
    """(group, column) pairs by substring; overlapping membership is kept."""
    return [(g, c) for g, keys in FEATURE_GROUPS.items() for c in columns
            if c not in ID_COLUMNS and any(k in c.lower() for k in keys)]
