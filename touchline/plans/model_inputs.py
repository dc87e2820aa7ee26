"""Model inputs from the stored feature table: imputed, scaled and one-hot encoded by the training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.quantiles import exact_quantiles
from touchline.plans.team_stats import BUILD_MODEL_FEATURES_SQL, CHRONOLOGICAL_SPLIT_SQL, build_model_features, chronological_split
from touchline.session import output_path

TARGET = "value_goals"
SCALED = ["value_conceded", "value_wins", "value_cleansheets", "value_failed", "form_value_goals", "form_value_conceded",
          "form_value_wins"]
ENCODED = {"season_name": "season_onehot", "is_home": "home_onehot"}


def fit_preprocessing(train: DataFrame) -> DataFrame:
    """One row of what scoring needs: median, mean and deviation of each number, values and mode of each category.

    Mean and population deviation are taken after missing values became the median. All is null for a
    number without training values. Modes tie to the smallest value. Medians are exact and come
    first, then the moments of the filled columns.
    """
    medians = F.struct(*[F.lit(m).cast("double").alias(c) for c, m in exact_quantiles(train, SCALED).items()])
    filled = train.withColumn("_m", medians)

    def moments(c: str) -> Column:
        x = F.coalesce(F.col(c), F.col(f"_m.{c}"))
        constant = F.min(x) == F.max(x)
        return F.struct(F.max(f"_m.{c}").alias("median"), F.when(constant, F.min(x)).otherwise(F.avg(x)).alias("mean"),
                        F.when(constant, F.lit(1.0)).otherwise(F.stddev_pop(x)).alias("deviation")).alias(c)

    numbers = filled.agg(*[moments(c) for c in SCALED])
    for c in ENCODED:
        counted = train.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        category = counted.agg(F.struct(F.sort_array(F.collect_list(c)).alias("all"),
                                        F.min(F.struct(-F.col("n"), F.col(c).alias("value")))["value"].alias("mode"))).scalar()
        numbers = numbers.withColumn(c, category)
    return numbers


def apply_preprocessing(rows: DataFrame, fitted: DataFrame) -> DataFrame:
    """Add z-scores and one-hot arrays to ``rows`` by a fitted row; a value unseen in training gives only zeros."""
    p = fitted.select(F.struct("*")).scalar()
    known = rows.withColumn("_p", p)

    def z(c: str) -> Column:
        of = F.col(f"_p.{c}")
        return F.coalesce((F.coalesce(F.col(c), of["median"]) - of["mean"]) / of["deviation"], F.lit(0.0)).alias(f"z_{c}")

    def one_hot(c: str, out: str) -> Column:
        value = F.coalesce(F.col(c), F.col(f"_p.{c}.mode"))
        return F.transform(F.col(f"_p.{c}.all"), lambda k: F.coalesce((k == value).cast("int"), F.lit(0))).alias(out)
    return known.select("*", *map(z, SCALED), *[one_hot(c, out) for c, out in ENCODED.items()]).drop("_p")


def prepare_model_inputs(spark: SparkSession, data_dir: str, features_path: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Model inputs of the stored feature table at ``features_path`` (built first when none is named).

    Rows without a target are left out; the earliest 80 per cent of all (match, team) pairs are training
    rows. The fitted preprocessing and the inputs are written.
    """
    stored = spark.read.parquet(features_path) if features_path else build_model_features(spark, data_dir, out_dir)
    split = chronological_split(spark, data_dir).select(F.col("match_id").alias("_match"), F.col("team_id").alias("_team"), "split")
    root = output_path(spark, out_dir, "model_inputs")
    rows = stored.filter(F.col(TARGET).isNotNull()).join(
        split, F.col("match_id").eqNullSafe(F.col("_match")) & F.col("team_id").eqNullSafe(F.col("_team")))
    rows.drop("_match", "_team").write.mode("overwrite").parquet(f"{root}/split")
    rows = spark.read.parquet(f"{root}/split")
    fit_preprocessing(rows.filter("split = 'train'")).write.mode("overwrite").parquet(f"{root}/preprocessing")
    inputs = apply_preprocessing(rows, spark.read.parquet(f"{root}/preprocessing"))
    inputs.select("match_id", "team_id", "match_date", "split", F.col(TARGET).alias("target"), *[f"z_{c}" for c in SCALED],
                  *ENCODED.values()).write.mode("overwrite").parquet(f"{root}/inputs")
    return spark.read.parquet(f"{root}/inputs")


PREPARE_MODEL_INPUTS_SQL = f"""
WITH r AS (SELECT f.*, s.split FROM ({BUILD_MODEL_FEATURES_SQL}) f JOIN ({CHRONOLOGICAL_SPLIT_SQL}) s
           ON f.match_id IS NOT DISTINCT FROM s.match_id AND f.team_id IS NOT DISTINCT FROM s.team_id WHERE value_goals IS NOT NULL),
t AS (SELECT * FROM r WHERE split = 'train'),
m AS (SELECT {", ".join(f"median({c}) AS {c}" for c in SCALED)} FROM t),
p AS (SELECT {", ".join(f"avg(coalesce(t.{c}, m.{c})) AS a_{c}, stddev_pop(coalesce(t.{c}, m.{c})) AS d_{c}" for c in SCALED)} FROM t, m),
s AS (SELECT list(DISTINCT season_name ORDER BY season_name) FILTER (WHERE season_name IS NOT NULL) AS seasons,
             list(DISTINCT is_home ORDER BY is_home) FILTER (WHERE is_home IS NOT NULL) AS homes FROM t),
ms AS (SELECT season_name FROM t WHERE season_name IS NOT NULL GROUP BY season_name ORDER BY count(*) DESC, season_name LIMIT 1),
mh AS (SELECT is_home FROM t WHERE is_home IS NOT NULL GROUP BY is_home ORDER BY count(*) DESC, is_home LIMIT 1)
SELECT match_id, team_id, match_date, split, value_goals AS target,
       {", ".join(f"coalesce((coalesce(r.{c}, m.{c}) - a_{c}) / CASE WHEN d_{c} = 0 THEN 1 ELSE d_{c} END, 0) AS z_{c}" for c in SCALED)},
       list_transform(seasons, lambda k: CAST(k = coalesce(r.season_name, ms.season_name) AS INTEGER)) AS season_onehot,
       list_transform(homes, lambda k: CAST(k = coalesce(r.is_home, mh.is_home) AS INTEGER)) AS home_onehot
FROM r, m, p, s, ms, mh
"""
