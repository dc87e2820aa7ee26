"""Streaming fixture state and live standings.

Fixture payloads arrive as a stream of fetches in any order. Two jobs keep
derived tables current:

* ``fixture_results_stream``: the latest known state and score per fixture.
  A streaming aggregation keeps, per fixture, the maximum of
  (fetched_at, status, ...) in the checkpointed state store, so a late row
  with an older fetch never replaces a newer one. Updated keys are merged into
  a versioned table after each micro-batch.
* ``match_outcomes_stream``: wins, draws, losses and goals per team and
  season. Each micro-batch receives the new latest row of every fixture it
  touched; the result previously counted for that fixture is retracted and
  the new one added, so a later correction replaces the earlier result.

Both sinks are idempotent per batch id: a batch replayed after a failure is
recognised from the pointer of the versioned table and not applied twice.
State per fixture is kept for the life of the stream (no watermark), as a
fixture can be corrected weeks after it was played.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import output_path, scratch_path
from touchline.sources.fixtures import NOT_PLAYED, away_side, home_side
from touchline.sources.tables import FIXTURES, table_path
from touchline.sources.writers import VersionedTable, upsert_latest

RESULT_COLUMNS = ["fixture_id", "status", "fetched_at", "home_team_id", "away_team_id", "home_score", "away_score"]


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file: file stream sources list folders or globs, not files."""
    return f"{path[:-1]}[{path[-1]}]"


def fixture_fetch_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read fixture fetches as a stream from Parquet files at ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(FIXTURES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def latest_results(fetches: DataFrame) -> DataFrame:
    """Latest state per fixture as a (streaming or batch) aggregation."""
    h, a = home_side(), away_side()
    played = ~F.col("status").isin(*NOT_PLAYED)
    rows = fetches.select(
        "fixture_id", "season_id",
        F.struct(F.col("fetched_at"), F.col("status"), h["id"].alias("home_team_id"), a["id"].alias("away_team_id"),
                 F.when(played, h["goals"]).alias("home_score"), F.when(played, a["goals"]).alias("away_score"))
        .alias("r"))
    latest = rows.groupBy("fixture_id").agg(F.max(F.struct("r", "season_id")).alias("m"))
    return latest.select("fixture_id", F.col("m.season_id").alias("season_id"), "m.r.*")


def _run(query_builder, checkpoint: str, timeout_s: int | None) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
    if q.exception():
        raise q.exception()


def run_fixture_results(spark: SparkSession, source: str, root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, timeout_s: int | None = None) -> VersionedTable:
    """Process all available fetches into the results table under ``root`` and stop."""
    table = VersionedTable(spark, f"{root}/fixture_results")

    def merge(batch: DataFrame, batch_id: int) -> None:
        head = table.head()
        if head and head[1] >= batch_id:
            return
        upsert_latest(table, batch.select("season_id", *RESULT_COLUMNS), ["fixture_id"],
                      [F.col("fetched_at").desc(), F.col("status").desc(), F.col("home_team_id").desc_nulls_last(),
                       F.col("away_team_id").desc_nulls_last(), F.col("home_score").desc_nulls_last(),
                       F.col("away_score").desc_nulls_last()], batch_id)

    stream = latest_results(fixture_fetch_stream(spark, source, max_files_per_trigger))
    _run(stream.writeStream.outputMode("update").foreachBatch(merge), checkpoint, timeout_s)
    return table


def fixture_results_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest state and score of every fixture, maintained from the fixtures read as a stream."""
    root = output_path(spark, out_dir, "fixture_stream")
    table = run_fixture_results(spark, single_file_glob(table_path(data_dir, "fixtures")), root,
                                f"{root}/_checkpoint_results")
    return table.read().select(*RESULT_COLUMNS)


STANDING_COLUMNS = ["played", "wins", "draws", "losses", "goals_for", "goals_against"]


def _contributions(results: DataFrame, sign: int) -> DataFrame:
    """Per-team standing deltas of finished results, multiplied by ``sign``."""
    done = results.filter((F.col("status") == "FT") & F.col("home_team_id").isNotNull()
                          & F.col("away_team_id").isNotNull() & F.col("home_score").isNotNull()
                          & F.col("away_score").isNotNull())

    def side(team, gf, ga):
        return F.struct(F.col(team).alias("team_id"), F.lit(sign).alias("played"),
                        (F.when(F.col(gf) > F.col(ga), sign).otherwise(0)).alias("wins"),
                        (F.when(F.col(gf) == F.col(ga), sign).otherwise(0)).alias("draws"),
                        (F.when(F.col(gf) < F.col(ga), sign).otherwise(0)).alias("losses"),
                        (F.col(gf) * sign).alias("goals_for"), (F.col(ga) * sign).alias("goals_against"))
    return done.select("season_id", F.inline(F.array(side("home_team_id", "home_score", "away_score"),
                                                     side("away_team_id", "away_score", "home_score"))))


def run_match_outcomes(spark: SparkSession, source: str, root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, timeout_s: int | None = None) -> VersionedTable:
    """Process all available fetches into standings under ``root`` and stop."""
    results = VersionedTable(spark, f"{root}/counted_results")
    standings = VersionedTable(spark, f"{root}/standings")
    cols = ["season_id", *RESULT_COLUMNS]

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*cols).persist()  # both tables read it; the stateful aggregation runs once
        s_head, r_head = standings.head(), results.head()
        if not (s_head and s_head[1] >= batch_id):
            old = results.read()
            deltas = _contributions(batch, 1)
            if old is not None:
                replaced = old.join(batch.select("fixture_id"), "fixture_id", "left_semi")
                deltas = deltas.unionByName(_contributions(replaced, -1))
            prev = standings.read()
            base = deltas if prev is None else prev.select(*deltas.columns).unionByName(deltas)
            new = base.groupBy("season_id", "team_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in STANDING_COLUMNS])
            standings.commit(new.filter(F.col("played") != 0), batch_id)
        if not (r_head and r_head[1] >= batch_id):
            upsert_latest(results, batch, ["fixture_id"], [F.col("fetched_at").desc(), F.col("status").desc()], batch_id)
        batch.unpersist()

    stream = latest_results(fixture_fetch_stream(spark, source, max_files_per_trigger))
    _run(stream.writeStream.outputMode("update").foreachBatch(apply), checkpoint, timeout_s)
    return standings


def standings_view(standings: DataFrame) -> DataFrame:
    return standings.select("season_id", "team_id", *STANDING_COLUMNS,
                            (3 * F.col("wins") + F.col("draws")).cast("bigint").alias("points"))


def match_outcomes_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per team and season played, wins, draws, losses, goals and points, kept current from the stream."""
    root = output_path(spark, out_dir, "standings_stream")
    table = run_match_outcomes(spark, single_file_glob(table_path(data_dir, "fixtures")), root,
                               f"{root}/_checkpoint_standings")
    df = table.read()
    if df is None:
        schema = "season_id bigint, team_id bigint, " + ", ".join(f"{c} bigint" for c in STANDING_COLUMNS)
        df = spark.createDataFrame([], schema)
    return standings_view(df)


__all__ = ["fixture_results_stream", "match_outcomes_stream", "run_fixture_results", "run_match_outcomes",
           "latest_results", "scratch_path"]
