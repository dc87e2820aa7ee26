"""Streaming jobs: final state equals the batch answer for any batch split, and restarts resume."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from touchline.plans import fixtures as FX
from touchline.sources.tables import read_table
from touchline.streaming import fixture_state as ST

from .conftest import assert_same_rows


def _split_source(spark, data_dir, folder, parts=4, seed=7):
    """Write the fixture fetches as several files in a shuffled order (a made-up arrival order)."""
    f = read_table(spark, data_dir, "fixtures").withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        f.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(parts)]


def test_fixture_results_stream_matches_batch(spark, sf001):
    assert_same_rows(ST.fixture_results_stream(spark, sf001), sf001, FX.FIXTURE_RESULTS_STREAM_SQL)


def test_match_outcomes_stream_matches_batch(spark, sf001):
    assert_same_rows(ST.match_outcomes_stream(spark, sf001), sf001, FX.MATCH_OUTCOMES_STREAM_SQL)


def test_standings_any_split_and_restart(spark, sf0001, tmp_path):
    parts = _split_source(spark, sf0001, str(tmp_path / "src"))
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    # First run sees two files, one per micro-batch; the restart picks up the rest.
    for p in parts[:2]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    ST.run_match_outcomes(spark, f"{landing}/*", root, ckpt, max_files_per_trigger=1)
    for p in parts[2:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    table = ST.run_match_outcomes(spark, f"{landing}/*", root, ckpt, max_files_per_trigger=1)
    assert_same_rows(ST.standings_view(table.read()), sf0001, FX.MATCH_OUTCOMES_STREAM_SQL)
