"""Match forecasts: features known before kick-off, selected models, backtest and playoffs."""

import datetime as dt

import pytest

from tests.conftest import assert_same_rows
from touchline.operators.strength import strength_rows, team_strength
from touchline.plans import model_inputs as mi


def _counted(spark, rows):
    """The rows, and a counter of how often any of them is worked out."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch
    return rows.mapInArrow(count, rows.schema), seen


def test_model_inputs_match_sql(spark, sf0001):
    assert_same_rows(mi.prepare_model_inputs(spark, sf0001), sf0001, mi.PREPARE_MODEL_INPUTS_SQL)


def test_unseen_category_and_missing_number(spark):
    schema = "season_name string, is_home boolean, " + ", ".join(f"{c} double" for c in mi.SCALED)
    train = spark.createDataFrame([("a", True, 1.0, 4.0, *[None] * 5), ("b", True, 3.0, 4.0, *[None] * 5), ("b", False, None, 4.0, *[None] * 5)], schema)
    new = spark.createDataFrame([("c", None, None, 5.0, 9.0, *[None] * 4)], schema)
    r = mi.apply_preprocessing(new, mi.fit_preprocessing(train)).first()
    assert r["season_onehot"] == [0, 0] and r["home_onehot"] == [0, 1]
    assert (r["z_value_conceded"], r["z_value_wins"], r["z_value_cleansheets"]) == (0.0, 1.0, 0.0)


def test_strength_moves_statistics_once_and_counts_equal_rows_once(spark):
    # Made-up rows, one of them twice and one without a date.
    rows = [("m1", dt.datetime(2024, 8, 1), 1, "Goals_average", "all", 2.0)] * 2 + [
        ("m1", dt.datetime(2024, 8, 1), 1, "Goals_average", "home", 1.0), ("m2", None, 1, "Goals_average", "all", 5.0)]
    stats = spark.createDataFrame(rows, "match_id string, match_date timestamp_ntz, team_id long, statistic_type string, statistic_location string, value double")
    found = team_strength(strength_rows(stats))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in found.collect()] == [(1, dt.datetime(2024, 8, 1), 3.0)]
