"""Landed JSON documents: declared schema on read, malformed documents set aside. Merges into landed tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from touchline.sources.tables import SCHEMAS, read_json_table
from touchline.sources.writers import upsert_latest

# Made-up payload documents for the test: two good ones, one cut off, one with a wrong type.
LINES = [
    '{"fetch_id": 1, "team_id": 7, "season_id": 10, "fetched_at": "2024-05-01T10:00:00", '
    '"details": [{"type_id": 52, "name": "Goals", "code": "goals", "stat_group": "scoring", "value": "{\\"all\\": 3}"}]}',
    '{"fetch_id": 2, "team_id": 8, "season_id": 10, "fetched_at": "2024-05-02T10:00:00", "details": null}',
    '{"fetch_id": 3, "team_id": 9, "season_id": 10, "fetched_at": "2024-05-0',
    '{"fetch_id": "four", "team_id": 9, "season_id": 10, "fetched_at": "2024-05-03T10:00:00", "details": []}',
]


def test_read_json_table_splits_good_and_rejected_documents(spark):
    folder = tempfile.mkdtemp(prefix="payloads-")
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES) + "\n")
    rows, rejected = read_json_table(spark, folder, "team_stat_payloads")
    assert [f.name for f in rows.schema][:5] == SCHEMAS["team_stat_payloads"].fieldNames()
    good = {r["fetch_id"]: r for r in rows.collect()}
    assert set(good) == {1, 2}
    assert good[1]["details"][0]["value"] == '{"all": 3}' and good[2]["details"] is None
    bad = rejected.collect()
    assert len(bad) == 2 and all(r["source_file"].endswith("part.json") for r in bad)
    assert any('"four"' in r["_corrupt_record"] for r in bad)


def test_merged_rows_are_dealt_out_before_they_are_sorted(spark):
    class Landed:
        """A table without rows that hands back what it is given."""

        def read(self):
            return None

        def commit(self, rows, batch_id):
            return rows
    rows = spark.range(4).selectExpr("id % 2 AS key", "id AS fetched")
    found = upsert_latest(Landed(), rows, ["key"], [F.col("fetched").desc()])
    assert sorted(tuple(r) for r in found.collect()) == [(0, 2), (1, 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan.split("Exchange")[-1]
