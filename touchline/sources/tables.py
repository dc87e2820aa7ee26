"""Declared schemas of the landed tables and a schema-checked reader.

Every table is read with its declared ``StructType`` so that a drifted or
missing column fails at the boundary instead of deep inside a job. Parquet
column pruning and filter pushdown still apply: the declared schema is only
the contract, the scan reads the columns a plan references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, D, B = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType()
TS, DT, I = T.TimestampNTZType(), T.DateType(), T.IntegerType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SEASONS = _struct(("id", L), ("name", S), ("league_id", L), ("country_id", L),
                  ("start_date", DT), ("end_date", DT), ("is_current", B))

TEAM_DOCUMENT = _struct(
    ("id", L), ("name", S), ("short_code", S), ("founded", I),
    ("venue", _struct(("id", L), ("name", S), ("capacity", L), ("city_name", S))),
    ("country", _struct(("id", L), ("name", S), ("borders", T.ArrayType(S)))),
)
TEAMS = _struct(("fetch_id", L), ("team_id", L), ("fetched_at", TS), ("data", TEAM_DOCUMENT))

ROSTERS = _struct(("seq", L), ("id", L), ("transfer_id", L), ("player_id", L), ("team_id", L),
                  ("season_id", L), ("position_id", L), ("detailed_position_id", L),
                  ("start_date", DT), ("end_date", DT), ("captain", B), ("jersey_number", L))

FIXTURE_DETAIL = _struct(("type_id", L), ("name", S), ("code", S), ("value", D))
FIXTURES = _struct(
    ("fixture_id", L), ("league_id", L), ("season_id", L), ("stage", S), ("round", L),
    ("tie_id", L), ("leg", L), ("starting_at", S), ("status", S), ("fetched_at", TS),
    ("venue", _struct(("id", L), ("name", S), ("city_name", S))),
    ("officials", T.ArrayType(_struct(("id", L), ("name", S), ("type_id", L)))),
    ("participants", T.ArrayType(_struct(("id", L), ("name", S), ("location", S), ("goals", L)))),
    ("statistics", T.ArrayType(_struct(("participant_id", L), ("type_id", L), ("name", S),
                                       ("code", S), ("value", S)))),
    ("lineups", T.ArrayType(_struct(("player_id", L), ("player_name", S), ("team_id", L),
                                    ("position", S), ("jersey_number", L),
                                    ("details", T.ArrayType(FIXTURE_DETAIL))))),
)

TEAM_MATCH_STATS = _struct(("match_id", S), ("season_name", S), ("match_date", TS), ("team_id", L),
                           ("team_name", S), ("is_home", B), ("statistic_type", S),
                           ("statistic_location", S), ("value", D))

TEAM_STAT_PAYLOADS = _struct(
    ("fetch_id", L), ("team_id", L), ("season_id", L), ("fetched_at", TS),
    ("details", T.ArrayType(_struct(("type_id", L), ("name", S), ("code", S),
                                    ("stat_group", S), ("value", S)))),
)

PLAYER_STAT_PAYLOADS = _struct(
    ("fetch_id", L), ("player_id", L), ("fetched_at", TS), ("display_name", S), ("name", S),
    ("position_id", L),
    ("statistics", T.ArrayType(_struct(
        ("season_id", L), ("team_id", L), ("jersey_number", L),
        ("details", T.ArrayType(_struct(("type_id", L), ("name", S), ("code", S), ("value", S))))))),
)

PLAYER_SEASONS = _struct(("player_id", L), ("player_name", S), ("season_id", L), ("season_name", S),
                         ("team_id", L), ("team_name", S), ("position", L), ("jersey_number", L),
                         ("appearances", L), ("minutes_played", L), ("goals", L), ("assists", L),
                         ("shots_total", L), ("shots_on_target", L), ("passes_total", L),
                         ("passes_accuracy", D), ("tackles", L), ("interceptions", L))

SCHEMAS: dict[str, T.StructType] = {
    "seasons": SEASONS,
    "teams": TEAMS,
    "rosters": ROSTERS,
    "fixtures": FIXTURES,
    "team_match_stats": TEAM_MATCH_STATS,
    "team_stat_payloads": TEAM_STAT_PAYLOADS,
    "player_stat_payloads": PLAYER_STAT_PAYLOADS,
    "player_seasons": PLAYER_SEASONS,
}

# Player-season measures: the four basic counters and the six extended ones.
BASIC_MEASURES = ["appearances", "minutes_played", "goals", "assists"]
EXTENDED_MEASURES = ["shots_total", "shots_on_target", "passes_total", "passes_accuracy",
                     "tackles", "interceptions"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).fixtures``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def read_json_table(spark: SparkSession, path: str, name: str, multiline: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read landed JSON documents of table ``name`` with its declared schema.

    Returns (rows, rejected). A document that does not parse, or whose values
    do not fit the declared types, lands in ``rejected`` with its raw text in
    ``_corrupt_record`` and its file in ``source_file``, instead of failing
    the job; ``rows`` holds the rest, also tagged with ``source_file``.
    ``multiline`` reads one pretty-printed document per file, as API
    responses are saved; otherwise one document per line.
    """
    schema = T.StructType(SCHEMAS[name].fields + [T.StructField("_corrupt_record", T.StringType(), True)])
    raw = spark.read.schema(schema).options(mode="PERMISSIVE", columnNameOfCorruptRecord="_corrupt_record",
                                            multiLine=multiline).json(path)
    raw = raw.withColumn("source_file", F.col("_metadata.file_path"))
    rows = raw.filter(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    # Spark refuses scans that read nothing but the corrupt-record column, so the
    # rejected rows keep the table's first column too (null when it did not parse).
    key = SCHEMAS[name].fieldNames()[0]
    rejected = raw.filter(F.col("_corrupt_record").isNotNull()).select("source_file", key, "_corrupt_record")
    return rows, rejected
