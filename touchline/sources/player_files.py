"""Player files whose headers drift between teams, read into one typed table.

Collectors write one player file per team. Some teams' files carry jersey
numbers and six extended measures, the rest only the basic columns, and
columns appear in different orders or under alternative names. Reading them
takes three steps, each a plain DataFrame operation:

1. ``resolve_aliases`` renames alternative column names to the declared ones
   (an explicit alias map, then substring rules such as "a column containing
   'season'").
2. ``union_by_name`` stacks the frames aligned by column name; a column a
   file lacks is null for its rows.
3. ``conform_schema`` types every declared column with ``try_cast`` and adds
   columns that no file carries: measures as 0, descriptors as empty text.

CSV binds columns by position, so files with different headers must not
share one scan: ``read_player_files`` takes one path (file, folder or glob)
per header layout and scans each once, so the number of scans grows with the
number of layouts, not with the number of teams.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.sources.tables import PLAYER_SEASONS

# Alternative names seen in player and match files, by declared column name.
PLAYER_ALIASES = {
    "player_name": ["name", "player"],
    "season_name": ["season"],
    "team_name": ["team"],
    "minutes_played": ["minutes"],
    "appearances": ["apps", "matches_played"],
}
# Substring rules tried when no alias matches: the first column whose lower-case
# name contains every listed part.
PLAYER_SUBSTRINGS = {
    "season_name": ["season", "name"],
    "team_name": ["team", "name"],
}
MATCH_SUBSTRINGS = {
    "match_id": ["match", "id"],
    "season_name": ["season"],
    "home_team": ["home", "team", "name"],
    "away_team": ["away", "team", "name"],
}
# Measures default to 0 and descriptors to '' when no file carries them.
PLAYER_MEASURES = ["appearances", "minutes_played", "goals", "assists"]
PLAYER_DESCRIPTORS = ["player_name", "season_name", "team_name"]
PLAYER_KEYS = ["player_id", "team_id"]


def resolve_aliases(df: DataFrame, aliases: dict[str, list[str]] | None = None,
                    substrings: dict[str, list[str]] | None = None) -> DataFrame:
    """Rename alternative column names to the declared ones; a declared name already present wins."""
    aliases, substrings = aliases or {}, substrings or {}
    targets = list(dict.fromkeys([*aliases, *substrings]))
    renames: dict[str, str] = {}
    for target in targets:
        if target in df.columns or target in renames.values():
            continue
        free = [c for c in df.columns if c not in renames and c not in targets]
        found = next((c for c in aliases.get(target, []) if c in free), None)
        if found is None and target in substrings:
            found = next((c for c in free if all(p in c.lower() for p in substrings[target])), None)
        if found is not None:
            renames[found] = target
    return df.withColumnsRenamed(renames) if renames else df


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; a column missing from a frame is null there."""
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def conform_schema(df: DataFrame, schema: T.StructType, measures: list[str] = (),
                   descriptors: list[str] = (), required: list[str] = (),
                   aliases: dict[str, list[str]] | None = None,
                   substrings: dict[str, list[str]] | None = None, keep: list[str] = ()) -> DataFrame:
    """One projection to ``schema``: alias resolution, ``try_cast`` and defaults.

    A declared column absent from ``df`` becomes 0 if it is a measure, ''
    if it is a descriptor, and null otherwise; a missing ``required`` column
    raises. Other columns are dropped, except those named in ``keep``.
    """
    df = resolve_aliases(df, aliases, substrings)
    present = set(df.columns)
    missing_keys = [c for c in required if c not in present]
    if missing_keys:
        raise ValueError(f"missing required columns: {missing_keys}")
    out = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            out.append((col if df.schema[field.name].dataType == field.dataType
                        else col.try_cast(field.dataType)).alias(field.name))
        elif field.name in measures:
            out.append(F.lit(0).cast(field.dataType).alias(field.name))
        elif field.name in descriptors:
            out.append(F.lit("").cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out, *[c for c in keep if c in present])


def read_layout(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Scan one header layout (a file, folder or glob) as written, tagging each row's source file."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        # Text as written: no type inference (types come from the declared schema), blanks kept.
        reader = reader.options(header=True, inferSchema=False, ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False, encoding="UTF-8")
    df = reader.load(path)
    # A byte-order mark at the start of a file would otherwise stick to the first column name.
    df = df.withColumnsRenamed({c: c.lstrip("\ufeff").strip() for c in df.columns if c != c.lstrip("\ufeff").strip()})
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def read_player_files(spark: SparkSession, paths: list[str], fmt: str = "csv",
                      schema: T.StructType = PLAYER_SEASONS) -> DataFrame:
    """Player files with drifted headers as one table in the declared player-season schema."""
    frames = [resolve_aliases(read_layout(spark, p, fmt), PLAYER_ALIASES, PLAYER_SUBSTRINGS) for p in paths]
    stacked = union_by_name(frames)
    return conform_schema(stacked, schema, PLAYER_MEASURES, PLAYER_DESCRIPTORS, PLAYER_KEYS, keep=["source_file"])


# Season and category in a category file's path, e.g. ".../team_stats_2023-2024/team_scoring_stats_2023-2024.csv".
CATEGORY_PATH = r"team_stats_([0-9]{4}-[0-9]{4})/team_([a-z]+)_stats_[0-9]{4}-[0-9]{4}\.csv$"


def read_category_files(spark: SparkSession, path: str, pattern: str = CATEGORY_PATH) -> DataFrame:
    """Season category statistics files (one layout), tagged with the season and category of their path.

    ``path`` is a glob or folder of files sharing one header. The season and
    the category (general, scoring, defensive, player) come from each file's
    own path, so one scan reads every season and team.
    """
    df = read_layout(spark, path, "csv")
    return df.withColumn("season_name", F.regexp_extract("source_file", pattern, 1)) \
        .withColumn("category", F.regexp_extract("source_file", pattern, 2))
