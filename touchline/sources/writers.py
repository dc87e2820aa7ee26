"""Table sinks: overwrite, partitioned writes and a versioned latest-wins upsert.

Plain Parquet has no MERGE. ``VersionedTable`` keeps each state of a table in
its own version folder and appends a small pointer file naming the newest
complete version (and the batch that produced it). A version is written in
full before its pointer, so a job stopped half-way leaves the previous
version current, and rerunning it yields the same table. Readers always
take the pointer with the highest version number. Old versions are kept.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from touchline.sources.fixtures import latest_per_key


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written from a frame of ``schema``, with its columns in order and their own types.

    Partition discovery would otherwise narrow partition columns (a BIGINT
    season id comes back as INT) and move them last.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Overwrite ``path`` with ``df``; partitioned tables replace only the partitions written.

    A partitioned write is rebalanced on its partition columns first: adaptive
    execution then cuts each partition value into tasks of the advisory size,
    so a large season is split and small ones are merged, instead of every
    task writing one small file per value.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


class VersionedTable:
    """A table whose versions are complete folders and whose head is a pointer row."""

    def __init__(self, spark: SparkSession, root: str, partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by or []

    @property
    def _pointer_dir(self) -> str:
        return f"{self.root}/_pointers"

    def _head_row(self):
        try:
            ptr = self.spark.read.schema("version long, batch_id long, path string, schema string") \
                .json(self._pointer_dir)
            return ptr.orderBy(F.col("version").desc()).first()
        except AnalysisException:
            return None

    def head(self) -> tuple[int, int, str] | None:
        """(version, batch_id, path) of the current version, or None when empty."""
        row = self._head_row()
        return (row["version"], row["batch_id"], row["path"]) if row else None

    def read(self) -> DataFrame | None:
        row = self._head_row()
        if not row:
            return None
        if row["schema"]:
            return read_back(self.spark, row["path"], T.StructType.fromJson(json.loads(row["schema"])))
        return self.spark.read.parquet(row["path"])

    def commit(self, df: DataFrame, batch_id: int = -1) -> str:
        """Write ``df`` as the next version, then publish it."""
        h = self.head()
        version = (h[0] + 1) if h else 1
        path = f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        write_table(df, path, self.partition_by)
        pointer = self.spark.createDataFrame([(version, batch_id, path, df.schema.json())],
                                             "version long, batch_id long, path string, schema string")
        pointer.coalesce(1).write.mode("append").json(self._pointer_dir)
        return path


def upsert_latest(table: VersionedTable, rows: DataFrame, keys: list[str], order: list[Column],
                  batch_id: int = -1) -> str:
    """Merge ``rows`` into ``table`` keeping, per key, the first row under ``order``.

    The merge is idempotent: applying the same rows twice gives the same table,
    which makes replays after a failure safe.
    """
    current = table.read()
    merged = rows if current is None else current.select(*rows.columns).unionByName(rows)
    # Rows may be wide: dealt out first, they are sorted in small parts and not in whole input splits.
    return table.commit(latest_per_key(merged.repartition(*keys), keys, order), batch_id)
