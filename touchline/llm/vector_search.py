"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are renumbered so that similar ones are neighbours, and cut into blocks of
consecutive numbers. A block keeps its forward index (the vectors themselves)
and, per component, its largest and smallest value. For each query, a block's
bound is the sum over components of the better of the two products. Blocks
are scored by falling bound until a bound is below the k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import scratch_path

BLOCK = 512            # vectors a block
GROUP_BLOCKS = 32      # blocks that one task searches
QUERIES = 1024         # queries that one task answers
_WHOLE = 2.0 ** 53     # doubles add whole numbers exactly below this


def whole_vectors(column: pa.Array, scale: int) -> list[np.ndarray | None]:
    """floor(scale * x) of each component; None for vectors that are null or hold nulls, NaN or infinities."""
    found = []
    for vector in column:
        values = vector.values if vector.is_valid else None
        if values is None or values.null_count:
            found.append(None)
            continue
        own = np.asarray(values.to_numpy(zero_copy_only=False), np.float64)
        whole = np.floor(own * scale)
        found.append(np.clip(whole, -2.0**62, 2.0**62).astype(np.int64) if np.isfinite(own).all() else None)
    return found


def _pack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Pack consecutive vectors into rows of ``size``; shorter vectors are filled up with zeros."""
    ids, vectors = [], []

    def packed() -> pa.RecordBatch:
        width = max(len(v) for v in vectors)
        block = np.zeros((len(vectors), width), np.int64)
        for row, v in zip(block, vectors):
            row[:len(v)] = v
        return pa.RecordBatch.from_arrays(
            [pa.array([np.array(ids, np.int64).tobytes()], pa.binary()), pa.array([block.tobytes()], pa.binary())],
            names=["ids", "vectors"])

    for batch in batches:
        for i, v in zip(batch["id"].to_pylist(), batch["vector"]):
            ids.append(i)
            vectors.append(np.frombuffer(v.as_buffer(), np.int64))
            if len(ids) == size:
                yield packed()
                ids, vectors = [], []
    if ids:
        yield packed()


def _unpack(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    found = []
    for ids, vectors in zip(table["ids"], table["vectors"]):
        own = np.frombuffer(ids.as_buffer(), np.int64)
        found.append((own, np.frombuffer(vectors.as_buffer(), np.int64).reshape(len(own), -1)))
    return found


def _widen(vectors: np.ndarray, width: int) -> np.ndarray:
    return vectors if vectors.shape[1] == width else np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def search_blocks(queries: tuple[np.ndarray, np.ndarray], blocks: list[tuple[np.ndarray, np.ndarray]],
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Top ``k`` of each query among ``blocks``: query ids, vector ids, scores, and how many blocks were scored.

    A vector is no answer to the query with its own id. Equal scores go to the smaller id.
    """
    width = max([queries[1].shape[1], *(v.shape[1] for _, v in blocks)])
    own = _widen(queries[1], width)
    vectors = [_widen(v, width) for _, v in blocks]
    largest = max((float(np.abs(v).max(initial=0)) for v in vectors), default=0.0)
    exact = largest * float(np.abs(own).max(initial=0)) * max(width, 1) < _WHOLE
    kind = np.float64 if exact else np.int64
    own, vectors = own.astype(kind), [v.astype(kind) for v in vectors]
    high, low = np.array([v.max(axis=0) for v in vectors]), np.array([v.min(axis=0) for v in vectors])
    bounds = np.maximum(own, 0) @ high.T + np.minimum(own, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    out, scored = [], 0
    for q, query_id in enumerate(queries[0]):
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, kind)
        for b in order[q]:
            if len(best) == k and bounds[q, b] < best[-1]:
                break
            scored += 1
            ids, scores = blocks[b][0], vectors[b] @ own[q]
            near = ids != query_id
            if len(best) == k:
                near &= scores >= best[-1]
            if near.any():
                best_ids, best = np.concatenate((best_ids, ids[near])), np.concatenate((best, scores[near]))
                top = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[top], best[top]
        out.append((np.full(len(best), query_id), best_ids, best.astype(np.int64)))
    return *(np.concatenate(x) for x in zip(*out)), scored


def top_k_search(vectors: DataFrame, is_query, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best inner products of every query vector with all other vectors, in whole numbers.

    ``is_query`` is a condition on ``vectors`` that picks the queries.
    Components count as floor(scale * x). Returns query_id, rank (from 1),
    ``id_col`` and score; ties go to the smaller id; fewer rows where there are
    fewer vectors. Vectors that are null or hold null, NaN or infinite
    components take no part, on either side. A shorter vector counts as filled
    up with zeros. Scores must fit a long. Ids are unique whole numbers; rows with a null id take no part.
    """
    spark = vectors.sparkSession

    def to_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = whole_vectors(batch["vector"], scale)
            keep = [i for i, v in enumerate(own) if v is not None]
            signs = [sum(1 << j for j, x in enumerate(own[i][:16]) if x >= 0) for i in keep]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(keep, pa.int64())), batch["is_query"].take(pa.array(keep, pa.int64())),
                 pa.array(signs, pa.int64()), pa.array([own[i].tobytes() for i in keep], pa.binary())],
                names=["id", "is_query", "place", "vector"])

    path = scratch_path(spark, "whole-vectors")
    (vectors.where(F.col(id_col).isNotNull())
     .select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
             F.col(vector_col).alias("vector"))
     .mapInArrow(to_whole, "id long, is_query boolean, place long, vector binary").write.parquet(path))
    stored = spark.read.parquet(path)

    def packed(rows: DataFrame, size: int, a_group: int, name: str) -> tuple[DataFrame, int]:
        """Rows packed in order of place and id, with the number of the range they lie in, and how many ranges."""
        groups = max(1, -(-rows.count() // a_group))
        path = scratch_path(spark, name)
        (rows.repartitionByRange(groups, "place", "id").sortWithinPartitions("place", "id")
         .mapInArrow(lambda batches: _pack(batches, size), "ids binary, vectors binary")
         .withColumn("range", F.spark_partition_id()).write.parquet(path))
        table = spark.read.parquet(path)
        return table, (table.agg(F.max("range")).first()[0] or 0) + 1

    blocks, block_ranges = packed(stored, BLOCK, BLOCK * GROUP_BLOCKS, "vector-blocks")
    queries, query_ranges = packed(stored.where("is_query"), QUERIES, QUERIES, "query-blocks")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [search_blocks(q, _unpack(held), k)[:3] for q in _unpack(asked)] if held.num_rows else []
        names = ["query_id", "id", "score"]
        if not found:
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        return pa.table({n: np.concatenate(c) for n, c in zip(names, zip(*found))})

    # Every range of queries meets every range of blocks once.
    asked = queries.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(block_ranges - 1))))
    held = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(query_ranges - 1))))
    found = (asked.groupBy("range", "other").cogroup(held.groupBy("other", "range"))
             .applyInArrow(search, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score"))
