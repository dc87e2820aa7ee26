"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates, exact confirmation.

1. Each text becomes its set of word-shingle hashes. One permutation of the
   hashes fills the bins of a signature; empty bins borrow from a bin that
   each chooses by its own random order (optimal densification), so short
   texts keep unbiased signatures.
2. Texts with equal sets form one class at once. Only class representatives go on.
3. Bands of the signature make buckets. A bucket with n texts yields n - 1
   candidates: each text with the bucket's smallest id, its hub. Texts that are
   similar to each other meet under the same hub, however many there are.
4. Under each hub, links are confirmed on the full sets, and only a spanning
   star of each linked group leaves the task. A hub with more text than a task
   should hold is split into blocks; every two blocks are compared once.
5. Connected components of these links name the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.sizes import sent_if_small
from touchline.llm.words import Words, pieces
from touchline.session import scratch_path

BAND_ROWS = 8
MISS = 1e-6          # chance that a pair just at the threshold shares no bucket
BLOCK_BYTES = 24 << 20  # shingle sets that one task compares at once


def band_count(percent: int) -> int:
    """Bands needed to miss a pair at the threshold with a chance of at most ``MISS``."""
    return math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Per text, its distinct shingle hashes in ascending order.

    A text with fewer than ``width`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    words = Words(column)
    hashes, at = words.windows(width)
    first = np.searchsorted(at, words.first)
    sets = []
    for i, count in enumerate(words.counts):
        if 0 < count < width:
            sets.append(np.frombuffer(_short(words.hashes[words.first[i]:words.first[i + 1]]), np.uint64))
            continue
        own = np.sort(hashes[first[i]:first[i + 1]])
        sets.append(own[np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))] if len(own) else own)
    return sets


def _short(hashes: np.ndarray) -> bytes:
    """One hash for a word sequence shorter than a shingle; its length takes part."""
    total = len(hashes)
    for h in hashes.tolist():
        total = (total * 0xD6E8FEB86659FD93 + h) % 2**64
    return np.uint64(total).tobytes()


def _borrowing_order(bins: int) -> np.ndarray:
    """For each bin, its own random ranking of all bins; an empty bin copies the first filled one in it."""
    return np.argsort(np.random.default_rng(7).random((bins, bins)), axis=1).astype(np.uint16)


def signature(own: np.ndarray, order: np.ndarray) -> bytes:
    """Two bytes a bin: the smallest hash that falls into it. ``own`` is sorted, so bins are runs."""
    bins = len(order)
    bin_of = ((own >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    firsts = np.flatnonzero(np.concatenate(([True], bin_of[1:] != bin_of[:-1])))
    filled = bin_of[firsts].astype(np.int64)
    values = np.zeros(bins, np.uint16)
    values[filled] = (own[firsts] & np.uint64(0xFFFF)).astype(np.uint16)
    if len(filled) < bins:
        empty = np.ones(bins, bool)
        empty[filled] = False
        empty = np.flatnonzero(empty)
        values[empty] = values[filled[np.argmin(order[np.ix_(empty, filled)], axis=1)]]
    return values.tobytes()


def _signed(texts: DataFrame, width: int, bins: int) -> DataFrame:
    """id, set size, a 128-bit fingerprint of the set, and the signature (null for an empty set)."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = _borrowing_order(bins)
        for batch in batches:
            for piece in pieces(batch):
                sets = shingle_sets(piece["text"], width)
                low = [int(np.bitwise_xor.reduce(s)) if len(s) else 0 for s in sets]
                high = [int(np.sum(s * (s | np.uint64(1)), dtype=np.uint64)) if len(s) else 0 for s in sets]
                yield pa.RecordBatch.from_arrays([
                    piece["id"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array(low, np.uint64).view(np.int64)), pa.array(np.array(high, np.uint64).view(np.int64)),
                    pa.array([signature(s, order) if len(s) else None for s in sets], pa.binary()),
                ], names=["id", "n_shingles", "low", "high", "signature"])
    return texts.mapInArrow(of, "id long, n_shingles long, low long, high long, signature binary")


def _sets(texts: DataFrame, width: int) -> DataFrame:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield pa.RecordBatch.from_arrays(
                    [piece["id"], pa.array([s.tobytes() for s in shingle_sets(piece["text"], width)], pa.binary())],
                    names=["id", "shingles"])
    return texts.mapInArrow(of, "id long, shingles binary")


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Single linkage: for each set, the position of the first set of its group.

    Two sets are linked if 100 * intersection >= percent * union. A group grows
    from one set at a time; each new member is compared, in one pass, with
    the sets that no group has taken yet.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    label = np.full(len(sets), -1, np.int64)
    shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    own = np.zeros(len(shingles), bool)
    rest = np.arange(len(sets))
    rest_codes, rest_starts = codes, bounds[:-1]
    while len(rest):
        label[rest[0]] = rest[0]
        seed, frontier = rest[0], [rest[0]]
        taken = np.zeros(len(sets), bool)
        taken[seed] = True
        while frontier:
            if taken[rest].any():  # carry on with the sets still free
                keep = ~taken[rest]
                rest_codes = rest_codes[np.repeat(keep, sizes[rest])]
                rest = rest[keep]
                rest_starts = np.concatenate(([0], np.cumsum(sizes[rest])))[:-1]
                if not len(rest):
                    for i in frontier:
                        label[i] = seed
                    break
            at = frontier.pop()
            member = codes[bounds[at]:bounds[at + 1]]
            own[member] = True
            common = np.add.reduceat(own[rest_codes].astype(np.int64), rest_starts)
            own[member] = False
            found = rest[100 * common >= percent * (sizes[rest] + sizes[at] - common)]
            label[found] = seed
            taken[found] = True
            frontier.extend(found.tolist())
    return label


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` per cent similar.

    Returns one row per input row: ``id_col``, n_shingles, component_id (the
    smallest id that links lead to, itself included) and kept (true for that
    document). Words are separated by blanks; A-Z are lower-cased. Null, empty
    and blank texts have no shingles, stay alone and are kept. Ids are whole numbers, meant to be unique
    and not null; rows that share an id and a text share a component. Other
    columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    bands = band_count(percent)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    path = scratch_path(spark, "signatures")
    _signed(texts, width, bands * BAND_ROWS).write.parquet(path)
    signed = spark.read.parquet(path)

    # Stored, so that the last join reads plain tables: then a class with very many copies is split over tasks.
    path = scratch_path(spark, "classes")
    (signed.where("n_shingles > 0").groupBy("low", "high", "n_shingles")
     .agg(F.min("id").alias("id"), F.min("signature").alias("signature")).write.parquet(path))
    classes = spark.read.parquet(path)
    step = 2 * BAND_ROWS
    banded = classes.select("id", "n_shingles", F.explode(F.expr(
        f"transform(sequence(0, {bands - 1}), i -> xxhash64(i, substring(signature, {step} * i + 1, {step})))"))
        .alias("bucket"))
    hubs = banded.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    path = scratch_path(spark, "stars")
    banded.join(hubs, "bucket").select("hub", "id", "n_shingles").distinct().write.parquet(path)
    stars = spark.read.parquet(path)

    links = _confirmed(stars, texts, width, percent)
    components = connected_components(links)
    named = (classes.select("low", "high", "n_shingles", "id")
             .join(components, F.col("id") == F.col("node"), "left")
             .select("low", "high", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    grouped = signed.select("id", "n_shingles", "low", "high").join(named, ["low", "high", "n_shingles"], "left")
    component = F.coalesce("component_id", "id")
    return grouped.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                          (component == F.col("id")).alias("kept"))


def _confirmed(stars: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) under each hub that hold on the full sets, as spanning stars."""
    spark = stars.sparkSession
    path = scratch_path(spark, "candidate-ids")
    stars.select("id").distinct().write.parquet(path)
    wanted = sent_if_small(spark.read.parquet(path))
    path = scratch_path(spark, "candidate-sets")
    _sets(texts.join(wanted, "id", "left_semi"), width).dropDuplicates(["id"]).write.parquet(path)
    sets = spark.read.parquet(path)
    path = scratch_path(spark, "split-hubs")
    (stars.groupBy("hub").agg(F.ceil(F.sum("n_shingles") * 8 / BLOCK_BYTES).cast("int").alias("blocks"))
     .where("blocks > 1").write.parquet(path))
    split = sent_if_small(spark.read.parquet(path))
    placed = (stars.join(split, "hub", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.expr("pmod(xxhash64(id), blocks)").cast("int"))
              .select("hub", "id", F.explode(F.expr(
                  "transform(sequence(0, blocks - 1), k -> struct(least(k, block) i, greatest(k, block) j))")).alias("at")))

    def link(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        own = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]]
        label = linked_groups(own, percent)
        other = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[other], "b": ids[label[other]]})

    return placed.join(sets, "id").groupBy("hub", "at.i", "at.j").applyInArrow(link, "a long, b long")
