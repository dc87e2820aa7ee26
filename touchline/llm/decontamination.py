"""Find and remove benchmark text in training documents.

The benchmark becomes a set of normalised windows of ten words, small enough to
travel to every task. Each document's windows are looked up by hash and
confirmed word by word. A benchmark too large to travel at once is cut into parts,
and the documents are scanned once for each.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import ALPHANUMERIC, Words, pieces
from touchline.session import scratch_path

WINDOW = 10
PART_WINDOWS = 1_000_000  # windows that travel to the tasks at once
_SLOTS = 1 << 20


class WindowSet:
    """Benchmark windows by width and hash, with their words and the items they come from."""

    def __init__(self, rows: list):
        self.found: dict[int, dict[int, list[tuple[bytes, str]]]] = defaultdict(lambda: defaultdict(list))
        for r in rows:
            self.found[r["width"]][r["hash"] % 2**64].append((bytes(r["words"]), r["item"]))
        self.found = {width: dict(own) for width, own in self.found.items()}
        self.slots = {}
        for width, own in self.found.items():
            self.slots[width] = np.zeros(_SLOTS, bool)
            self.slots[width][np.fromiter(own, np.uint64, len(own)) % np.uint64(_SLOTS)] = True

    def hits(self, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """Runs of document words that equal a window: first word, width and the window's items."""
        for width, own in self.found.items():
            hashes, at = words.windows(width)
            maybe = np.flatnonzero(self.slots[width][hashes % np.uint64(_SLOTS)])
            for h, first in zip(hashes[maybe].tolist(), at[maybe].tolist()):
                if h in own:
                    text = words.words(first, first + width)
                    items = [item for window, item in own[h] if window == text]
                    if items:
                        yield first, width, items


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """Every distinct window of every item: width, hash, words and item. Short items are one window."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words, rows = Words(piece["text"], ALPHANUMERIC), []
                for item, first, count in zip(piece["item"].to_pylist(), words.first.tolist(), words.counts.tolist()):
                    width = min(count, window)
                    one = Words(pa.array([words.words(first, first + count).decode().replace("\0", " ")]), ALPHANUMERIC)
                    hashes, at = one.windows(width) if width else ([], [])
                    rows += [(width, h, one.words(a, a + width), item) for h, a in zip(hashes, at)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r[0] for r in rows], pa.int32()),
                    pa.array(np.array([r[1] for r in rows], np.uint64).view(np.int64), pa.int64()),
                    pa.array([r[2] for r in rows], pa.binary()), pa.array([r[3] for r in rows], pa.string()),
                ], names=["width", "hash", "words", "item"])
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return (items.where("item is not null").mapInArrow(of, "width int, hash long, words binary, item string")
            .distinct())


def _scan(docs: DataFrame, windows: WindowSet) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(windows)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = Words(piece["text"], ALPHANUMERIC)
                hit, items = defaultdict(set), defaultdict(set)
                for first, width, found in sent.value.hits(words):
                    doc = int(np.searchsorted(words.first, first, "right")) - 1
                    hit[doc].update(range(first - words.first[doc], first - words.first[doc] + width))
                    items[doc].update(found)
                n = range(piece.num_rows)
                yield pa.RecordBatch.from_arrays([
                    piece["id"], pa.array(words.counts, pa.int64()),
                    pa.array([sorted(hit[i]) if i in hit else [] for i in n], pa.list_(pa.int32())),
                    pa.array([sorted(items[i]) if i in items else [] for i in n], pa.list_(pa.string())),
                ], names=["id", "n_words", "hit_words", "items"])
    return docs.mapInArrow(of, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, hit_words array<int>, items array<string>")


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        part_windows: int = PART_WINDOWS) -> DataFrame:
    """Which words of each document stand in benchmark windows, and from which items.

    Returns doc_id, n_words, hit_words (ascending positions, from 0) and items
    (ids as text, ascending). Words are runs of letters, digits and non-ASCII
    characters; A-Z are lower-cased. An item with fewer than ``window`` words is
    one window; items without words or without an id match nothing. Null and empty texts have no words.
    With an empty benchmark, no word is hit. Every row of ``docs`` gives one row, equal ids or not: for a
    benchmark of more than ``part_windows`` windows the rows are numbered and stored before the scans.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "benchmark-windows")
    benchmark_windows(benchmark, window=window).write.parquet(path)
    stored = spark.read.parquet(path)
    parts = max(1, -(-stored.count() // part_windows))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text"))
    if parts > 1:
        numbered = scratch_path(spark, "numbered-texts")
        texts.select(F.struct("id", F.monotonically_increasing_id().alias("row")).alias("id"), "text").write.parquet(numbered)
        texts = spark.read.parquet(numbered)
    scans = [_scan(texts, WindowSet(stored.where(F.pmod("hash", F.lit(parts)) == part).collect()))
             for part in range(parts)]
    found = functools.reduce(DataFrame.union, scans)
    if parts > 1:
        found = found.groupBy("id").agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).withColumn("id", F.col("id.id"))
    return found.withColumnRenamed("id", "doc_id")

