"""Drop lines that many documents share, such as menus, footers and licence notes.

The hashes of all lines are dealt into ranges and sorted, with document and place as
second and third key. Each task then streams over its range: equal hashes stand next to each
other, their first occurrence first. A range may begin or end inside the occurrences of a very
common line, so each task also reports its first and last hash, two rows a task, from
which the rest is decided. The result is a small bitmap a document, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.sizes import SENT_ROWS
from touchline.llm.words import pieces
from touchline.session import scratch_path

MIN_DOCUMENTS = 10
SENT_BYTES = 64 << 20  # of bitmaps that may travel to every task
DECIDED = -1
_LINES = ["high", "low", "doc", "version", "at"]
_FOUND = ["doc", "version", "at", "high", "low", "docs"]


def _schema(names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


def _document_key() -> list[Column]:
    """Tells documents apart even where an id is missing or repeated."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("version")]


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """128 bits of each line's key, and where it stands: high, low, doc, version and at (line number from 0)."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                digests, places, owners = [], [], []
                for row, text in enumerate(piece["text"].cast(pa.large_string()).cast(pa.large_binary()).to_pylist()):
                    for at, line in enumerate(text.split(b"\n") if text else ()):
                        key = line.strip().lower()
                        if key and (min_chars <= 1 or len(key.decode()) >= min_chars):
                            digests.append(hashlib.blake2b(key, digest_size=16).digest())
                            places.append(at)
                            owners.append(row)
                halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                rows = pa.array(owners, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(halves[:, 0]), pa.array(halves[:, 1]), piece["doc"].take(rows), piece["version"].take(rows),
                     pa.array(places, pa.int64())], names=_LINES)
    return docs.select(*_document_key(), "text").mapInArrow(of, _schema(_LINES))


class _OpenRun:
    """Rows of one hash that may go on in the next batch. Only rows that are still undecided are held."""

    def __init__(self, rows: np.ndarray, starts_range: bool, min_documents: int):
        self.key, self.head, self.starts_range, self.min_documents = rows[0, :2], rows[0], starts_range, min_documents
        self.docs, self.last, self.waiting = 0, None, [rows[:0]]

    def add(self, rows: np.ndarray) -> np.ndarray:
        """Take further rows; give back those that are now known to go."""
        self.docs += _new_documents(rows).sum() - (self.last is not None and (self.last == rows[0, :4]).all())
        self.waiting.append(rows[1:] if self.last is None else rows)
        self.last = rows[-1, :4]
        if self.docs < self.min_documents:
            return rows[:0]
        known, self.waiting = np.concatenate(self.waiting), [rows[:0]]
        return known

    def close(self, ends_range: bool, keep_first: bool) -> np.ndarray:
        """What is left to report: at the edges of a range, the first row with the number of documents."""
        if self.starts_range or ends_range:
            return np.concatenate((_found(self.head[None], self.docs), _found(np.concatenate(self.waiting), 0)))
        drop_head = self.docs >= self.min_documents and not keep_first
        return _found(self.head[None][:int(drop_head)], DECIDED)


def _new_documents(rows: np.ndarray) -> np.ndarray:
    """Whether each row begins another document or another hash."""
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :4] != rows[:-1, :4]).any(axis=1)
    return new


def _found(rows: np.ndarray, docs: int) -> np.ndarray:
    return np.column_stack((rows[:, 2:], rows[:, :2], np.full(len(rows), docs, np.int64)))


def stream_range(batches: Iterator[np.ndarray], min_documents: int, keep_first: bool) -> Iterator[np.ndarray]:
    """Go through the sorted rows of one range (high, low, doc, version, at) and report the repeated lines.

    Rows with ``docs`` = -1 are decided. Others belong to the first or last hash of the range.
    """
    run = None
    for rows in batches:
        if not len(rows):
            continue
        starts = np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
        bounds = np.append(starts, len(rows))
        if run is None:
            run = _OpenRun(rows, True, min_documents)
        done = 0
        if (run.key == rows[0, :2]).all():
            yield _found(run.add(rows[:bounds[1]]), DECIDED)
            done = 1
        if done == len(starts):
            continue
        yield run.close(False, keep_first)
        inner = rows[bounds[done]:bounds[-2]]
        if len(inner):
            begins = starts[done:-1] - bounds[done]
            docs = np.add.reduceat(_new_documents(inner).astype(np.int64), begins)
            goes = np.repeat(docs >= min_documents, np.diff(np.append(begins, len(inner))))
            if keep_first:
                goes[begins] = False
            yield _found(inner[goes], DECIDED)
        run = _OpenRun(rows[bounds[-2]:], False, min_documents)
        yield _found(run.add(rows[bounds[-2]:]), DECIDED)
    if run is not None:
        yield run.close(True, keep_first)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for places in batch["places"]:
            places = np.array(places.as_py(), np.int64)
            keep = np.ones(places.max() // 8 * 8 + 8, bool)  # whole bytes
            keep[places] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch["doc"], batch["version"], pa.array(maps, pa.binary())],
                                         names=["doc", "version", "keep"])


def find_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1,
                        keep_first: bool = False) -> DataFrame:
    """Bitmaps of the lines that stay, for each document that loses any: doc, version and keep.

    Lines end at line feeds. Their keys are compared without blanks at both ends and with A-Z in lower case.
    A key of at least ``min_chars`` characters in at least ``min_documents`` documents goes everywhere, or everywhere
    but at its first place (lowest doc_id and line) with ``keep_first``. Rows with equal id and text count as one
    document; rows with equal ids and other texts are told apart by ``version``, the text's checksum. A null id is
    a document's id like any other. ``keep`` holds compressed bits, one a line; lines behind the last bit stay.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "line-hashes")
    line_hashes(docs, min_chars).write.parquet(path)
    lines = spark.read.schema(_schema(_LINES)).parquet(path)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (np.column_stack([batch[name].to_numpy(zero_copy_only=False) for name in _LINES]) for batch in batches)
        for found in stream_range(rows, min_documents, keep_first):
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(found[:, i]) for i in range(len(_FOUND))], names=_FOUND)

    path = scratch_path(spark, "repeated-lines")
    # One line may stand in a third of all documents: the document belongs to the range's key, so it spreads too.
    (lines.repartitionByRange("high", "low", "doc", "version").sortWithinPartitions(*_LINES)
     .mapInArrow(of, _schema(_FOUND)).write.parquet(path))
    found = spark.read.schema(_schema(_FOUND)).parquet(path)
    edges, place = found.where(F.col("docs") != DECIDED), F.struct("doc", "version", "at")
    # At most two hashes a range.
    common = (edges.groupBy("high", "low").agg(F.sum("docs").alias("all_docs"), F.min(place).alias("first"))
              .where(F.col("all_docs") >= min_documents))
    more = edges.join(F.broadcast(common), ["high", "low"])
    if keep_first:
        more = more.where(place != F.col("first"))
    dropped = found.where(F.col("docs") == DECIDED).select(place.alias("p")).union(more.select(place.alias("p"))).select("p.*")
    path = scratch_path(spark, "line-bitmaps")
    (dropped.groupBy("doc", "version").agg(F.collect_list("at").alias("places"))
     .mapInArrow(_bitmaps, "doc long, version long, keep binary").write.parquet(path))
    return spark.read.schema("doc long, version long, keep binary").parquet(path)


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every row's doc_id, n_lines before, n_dropped, and its text without the lines that ``bitmaps`` leaves out.

    A null or empty text has one empty line.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                texts, before, dropped = [], [], []
                for text, keep in zip(piece["text"].cast(pa.large_string()).cast(pa.large_binary()).to_pylist(), piece["keep"].to_pylist()):
                    text = text or b""
                    before.append(text.count(b"\n") + 1)
                    gone = 0
                    if keep is not None:
                        goes = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)) == 0
                        lines = text.split(b"\n")
                        kept = [line for at, line in enumerate(lines) if at >= len(goes) or not goes[at]]
                        gone, text = len(lines) - len(kept), b"\n".join(kept)
                    texts.append(text)
                    dropped.append(gone)
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(before, pa.int64()), pa.array(dropped, pa.int64()),
                     pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(pa.string())],
                    names=["doc_id", "n_lines", "n_dropped", "text"])

    rows, size = bitmaps.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("keep")), F.lit(0))).first()
    if rows <= SENT_ROWS and size <= SENT_BYTES:
        bitmaps = F.broadcast(bitmaps)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *_document_key())
            .join(bitmaps, ["doc", "version"], "left").select("doc_id", "text", "keep")
            .mapInArrow(of, "doc_id long, n_lines long, n_dropped long, text string"))
