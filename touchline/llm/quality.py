"""Text quality by an n-gram model of trusted text, with thresholds by language.

A modified Kneser-Ney model of runs of ``RUN`` characters learns from trusted texts: joins of the counts
of longer and shorter runs give each seen run its interpolated probability, and each context what it leaves to unseen
ones. The model is sharded by the context's last character, so that a shard holds all that a run's
probability may need. Shards travel to the texts, a bounded number of runs at a time, and each adds the
logarithms of its own runs. No text is shuffled. A document is kept unless it is stranger
than nearly all trusted texts of its language that the model has not learned from. Means of few
characters wander more than those of many, so long texts are held to a narrower margin: a few
strange words in an otherwise normal page stand out.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.sizes import sent_if_small
from touchline.llm.words import pieces, text_bytes
from touchline.session import scratch_path

RUN = 5            # characters of a run; the last one is judged after the others
BITS = 12          # of a character's number
CHARACTERS = 2304  # numbers in use
KEPT_SHARE = 0.99  # of the trusted texts of each language stay under their thresholds
HELD_OUT = 5       # every so many trusted texts only set thresholds
PART_RUNS = 6_000_000  # of the model that travel to the tasks at once, with 12 bytes each


def _folded() -> np.ndarray:
    """Numbers of single bytes: letters without case, one for digits, one for blanks; 0 is left for what precedes a text."""
    table = np.arange(256, dtype=np.int64)
    table[:33] = 32
    table[65:91] += 32
    table[48:58] = 48
    table[128:] += 2048
    return table


_NUMBER_OF = _folded()


def character_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The run that ends at each character, as one number, and where each text's begin (n + 1 bounds).

    Characters of two UTF-8 bytes have their own number; longer ones count as their single bytes.
    """
    data, offsets = text_bytes(column)
    after = np.append(data[1:], 0)[:len(data)]
    double = (data >= 0xC2) & (data < 0xE0) & (after & 0xC0 == 0x80)
    own = np.where(double, (data & 31).astype(np.int64) << 6 | after & 63, _NUMBER_OF[data])
    first = np.ones(len(data), bool)
    first[1:] = ~double[:-1]
    bounds = np.concatenate(([0], np.cumsum(first)))[offsets]
    place = np.arange(bounds[-1]) + (RUN - 1) * np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    padded = np.zeros(bounds[-1] + (RUN - 1) * (len(bounds) - 1), np.int64)
    padded[place] = own[first]
    runs = np.zeros(len(place), np.int64)
    for back in range(RUN):
        runs |= padded[place - back] << BITS * back
    return runs, bounds


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, limit=8 << 20):
            runs, n = np.unique(character_runs(piece["text"])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(n)], names=["run", "n"])


def _discount(counts: DataFrame) -> Column:
    """What runs seen once, twice, and more often give up for unseen ones (Chen and Goodman, 1999)."""
    ones = counts.agg(*(F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4))).first()
    n1, n2, n3, n4 = (max(1, x) for x in ones)
    y = n1 / (n1 + 2 * n2)
    d1, d2, d3 = (min(max(0.1, d), k) for d, k in
                  ((1 - 2 * y * n2 / n1, 1), (2 - 3 * y * n3 / n2, 2), (3 - 4 * y * n4 / n3, 3)))
    return F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)


def learn_runs(counts: DataFrame) -> DataFrame:
    """The model behind counted runs (run, n), stored: length, run, is_context and value.

    ``value`` is the log10 probability of a run's last character after the others, or what a context leaves to the
    characters it was never seen before.
    """
    spark = counts.sparkSession
    levels, own = [], counts
    for length in range(RUN, 0, -1):
        path = scratch_path(spark, f"runs-of-{length}")
        own.write.parquet(path)
        levels.append(spark.read.schema("run long, n long").parquet(path))
        # Shorter runs count in how many different contexts they occur, not how often.
        shorter = F.col("run").bitwiseAND((1 << BITS * (length - 1)) - 1)
        own = levels[-1].groupBy(shorter.alias("run")).agg(F.count("*").alias("n"))

    learned, below = [], None
    for length, level in enumerate(reversed(levels), 1):
        given = level.withColumns({"context": F.shiftright("run", BITS), "discount": _discount(level)})
        totals = given.groupBy("context").agg(F.sum("n").alias("total"), F.sum("discount").alias("left"))
        joined = given.join(totals, "context")
        if below is None:
            joined = joined.withColumn("below", F.lit(1 / CHARACTERS))
        else:
            shorter = F.col("run").bitwiseAND((1 << BITS * (length - 1)) - 1)
            joined = joined.withColumn("shorter", shorter).join(below.toDF("shorter", "below"), "shorter")
        chances = joined.select("run", ((F.col("n") - F.col("discount") + F.col("left") * F.col("below")) / F.col("total")).alias("chance"))
        path = scratch_path(spark, f"chances-of-{length}")
        chances.write.parquet(path)
        below = spark.read.schema("run long, chance double").parquet(path)
        learned += [below.select(F.lit(length).alias("length"), "run", F.lit(False).alias("is_context"), F.log10("chance").alias("value")),
                    totals.select(F.lit(length - 1).alias("length"), F.col("context").alias("run"), F.lit(True).alias("is_context"),
                                  F.log10(F.col("left") / F.col("total")).alias("value"))]
    path = scratch_path(spark, "run-model")
    functools.reduce(DataFrame.union, learned).write.parquet(path)
    return spark.read.schema("length int, run long, is_context boolean, value double").parquet(path)


class RunModel:
    """One shard of the model: sorted runs and contexts of each length, with their values."""

    def __init__(self, rows: pa.Table, part: int, parts: int):
        self.part, self.parts, self.levels = part, parts, {}
        length, run, context, value = (rows[name].to_numpy() for name in ("length", "run", "is_context", "value"))
        for k in range(RUN + 1):
            for is_context in (False, True):
                own = np.flatnonzero((length == k) & (context == is_context))
                own = own[np.argsort(run[own])]
                self.levels[k, is_context] = run[own], value[own].astype(np.float32)

    def _find(self, length: int, is_context: bool, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        runs, values = self.levels[length, is_context]
        if not len(runs):
            return np.zeros(len(asked), bool), np.zeros(len(asked))
        at = np.minimum(np.searchsorted(runs, asked), len(runs) - 1)
        return runs[at] == asked, values[at]

    def logs(self, runs: np.ndarray) -> np.ndarray:
        """log10 probability of the last character of each of this shard's runs; 0 for other shards' runs."""
        total = np.zeros(len(runs))
        left = np.flatnonzero((runs >> BITS & (1 << BITS) - 1) % self.parts == self.part)
        for length in range(RUN, 0, -1):
            own = runs[left] & (1 << BITS * length) - 1
            seen, value = self._find(length, False, own)
            total[left[seen]] += value[seen]
            left, own = left[~seen], own[~seen]
            known, value = self._find(length - 1, True, own >> BITS)
            total[left[known]] += value[known]
        total[left] -= np.log10(CHARACTERS)
        return total


def score_runs(docs: DataFrame, model: DataFrame, part_runs: int = PART_RUNS) -> DataFrame:
    """doc_id, lang, n (characters) and perplexity of every text by a stored model; null for empty texts."""
    spark = docs.sparkSession
    parts = max(1, -(-model.count() // part_runs))
    # What depends on no context's last character belongs to every shard.
    last = F.when(F.col("is_context"), F.col("run")).otherwise(F.shiftright("run", BITS)).bitwiseAND((1 << BITS) - 1)
    everywhere = F.col("length") <= F.when(F.col("is_context"), 0).otherwise(1)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", F.crc32(F.coalesce("text", F.lit(""))).alias("version"), "text")

    def scored(part: int) -> DataFrame:
        sent = spark.sparkContext.broadcast(RunModel(model.where(everywhere | (last % parts == part)).toArrow(), part, parts))

        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch, limit=4 << 20):
                    runs, bounds = character_runs(piece["text"])
                    distinct, at = np.unique(runs, return_inverse=True)
                    total = np.append(0.0, np.cumsum(sent.value.logs(distinct)[at]))
                    yield pa.RecordBatch.from_arrays([piece["doc_id"], piece["lang"], piece["version"], pa.array(np.diff(bounds)),
                                                      pa.array(total[bounds[1:]] - total[bounds[:-1]])],
                                                     names=["doc_id", "lang", "version", "n", "total"])
        return texts.mapInArrow(of, "doc_id long, lang string, version long, n long, total double")

    sums = [scored(part) for part in range(parts)]
    found = sums[0]
    if parts > 1:
        # Equal rows have equal sums in each part, so one stands for all and is repeated afterwards.
        keys = ["doc_id", "lang", "version", "n"]
        found = functools.reduce(DataFrame.union, [own.withColumn("part", F.lit(i)) for i, own in enumerate(sums)])
        found = (found.groupBy(*keys).agg(F.sum("total").alias("total"), F.count_if(F.col("part") == 0).alias("rows"))
                 .select(*keys, (F.col("total") / F.col("rows")).alias("total"), F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))))
    mean = F.when(F.col("n") > 0, F.col("total") / F.col("n"))
    return found.select("doc_id", "lang", "n", F.pow(F.lit(10.0), -mean).alias("perplexity"))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexity of every text against trusted text, and whether it is good enough to keep.

    Trusted are the documents with quality 1 and toxic 0 in ``labels`` (doc_id, quality, toxic). Returns doc_id, lang,
    perplexity (null for empty texts), threshold and kept. A threshold is the median of the trusted texts in that
    language plus a margin that shrinks with the root of the text's length and covers ``KEPT_SHARE`` of them; a language
    with too few trusted texts takes that of all. Texts without a perplexity and all texts without any trusted text
    are kept. Rows may share an id, and have its label, or have none.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "trusted")
    (labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
     .withColumn("trusted", F.crc32(F.col("doc_id").cast("string")) % HELD_OUT > 0).write.parquet(path))
    chosen = sent_if_small(spark.read.schema("doc_id long, trusted boolean").parquet(path))
    learned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen.where("trusted"), "doc_id").select("text")
    counts = learned.mapInArrow(_count_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    path = scratch_path(spark, "perplexity")
    score_runs(docs, learn_runs(counts)).write.parquet(path)
    scored = spark.read.parquet(path)

    known = scored.join(chosen, "doc_id").where("perplexity is not null")
    unseen = known.where("not trusted")
    known = (known if unseen.isEmpty() else unseen).withColumn("own", F.log10("perplexity"))
    middle = F.percentile_approx("own", F.lit(0.5), F.lit(10000))
    middles = known.where("lang is not null").groupBy("lang").agg(middle.alias("middle"))
    any_middle = F.lit(known.agg(middle).first()[0]).cast("double")
    strange = known.join(middles, "lang", "left").withColumn(
        "strange", (F.col("own") - F.coalesce("middle", any_middle)) * F.sqrt("n"))
    margin = F.percentile_approx("strange", F.lit(KEPT_SHARE), F.lit(10000))
    enough = F.count("*") >= round(1 / (1 - KEPT_SHARE))
    margins = strange.where("lang is not null").groupBy("lang").agg(F.first("middle").alias("middle"), F.when(enough, margin).alias("margin"))
    any_margin = F.lit(strange.agg(margin).first()[0]).cast("double")
    threshold = F.pow(F.lit(10.0), F.coalesce("middle", any_middle) + F.coalesce("margin", any_margin) / F.sqrt("n"))
    return scored.join(sent_if_small(margins), "lang", "left").withColumn("threshold", threshold).select(
        "doc_id", "lang", "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept"))
