"""Find the phrases of each language whose words belong together.

Each n-gram is named by a Rabin-Karp fingerprint, cut out of prefix polynomials over the word hashes
of a whole block of texts. Fingerprints are counted in blocks, then in a shuffle, together
with a document that holds the phrase. A phrase can only be frequent if both phrases that are one word
shorter are, so each scan counts only the n-grams that pass a filter of the last scan's
result. Only frequent phrases are written out as text, read from their documents. A second hash, of
other polynomials, keeps phrases with equal fingerprints apart, and the text must give both again.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.sizes import SENT_ROWS, sent_if_small
from touchline.llm.words import Words, byte_classes, mix, pieces, text_bytes
from touchline.session import scratch_path

MIN_COUNT = 100
MAX_WORDS = 5
INSIDE_PERCENT = 100  # of a phrase's occurrences inside one longer phrase that make it a mere part of that
TOP = 2000
NO_LANGUAGE = "und"
FILTER_BITS = 28      # the filter's numbers have at most so many bits, so it takes 32 MB at most
BLOCK_BYTES = 4 << 20

_BREAKS = ".,;:!?\n\v\f\r"
_PHRASE_WORDS = byte_classes(" \t" + _BREAKS)
_IS_BREAK = np.isin(np.arange(256), np.frombuffer(_BREAKS.encode(), np.uint8))
_PLAIN = bytes([32, *range(1, 255), 0])  # blanks between words, and NUL characters as they were
_BASES = (0xD1342543DE82EF95, 0xA0761D6478BD642F)
_COUNTS = "print long, proof int, n long, doc long"


def _polynomial(hashes: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of hashes times rising powers, and the falling powers that bring a sum back to its start."""
    def powers(b: int) -> np.ndarray:
        own = np.full(len(hashes) + 1, b, np.uint64)
        own[0] = 1
        return np.cumprod(own, dtype=np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(base)[:-1], dtype=np.uint64, out=sums[1:])
    return sums, powers(pow(base, -1, 2**64))


class NGrams:
    """The n-grams of a block of texts. None crosses a text's end or a punctuation mark."""

    def __init__(self, texts: pa.Array, langs: pa.Array, print_bits: int = 64):
        self.words, self.drop = Words(texts, _PHRASE_WORDS), np.uint64(64 - print_bits)
        self.text = np.repeat(np.arange(len(texts)), self.words.counts)
        breaks = np.append(0, np.cumsum(_IS_BREAK[text_bytes(texts)[0]]))[self.words.starts]
        last = np.append((np.diff(self.text) != 0) | (np.diff(breaks) != 0), True)[:len(self.text)]
        # How many words are left in the piece from each word on.
        ends = np.flatnonzero(last) + 1
        self.room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(last))
        codes = langs.dictionary_encode()
        names = [hashlib.blake2b(name.encode(), digest_size=8).digest() for name in codes.dictionary.to_pylist()]
        self.lang = np.frombuffer(b"".join(names), np.uint64)[codes.indices.to_numpy()][self.text]
        self.sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _hashes(self, which: int, width: int, at: np.ndarray) -> np.ndarray:
        if width == 0:
            return mix(self.lang[at])
        if which not in self.sums:
            self.sums[which] = _polynomial(self.words.hashes, _BASES[which])
        sums, back = self.sums[which]
        return mix((sums[at + width] - sums[at]) * back[at] + self.lang[at] * np.uint64(2 * width + 1))

    def prints(self, width: int, at: np.ndarray) -> np.ndarray:
        """Fingerprints of the ``width`` words from each place on. The empty phrase has one for each language."""
        return self._hashes(0, width, at) >> self.drop

    def proofs(self, width: int, at: np.ndarray) -> np.ndarray:
        return (self._hashes(1, width, at) >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def phrase(self, width: int, at: int) -> str:
        return self.words.words(at, at + width).translate(_PLAIN).decode()


class PrintFilter:
    """A set of fingerprints as bits: never misses a member, but lets some others pass."""

    def __init__(self, stored: DataFrame):
        own_bits = min(FILTER_BITS, max(16, (16 * stored.count()).bit_length()))
        self.shift = np.uint64(64 - own_bits)
        rows = (stored.select(F.shiftrightunsigned("print", 64 - own_bits).alias("slot"))
                .selectExpr("shiftright(slot, 6) at", "shiftleft(1L, cast(slot % 64 as int)) bit")
                .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
        self.bits = np.zeros(1 << own_bits - 6, np.uint64)
        self.bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def passes(self, prints: np.ndarray) -> np.ndarray:
        slots = prints >> self.shift
        return (self.bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _places(grams: NGrams, width: int, shorter: PrintFilter | None) -> np.ndarray:
    """Where phrases of ``width`` words stand that can be frequent: both their shorter parts are."""
    if shorter is None:
        return np.flatnonzero(grams.room >= width)
    at = np.flatnonzero(grams.room >= width - 1)
    frequent = np.zeros(len(grams.room) + 1, bool)
    frequent[at] = shorter.passes(grams.prints(width - 1, at))
    return np.flatnonzero((grams.room >= width) & frequent[:-1] & frequent[1:])


def _frequent_prints(texts: DataFrame, width: int, shorter: DataFrame | None, min_count: int, print_bits: int) -> DataFrame:
    """Fingerprints of all phrases of ``width`` words with ``min_count`` occurrences, stored: print, proof, n, doc."""
    spark = texts.sparkSession
    sent = None if shorter is None else spark.sparkContext.broadcast(PrintFilter(shorter))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, limit=BLOCK_BYTES):
                grams = NGrams(piece["text"], piece["lang"], print_bits)
                at = _places(grams, width, sent and sent.value)
                prints, proofs = grams.prints(width, at), grams.proofs(width, at)
                order = np.lexsort((proofs, prints)) if print_bits < 64 else np.argsort(prints)
                prints, proofs = prints[order], proofs[order]
                begin = np.flatnonzero(np.append(True, (np.diff(prints) != 0) | (np.diff(proofs) != 0))[:len(prints)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints[begin].view(np.int64)), pa.array(proofs[begin]),
                     pa.array(np.diff(np.append(begin, len(prints)))), piece["doc"].take(pa.array(grams.text[at[order[begin]]]))],
                    names=["print", "proof", "n", "doc"])

    path = scratch_path(spark, f"phrases-of-{width}")
    (texts.mapInArrow(of, _COUNTS).groupBy("print", "proof").agg(F.sum("n").alias("n"), F.min("doc").alias("doc"))
     .where(F.col("n") >= min_count).write.parquet(path))
    return spark.read.schema(_COUNTS).parquet(path)


def _read_phrases(batches: Iterator[pa.RecordBatch], print_bits: int) -> Iterator[pa.RecordBatch]:
    """The phrases behind the fingerprints that each document was named for."""
    for batch in batches:
        for piece in pieces(batch):
            grams, out = NGrams(piece["text"], piece["lang"], print_bits), []
            for row, (lang, wanted) in enumerate(zip(piece["lang"].to_pylist(), piece["wanted"])):
                wanted = {name: wanted.values.field(name).to_numpy(zero_copy_only=False) for name in ("words", "print", "proof", "n")}
                own = np.arange(*grams.words.first[row:row + 2])
                for width in np.unique(wanted["words"]).tolist():
                    at = own[grams.room[own] >= width]
                    keys = mix(grams.prints(width, at)) + grams.proofs(width, at).astype(np.uint64)
                    at, keys = at[order := np.argsort(keys)], keys[order]
                    mine = wanted["words"] == width
                    asked = mix(wanted["print"][mine].view(np.uint64)) + wanted["proof"][mine].astype(np.uint64)
                    place = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
                    out += [(lang, grams.phrase(width, at[p]), width, n) for p, key, n in
                            zip(place.tolist(), asked, wanted["n"][mine].tolist()) if p >= 0 and keys[p] == key]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int32(), pa.int64()))],
                names=["lang", "phrase", "words", "n"])


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, print_bits: int = 64) -> DataFrame:
    """Every phrase of up to ``max_words`` words with at least ``min_count`` occurrences in its language.

    Returns the stored table lang, phrase, words and n. Words are joined by single blanks, A-Z in lower case. The empty
    phrase counts all words of a language. Blanks part words; ``.,;:!?`` and line ends also part phrases.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc"), "text",
                        F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    levels = []
    for width in range(max_words + 1):
        levels.append(_frequent_prints(texts, width, levels[-1] if width > 1 else None, min_count, print_bits))
    every = functools.reduce(DataFrame.union, [level.select("doc", F.struct(
        F.lit(width).alias("words"), "print", "proof", "n").alias("own")) for width, level in enumerate(levels)])
    path = scratch_path(spark, "phrase-places")
    every.groupBy("doc").agg(F.collect_list("own").alias("wanted")).write.parquet(path)
    wanted = spark.read.parquet(path)
    if (wanted.agg(F.sum(F.size("wanted"))).first()[0] or 0) <= SENT_ROWS:
        wanted = F.broadcast(wanted)
    path = scratch_path(spark, "phrases")
    schema = "lang string, phrase string, words int, n long"
    # Rows that repeat a document give the same phrases again.
    (texts.join(wanted, "doc").mapInArrow(lambda batches: _read_phrases(batches, print_bits), schema)
     .dropDuplicates(["lang", "phrase"]).write.parquet(path))
    return spark.read.schema(schema).parquet(path)


def find_collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                      inside_percent: int = INSIDE_PERCENT, top: int = TOP, print_bits: int = 64) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than by chance.

    A phrase of two words or more with a occurrences is cut after k words into parts with l and r occurrences. With n words
    in the language, the cut scores floor(1000 * a * n / (l * r)); the lowest score counts, the smallest k on ties.
    Phrases that lie in a longer frequent phrase in at least ``inside_percent`` of their occurrences are left out.
    Returns lang, rank, phrase, a, l, r, n and score, by score, a (both falling) and phrase. A null language is "und";
    null and empty texts have no words. Fewer ``print_bits`` make more fingerprints equal, and results stay the same.
    """
    found = frequent_phrases(docs, min_count, max_words, print_bits)
    phrases = found.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"))
    totals = sent_if_small(found.where("words = 0").select("lang", F.col("n").alias("all_words")))
    counts = found.where("words between 1 and " + str(max_words - 1))
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("tail", F.expr("substr(phrase, length(head) + 2)"))
            .join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
            .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
            .join(totals, "lang"))
    score = F.expr("cast(1000 * a as decimal(20)) * cast(all_words as decimal(18)) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    weakest = (cuts.groupBy("lang", "phrase", "a", F.col("all_words").alias("n"))
               .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    # A phrase inside one that is several words longer lies as often in one that is a single word longer.
    parts = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substr(phrase, locate(' ', phrase) + 1)"))
    longer = (phrases.where("words >= 3").select("lang", F.explode(parts).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("inside")))
    kept = (weakest.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("inside") < inside_percent * F.col("a"), F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
