"""Token ids as ORC files: integer run-length encoded stripes, row indexes and Bloom filters on document ids.

Files follow each other in ascending id order, so a reader of any id range
opens only the files and stripes whose indexes allow it, and separate readers take separate stripes.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.words import pieces
from touchline.session import scratch_path

ORC_OPTIONS = {
    "orc.create.index": "true", "orc.row.index.stride": "2000", "orc.stripe.size": str(32 << 20),
    "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "compression": "zlib",
}
CACHED_WORDS = 800_000  # of each of two generations; about 100 MB
TAILS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # an apostrophe may begin an ending such as 's


class WordEncoder:
    """Token ids of texts, as the tokenizer gives them, from remembered ids of their blank-separated parts.

    The tokenizer lower-cases, and never joins across blanks, so the ids of a text are those of its parts in turn.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.bytes_of = [i.to_bytes(4, "little") for i in range(len(self.ends_word))]
        self.tails: dict[bytes, bytes] = {}
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        # The model can read plain words directly if the steps before it leave them as they are.
        plain = [t.removesuffix("</w>").encode() for t in self.tokenizer.get_vocab() if t.endswith("</w>")]
        plain = sorted(w for w in plain if w.isalpha() and w.islower())[::20]
        self.reads_plain = self._encode_plain(plain) == self._encode_stems(plain)

    def _encode_plain(self, words: list[bytes]) -> list[bytes]:
        """Ids of words made of a-z alone."""
        tokens_of, bytes_of = self.tokenizer.model.tokenize, self.bytes_of
        return [b"".join([bytes_of[token.id] for token in tokens_of(word.decode())]) for word in words]

    def _encode_stems(self, stems: list[bytes]) -> list[bytes]:
        """Ids of words made of letters alone, encoded in long lines: such a word ends where a token ends words."""
        found = []
        for line in self.tokenizer.encode_batch_fast([b" ".join(stems[i:i + 2000]).decode() for i in range(0, len(stems), 2000)],
                                                     add_special_tokens=False):
            ids = np.array(line.ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            data = ids.tobytes()
            found += [data[a:b] for a, b in zip([0, *ends], ends)]
        return found if len(found) == len(stems) else [self._encode_one(s) for s in stems]

    def _encode_one(self, word: bytes) -> bytes:
        return np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: Iterable[bytes]) -> None:
        """Remember the ids of new words. Punctuation after letters is always encoded apart from them."""
        known, tails, tailed, plain, stems = self.known, self.tails, [], set(), set()
        for word in words:
            stem = word.rstrip(TAILS)
            if self.reads_plain and stem.isalpha():
                plain.add(stem)
            elif stem.decode().isalpha():
                stems.add(stem)
            else:
                known[word] = self._encode_one(word)
                continue
            if len(stem) < len(word):
                tailed.append((word, stem))
        for own, encode in ((plain, self._encode_plain), (stems, self._encode_stems)):
            new = list(own.difference(known))
            known.update(zip(new, encode(new)))
        for word, stem in tailed:
            tail = word[len(stem):]
            if tail not in tails:
                tails[tail] = self._encode_one(tail)
            known[word] = known[stem] + tails[tail]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        parts = [text.lower().split() for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known, self.earlier = {}, self.known  # words that are still in use move on
        new = set().union(*parts).difference(self.known)
        again = new.intersection(self.earlier)
        self.known.update(zip(again, map(self.earlier.__getitem__, again)))
        self._learn(new.difference(again))
        known = self.known
        return [b"".join([known[w] for w in own]) for own in parts]


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that words stay known from task to task."""
    return WordEncoder(tokenizer_file)


def id_lists(encoded: list[bytes]) -> pa.Array:
    """A list<int32> column from the ids' bytes."""
    offsets = np.concatenate(([0], np.cumsum([len(e) // 4 for e in encoded]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode every text, append ``end_id``, and write (doc_id, ids) in ascending doc_id order.

    A null text is an empty one: its ids are the end id alone. Rows with equal
    ids stay next to each other; rows with a null id come first.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for piece in pieces(batch):
                texts = [t or b"" for t in piece["text"].cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], id_lists([ids + end for ids in encoder.encode(texts)])], names=["doc_id", "ids"])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(of, "doc_id long, ids array<int>").write.options(**ORC_OPTIONS).orc(path))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the whole sequence: doc_id, start, n_tokens and ids_crc32.

    ``ids_crc32`` is the unsigned checksum of the ids as little-endian unsigned 32-bit integers.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            offsets = ids.offsets.to_numpy()
            values = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<u4")).cast("B")
            sums = [zlib.crc32(values[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64()), batch["file"]],
                names=["doc_id", "n_tokens", "ids_crc32", "file"])

    rows = (spark.read.schema("doc_id long, ids array<int>").orc(path)
            .select("doc_id", "ids", F.col("_metadata.file_name").alias("file"))
            .mapInArrow(of, "doc_id long, n_tokens long, ids_crc32 long, file string"))
    stored = scratch_path(spark, "token-index")
    rows.write.parquet(stored)
    rows = spark.read.parquet(stored)
    # A running sum inside each file, on top of what the files before it hold: one row a file.
    before, starts = 0, []
    for r in rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).sort("file").collect():
        starts.append((r["file"], before))
        before += r["n"]
    files = spark.createDataFrame(starts, "file string, before long")
    earlier = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
            .join(F.broadcast(files), "file")
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))
