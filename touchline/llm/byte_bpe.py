"""Byte-level BPE: encoding by a lazily determinised finite-state transducer, and streaming decoding.

Merge rules are compiled into a transducer whose states are tokens. From the last token that left, it
reads ahead as far as some token goes on, and emits the longest one that the rules allow next to it. Which
tokens a state allows is worked out when text first needs it, and kept. Where no token fits, the last
one is taken back and a shorter one tried; no place is tried twice.

Why it is right: a token sequence is the one that the merge rules give exactly if the rules leave every
two neighbours as they are. So each beginning of a text has one sequence at most, whichever way leads there.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.token_files import id_lists
from touchline.llm.words import pieces

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Parts of text that a task remembers, in each of four stores; its other stores follow from it. This many take 150 MB
# in all. Fewer take less memory and more time.
KEPT_PARTS = 200_000
KEPT_LENGTH = 40
AHEAD = 5
NEVER = 1 << 60  # a rank that no rule has


def parse_ranks(file_bytes: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids, from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file_bytes.splitlines()) if token}


class Transducer:
    """Turns the bytes of one piece of text into token ids."""

    def __init__(self, ranks: dict[bytes, int], kept_parts: int = KEPT_PARTS):
        self.ranks, self.kept_moves, self.kept_edges = ranks, 100_000 + kept_parts, 10_000
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Every beginning of a token: its rank, or -1 where it is no token itself.
        self.begun = {token[:n]: -1 for token in ranks for n in range(1, len(token))} | ranks
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.moves: dict[int, bool] = {}
        self.ahead: dict[bytes, int] = {}
        self.edges: dict[int, list[tuple[bytes, int]]] = {}
        self.cut: dict[int, int] = {}

    def merge(self, data: bytes, before: int = NEVER) -> list[int]:
        """Apply the merge rules with ranks under ``before`` directly, always the one of lowest rank first."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= before:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens that the rules join into ``token``; None for a single byte."""
        if token not in self.halves:
            parts = self.merge(self.tokens[token], self.ranks[self.tokens[token]])
            self.halves[token] = tuple(parts) if len(parts) == 2 else None
        return self.halves[token]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at one end of ``token`` while it is built: bytes, and the rank of the rule that ends it."""
        edge, until = [], NEVER
        while True:
            edge.append((self.tokens[token], until))
            halves = self._parts(token)
            if halves is None:
                return edge
            until, token = token, halves[side]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether no rule joins anything across the border of two tokens before both are complete.

        Of two equal rules, the left one applies first.
        """
        rank_of = self.ranks.get
        if len(self.edges) > self.kept_edges:
            self.edges.clear()
        for token, side in ((left, 1), (right, 0)):
            if token << 1 | side not in self.edges:
                self.edges[token << 1 | side] = self._edge(token, side)
        for a, a_until in self.edges[left << 1 | 1]:
            for b, b_until in self.edges[right << 1]:
                rank = rank_of(a + b)
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def shorter(self, token: int) -> int:
        """The longest token that another one begins with; -1 if there is none."""
        if token not in self.cut:
            own = self.tokens[token]
            self.cut[token] = next((self.ranks[own[:n]] for n in range(len(own) - 1, 0, -1) if own[:n] in self.ranks), -1)
        return self.cut[token]

    def _longest(self, piece: bytes, at: int) -> int:
        """The longest token from a place on. What the next few bytes allow is remembered."""
        near = piece[at:at + AHEAD]
        found = self.ahead.get(near)
        if found is not None:
            return found
        best, n, begun = -1, 1, self.begun
        while at + n <= len(piece) and (rank := begun.get(piece[at:at + n])) is not None:
            if rank >= 0:
                best = rank
            n += 1
        if n <= AHEAD:  # further bytes don't matter
            self.ahead[near] = best
        return best

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        moves, lengths, end = self.moves, self.lengths, len(piece)
        if len(moves) + len(self.ahead) > self.kept_moves:
            moves.clear()
            self.ahead.clear()
        token = self._longest(piece, 0)
        out, at, last, stuck = [token], lengths[token], token, set()
        while at < end:
            token = self._longest(piece, at)
            while True:
                if token < 0:  # nothing fits here, so the token before must be shorter
                    stuck.add(at)
                    token = out.pop()
                    at -= lengths[token]
                    last = out[-1] if out else -1
                elif not stuck or at + lengths[token] not in stuck:
                    allowed = last < 0 or moves.get(last << 32 | token)
                    if allowed is None:
                        allowed = moves[last << 32 | token] = self._may_follow(last, token)
                    if allowed:
                        break
                token = self.shorter(token)
            out.append(token)
            at += lengths[token]
            last = token
        return out


class Recent:
    """Ids of texts that were met lately. When one generation is full, those still in use move on to the next."""

    def __init__(self, kept_parts: int):
        self.kept_parts = kept_parts
        self.now: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def keep(self, text: str, ids: bytes) -> bytes:
        if len(text) <= KEPT_LENGTH:
            if len(self.now) > self.kept_parts:
                self.now, self.before = {}, self.now
            self.now[text] = ids
        return ids


class Encoder:
    """Token ids of whole texts: each match of the split pattern goes through the transducer on its own.

    A blank starts a match whatever stands before it, unless more white space
    is next to it. So the ids of a text without such runs are those of its
    blank-separated parts, which are remembered.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT, kept_parts: int = KEPT_PARTS):
        import regex
        self.split = regex.compile(split)
        self.run = regex.compile(r"\s\s")
        self.transducer = Transducer(ranks, kept_parts)
        self.matches, self.parts = Recent(kept_parts), Recent(kept_parts)

    def _matches(self, text: str) -> bytes:
        get = self.matches.now.get
        return b"".join([get(p) or self._match(p) for p in self.split.findall(text)])

    def _match(self, piece: str) -> bytes:
        ids = self.matches.before.get(piece) or self._encode(piece)
        return self.matches.keep(piece, ids)

    def _encode(self, piece: str) -> bytes:
        return array("I", self.transducer.encode(piece.encode())).tobytes()

    def _part(self, part: str) -> bytes:
        """Ids of a part with the blank before it. Letters are a single match with it."""
        ids = self.parts.before.get(part) or (self._encode if part.isalpha() else self._matches)(" " + part)
        return self.parts.keep(part, ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        if self.run.search(text):
            return self._matches(text)
        first, *rest = text.split(" ")
        get = self.parts.now.get
        return self._matches(first) + b"".join([get(p) or self._part(p) for p in rest])


def stream_text(ids: Iterable[int], tokens: dict[int, bytes]) -> Iterator[str]:
    """Decode ids as they arrive. Characters whose bytes span tokens leave when complete; broken ones become U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for i in ids:
        if text := machine.decode(tokens[i]):
            yield text
    if text := machine.decode(b"", True):
        yield text


class TokenBytes:
    """The bytes of all tokens in one array, from which any sequence is gathered at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.lengths = np.zeros(max(ranks.values(), default=-1) + 2, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.data[shift + np.arange(len(shift))].tobytes()


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], split: str = SPLIT, id_col: str = "doc_id",
                 text_col: str = "text", kept_parts: int = KEPT_PARTS) -> DataFrame:
    """Token ids of every text: ``id_col`` and ids. Null and empty texts have no ids; rows stay as many as they were.

    Each task remembers the ids of ``kept_parts`` recent parts of text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(sent.value, split, kept_parts)
        for batch in batches:
            for piece in pieces(batch):
                ids = [encoder.encode(t) if t else b"" for t in piece["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([piece["id"], id_lists(ids)], names=["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(of, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col))


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id") -> DataFrame:
    """The texts behind ids: the columns of ``encoded`` (``id_col`` and ids) and text. No ids give an empty text."""
    sent = encoded.sparkSession.sparkContext.broadcast(TokenBytes(ranks))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, values = batch["ids"].offsets.to_numpy(), batch["ids"].values.to_numpy(zero_copy_only=False)
            # A finished document needs no streaming: its bytes are decoded by the same machine at once.
            texts = [codecs.getincrementaldecoder("utf-8")("replace").decode(sent.value.join(values[a:b]), True)
                     for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["ids"], pa.array(texts, pa.string())],
                                             names=["id", "ids", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return (encoded.select(F.col(id_col).alias("id"), "ids")
            .mapInArrow(of, f"id {kind}, ids array<int>, text string").withColumnRenamed("id", id_col))
