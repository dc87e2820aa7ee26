"""Find passages that repeat themselves word for word, such as a loop of the same sentence.

A run is a stretch of words with a smallest period: words that far apart are equal, and no
neighbouring word extends it. Every run of at least three periods is found by a dictionary of basic
factors. For each power of two, the equal stretches of that many words get one name. Where the next
place with the same name is no further than the stretch is long, its distance is the
period there, and the places of one run follow each other without a gap. So each group of neighbours with
one distance is a run, and its ends follow from the group's. Places whose stretch stands
nowhere else in the text need no longer stretches, which ends the search early in ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import Words, pieces, text_bytes

MIN_WORDS = 24
MIN_PERIODS = 3

#: Words are anything but blanks; case counts.
_BLANKS = np.frombuffer(b" \t\n\v\f\r", np.uint8)
CASED = np.arange(256, dtype=np.uint8)
CASED[0] = 255  # a byte that UTF-8 never uses
CASED[_BLANKS] = 0


def _names(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name equal keys at rising places: the places with an equal, their names, and the distance to the next equal (or 0)."""
    order = np.argsort(keys, kind="stable")
    at, repeated = at[order], _equals_last(keys[order])
    followed = np.append(repeated[1:], np.zeros(min(1, len(at)), bool))
    distance = np.zeros(len(at), np.int64)
    distance[followed] = at[repeated] - at[followed]
    name, paired = np.cumsum(~repeated), repeated | followed
    back = np.flatnonzero(paired)[np.argsort(at[paired])]
    return at[back], name[back], distance[back]


def _equals_last(sorted_keys: np.ndarray) -> np.ndarray:
    same = np.zeros(len(sorted_keys), bool)
    same[1:] = sorted_keys[1:] == sorted_keys[:-1]
    return same


def find_runs(hashes: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of at least ``min_words`` words and three periods in consecutive texts: start (in ``hashes``), length and period.

    Text i holds the words first[i]:first[i + 1]. Runs come in order of start, then period.
    """
    size = 1 << max(0, (min_words // 2).bit_length() - 1)  # a run has room for this stretch and one period
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    longest = int(np.diff(first).max(initial=0))
    n, runs = len(hashes), []
    # The first stretches are named word by word in pairs, then pairs of pairs.
    at, name, distance = _names_of_texts(hashes, text)
    width, below = 1, 0
    while len(at) and width + max(below + 1, 1) <= longest:
        if width >= size:
            near = (distance > below) & (distance <= width)
            starts, periods = at[near], distance[near]
            if len(starts):
                breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(periods) != 0))
                begin, end = np.append(0, breaks + 1), np.append(breaks, len(starts) - 1)
                period = periods[begin]
                length = starts[end] - starts[begin] + period + width
                long = length >= np.maximum(min_words, MIN_PERIODS * period)
                runs.append(np.column_stack((starts[begin], length, period))[long])
            below = width
        named = np.full(n + width, -1, np.int64)
        named[at] = name
        right = named[at + width]
        both = right >= 0
        both[both] = text[at[both]] == text[at[both] + width]
        at, name, distance = _names(name[both] * (n + 1) + right[both], at[both])
        width *= 2
    found = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
    return tuple(found[np.lexsort((found[:, 2], found[:, 0]))].T)


def _names_of_texts(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of single words, other ones in each text."""
    order = np.lexsort((hashes, text))
    name = np.zeros(len(hashes), np.int64)
    name[order] = np.cumsum(~(_equals_last(hashes[order]) & _equals_last(text[order])))
    return _names(name, np.arange(len(hashes)))


def collapse(words: Words, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray) -> pa.Array:
    """Each text's words joined by single blanks, without those that repeat the first period of a run."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, starts + periods, 1)
    np.add.at(change, starts + lengths, -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    firsts = np.searchsorted(kept, words.first)
    begin, end = words.starts[kept], words.ends[kept]
    begins_text = np.zeros(len(kept) + 1, bool)
    begins_text[firsts] = True
    begin = begin - ~begins_text[:-1]  # with the blank before it
    edges = np.zeros(len(data) + 1, np.int8)
    edges[begin] += 1
    edges[end] -= 1
    taken = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    out = np.where(CASED[data] == 0, np.uint8(32), data)[taken]
    offsets = np.append(0, np.cumsum(end - begin))[firsts]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Self-repeating passages of every text: doc_id, runs (start, length, period; in words from 0) and collapsed.

    A run has at least ``min_words`` words and three periods. Runs are sorted by start, then period. ``collapsed``
    holds the words joined by single blanks, without those that only repeat the first period of a run. Null and empty
    texts have no runs and collapse to an empty text. Each row is judged alone, so ids may repeat or be null.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = Words(piece["text"], CASED)
                starts, lengths, periods = find_runs(words.hashes, words.first, min_words)
                bounds = np.searchsorted(starts, words.first).astype(np.int32)
                text = np.searchsorted(words.first, starts, "right") - 1
                runs = pa.StructArray.from_arrays([pa.array(starts - words.first[text]), pa.array(lengths), pa.array(periods)],
                                                  names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.ListArray.from_arrays(pa.array(bounds), runs),
                     collapse(words, text_bytes(piece["text"])[0], starts, lengths, periods)],
                    names=["doc_id", "runs", "collapsed"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        of, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
