"""Periodic runs, repeated lines and collocations against brute-force versions, on small built rows with odd texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchline.llm import collocations, corpus_queries, periodic_runs, repeated_lines
from touchline.llm.words import Words

LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, version string, keep long"  # the last two clash with inner names
BLANKS = " \t\n\v\f\r"


def documents(spark, rows: list[tuple]):
    return spark.createDataFrame([(*row, "v", 7) for row in rows], DOCS)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def runs_of(words: list[str], min_words: int) -> list[tuple[int, int, int]]:
    """All maximal stretches by their definition, period by period."""
    n, taken, found = len(words), set(), []
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            # A multiple of a smaller period has the same bounds.
            if length >= max(min_words, 3 * q) and (i, length) not in taken:
                taken.add((i, length))
                found.append((i, length, q))
            i = end
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts() -> list[str | None]:
    rng = np.random.default_rng(3)
    texts: list[str | None] = [None, "", " \n ", "one", "x " * 23, "x " * 24, "x " * 25, "a b " * 11 + "a b a", "\0 é " * 30, "X x " * 40]
    for _ in range(60):
        parts = []
        for _ in range(rng.integers(1, 5)):
            loop = [f"w{k}" for k in rng.integers(0, rng.integers(1, 6), rng.integers(1, 40))]
            parts += (loop * rng.integers(1, 9))[:rng.integers(1, 300)]
        texts.append("\t".join(parts))
    return texts + [" ".join(str(k % 211) for k in range(5000)), "same " * 9000]


def test_periodic_runs_equal_brute_force(spark):
    texts = looping_texts()
    report = corpus_queries.periodic_run_report(documents(spark, [(i, t, None) for i, t in enumerate(texts)]))
    found = {r["doc_id"]: r for r in report.collect()}
    assert len(found) == len(texts)
    several = 0
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words, 24) if len(words) < 6000 else [(0, len(words), 1)]
        several += len(runs) > 1
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        row = found[i]
        assert row["n_runs"] == len(runs), text
        assert (row["start"], row["length"], row["period"]) == (best or (None,) * 3)
        assert row["exponent_milli"] == (best and 1000 * best[1] // best[2])
        assert row["runs_sha256"] == sha("".join(f"{s},{n},{p}\n" for s, n, p in runs))
        assert row["collapsed_sha256"] == sha(" ".join(w for k, w in enumerate(words) if k not in gone))
    assert several > 10


@pytest.mark.parametrize("min_words", [3, 10, 64])
def test_runs_of_other_lengths(min_words):
    for text in looping_texts()[:70]:
        words = Words(pa.array([text]), periodic_runs.CASED)
        found = np.column_stack(periodic_runs.find_runs(words.hashes, words.first, min_words)).tolist()
        assert [tuple(r) for r in found] == runs_of(re.findall(r"[^\x20\x09-\x0D]+", text or ""), min_words)


def keys_of(text: str | None) -> list[str]:
    return [line.strip(BLANKS).translate(LETTERS) for line in (text or "").split("\n")]


def lined_texts() -> list[str | None]:
    rng = np.random.default_rng(8)
    texts = ["\n".join(rng.choice([f"line {k}" for k in range(60)] + ["", " Menu", "menu\t", "É"], rng.integers(1, 12))) for _ in range(150)]
    return [None, "", "\n\n", "menu", "\r\nMENU\r\n", "rare", *texts, "menu\n" * 3000]


@pytest.mark.parametrize("min_documents, batch", [(10, 10000), (3, 7), (40, 1)])
def test_repeated_lines_equal_brute_force(spark, min_documents, batch):
    texts = lined_texts()
    docs = documents(spark, [(i, t, None) for i, t in enumerate(texts)])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # runs of equal lines cross batches
    try:
        bitmaps = repeated_lines.find_repeated_lines(docs, min_documents)
        found = {r["doc_id"]: r for r in repeated_lines.drop_lines(docs, bitmaps).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    holders = Counter(key for text in texts for key in set(keys_of(text)))
    for i, text in enumerate(texts):
        goes = [key != "" and holders[key] >= min_documents for key in keys_of(text)]
        kept = [line for line, gone in zip((text or "").split("\n"), goes) if not gone]
        assert (found[i]["n_lines"], found[i]["n_dropped"], found[i]["text"]) == (len(goes), sum(goes), "\n".join(kept))


@pytest.mark.parametrize("batch", [10000, 3])
def test_first_place_of_a_line_can_stay(spark, batch):
    texts = lined_texts()
    docs = documents(spark, [(i, t, None) for i, t in enumerate(texts)]).repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        bitmaps = repeated_lines.find_repeated_lines(docs, min_documents=2, keep_first=True)
        found = {r["doc_id"]: r["text"] for r in repeated_lines.drop_lines(docs, bitmaps).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    holders, seen = Counter(key for text in texts for key in set(keys_of(text))), set()
    for i, text in enumerate(texts):
        kept = []
        for line, key in zip((text or "").split("\n"), keys_of(text)):
            if key == "" or holders[key] < 2 or key not in seen:
                kept.append(line)
            seen.add(key)
        assert found[i] == "\n".join(kept)


def test_repeated_rows_and_missing_ids_of_lines(spark):
    docs = documents(spark, [(1, "a\nb", None)] * 5 + [(None, "a\nc", None), (None, "a\nc", None), (1, "x\na", None)])
    found = repeated_lines.drop_lines(docs, repeated_lines.find_repeated_lines(docs, min_documents=3)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == {(1, "b"): 5, (None, "c"): 2, (1, "x"): 1}
    found = repeated_lines.drop_lines(docs, repeated_lines.find_repeated_lines(docs, min_documents=4)).collect()
    assert sum(r["n_dropped"] for r in found) == 0  # equal rows are one document


def collocations_of(rows: list[tuple], min_count: int, inside_percent: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LETTERS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(" ".join(words[i:i + w]) for w in range(1, 6) for i in range(len(words) - w + 1))
    out = []
    for lang, own in counts.items():
        kept, often = [], {p: a for p, a in own.items() if a >= min_count and " " in p}
        inside = Counter()
        for phrase, a in often.items():
            words = phrase.split(" ")
            for w in range(2, len(words)):
                for i in range(len(words) - w + 1):
                    part = " ".join(words[i:i + w])
                    inside[part] = max(inside[part], a)
        for phrase, a in often.items():
            if 100 * inside[phrase] >= inside_percent * a:
                continue
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                left, right = own[" ".join(words[:k])], own[" ".join(words[k:])]
                cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            kept.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("min_count, inside_percent, top, print_bits", [(5, 100, 2000, 64), (3, 60, 20, 64), (4, 100, 2000, 6)])
def test_collocations_equal_brute_force(spark, min_count, inside_percent, top, print_bits):
    rng = np.random.default_rng(11)
    phrases = ["New York", "new york City", "as soon as possible", "é à", "the", "of", "the cat", "a\0b c", "end.", "so, well", "x\ty", "ß  \n"]
    langs = ["en", "de", "", None, "EN"]
    rows = [(i, " ".join(rng.choice(phrases, rng.integers(0, 60))), langs[rng.integers(len(langs))]) for i in range(120)]
    rows += [(500, None, "en"), (501, "", None), (502, "the the " * 3000, "en"), (None, "of the cat " * 9, "de"), (3, "as soon as", "en")]
    found = collocations.find_collocations(documents(spark, rows), min_count, 5, inside_percent, top, print_bits)
    assert sorted(tuple(r) for r in found.collect()) == collocations_of(rows, min_count, inside_percent, top)


def test_scores_beyond_64_bits_are_exact(spark):
    assert spark.range(1).select(F.expr("cast(1000 * 9000000000000 as decimal(20)) * cast(900000000000000000 as decimal(18))"
                                        " div (cast(9000000000000 as decimal(19)) * cast(9000000000001 as decimal(19)))")).first()[0] \
        == 1000 * 900000000000000000 // 9000000000001


def test_patterns_of_empty_tables(spark):
    docs = documents(spark, [])
    assert periodic_runs.find_periodic_runs(docs).count() == 0
    assert repeated_lines.drop_lines(docs, repeated_lines.find_repeated_lines(docs)).count() == 0
    assert collocations.find_collocations(docs).count() == 0
