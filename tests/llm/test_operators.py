"""Each corpus operator against a brute-force version, a library's own result or a round trip, on small built rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchline.llm import byte_bpe, decontamination, language_id, near_duplicates, personal_data, quality
from touchline.llm import sharding, token_files, vector_search
from touchline.llm.components import connected_components
from touchline.sources.writers import VersionedTable

LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(LETTERS))


def documents(spark, texts: list[str | None], langs: list[str | None] | None = None):
    rows = [(i, t, langs[i] if langs else "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def varied_texts() -> list[str | None]:
    """Random word sequences, chains of edited copies, exact copies and odd texts."""
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [" ".join(rng.choice(vocabulary, 60)) for _ in range(30)]
    for start in (0, 1, 2):
        own = texts[start].split()
        for _ in range(12):  # each copy changes the last one, so the ends of the chain are no longer alike
            own = list(own)
            own[rng.integers(60)] = "changed"
            texts.append(" ".join(own))
    return texts + [texts[5], texts[5].upper(), None, "", "  \n", "one", "One", "two words", "x " * 5000, "x " * 5000, "\0 é"]


def similar_groups(texts: list[str | None], width: int, percent: int) -> list[int]:
    sets = []
    for t in texts:
        w = words_of(t)
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("width, percent, block_bytes", [(3, 85, 24 << 20), (5, 80, 4000)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, width, percent, block_bytes):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)  # small blocks split the groups
    texts = varied_texts()
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(documents(spark, texts), width=width, percent=percent).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == similar_groups(texts, width, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_shards_are_even_and_gapless(spark):
    rng = np.random.default_rng(2)
    texts = ["é" * int(n) for n in rng.integers(0, 500, 3000)] + [None, ""]
    rows = sharding.shard_by_bytes(documents(spark, texts), 7, 64).toPandas()
    assert len(rows) == len(texts) and set(rows.shard) == set(range(7))
    loads = rows.groupby("shard")["size"].sum()
    assert loads.max() < 1.05 * loads.mean()
    assert all(sorted(own) == list(range(len(own))) for _, own in rows.groupby("shard")["slot"])
    assert dict(zip(rows.doc_id, rows.text_crc32)) == {i: zlib.crc32((t or "").encode()) for i, t in enumerate(texts)}


def test_a_rebalance_moves_few_slots_and_keeps_old_versions(spark, tmp_path):
    maps = VersionedTable(spark, str(tmp_path / "map"))
    sizes = {s: 100 for s in range(64)}
    before = {r["slot"]: r["shard"] for r in sharding.current_map(spark, maps, sizes, 4, 64).collect()}
    after = {r["slot"]: r["shard"] for r in sharding.current_map(spark, maps, sizes, 5, 64).collect()}
    moved = [s for s in before if before[s] != after[s]]
    assert {after[s] for s in moved} == {4} and len(moved) <= 13
    assert maps.head()[0] == 2


def test_search_equals_brute_force_and_skips_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    rng = np.random.default_rng(3)
    own = [[float(x) for x in v] for v in rng.normal(size=(300, 8)).round(1)]
    own[10], own[11], own[12], own[13] = own[40], None, [1.0, None] + [0.0] * 6, [float("nan")] * 8
    rows = spark.createDataFrame(list(enumerate(own)), "vec_id long, embedding array<double>")
    found = vector_search.top_k_search(rows, F.col("vec_id") % 20 == 0, k=5).toPandas()
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in enumerate(own) if i not in (11, 12, 13)}
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        got = found[found.query_id == q].sort_values("rank")
        assert list(zip(-got.score, got.vec_id)) == best


def test_blocks_below_the_kth_score_are_not_scored():
    near, far = np.full((10, 2), 9), np.full((10, 2), -9)
    ids = np.arange(10)
    query = (np.array([99]), np.array([[1, 1]]))
    assert vector_search.search_blocks(query, [(ids, near), (ids + 10, far)], 3)[3] == 1


def test_benchmark_words_equal_brute_force(spark):
    item = " ".join(f"b{i}" for i in range(14))
    benchmark = spark.createDataFrame([(1, item), (2, "Short Item"), (3, None), (None, "never found"), (1, item)], "item_id long, text string")
    texts = [f"before {item.upper()} after", " ".join(item.split()[2:12]), " ".join(item.split()[:9]), "a short, item!", None, "", "never found"]
    for part in (1_000_000, 2):  # the second cuts the benchmark into parts
        found = decontamination.find_benchmark_text(documents(spark, texts), benchmark, part_windows=part)
        assert {r["doc_id"]: (r["n_words"], list(r["hit_words"]), r["items"]) for r in found.collect()} == {
            0: (16, list(range(1, 15)), ["1"]), 1: (10, list(range(10)), ["1"]), 2: (9, [], []), 3: (3, [1, 2], ["2"]),
            4: (0, [], []), 5: (0, [], []), 6: (2, [], [])}
        # Rows with one id, or none, stay apart.
        same = spark.createDataFrame([(1, item), (1, "short item"), (None, "short item"), (None, None)], "doc_id long, text string")
        found = decontamination.find_benchmark_text(same, benchmark, part_windows=part)
        assert sorted((r["doc_id"] or 0, r["n_words"], r["items"]) for r in found.collect()) == [
            (0, 0, []), (0, 2, ["2"]), (1, 2, ["2"]), (1, 14, ["1"])]


ODD = ["", " ", "  a \n\n b", "x" * 3000, " " * 300 + "a", "don't I'LL we've 's", "ΟΔΟΣ naïve éx", "a b　c",
       "<|endoftext|> 12345 ***!", "\U0001F600 \x00\x01 \x7f", "ab" * 500, "it's|that's athe*** (x) \x1c y"]


def test_token_files_hold_the_tokenizer_s_ids(spark, tmp_path):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, *ODD, *(t for t in varied_texts() if t)]
    token_files.write_token_files(documents(spark, texts).repartition(3), str(tmp_path / "ids"), file)
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    start = 0
    for r in token_files.read_token_index(spark, str(tmp_path / "ids")).sort("doc_id").collect():
        ids = np.array([*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_transducer_equals_the_library_and_decodes(spark):
    import tiktoken
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [None, *ODD, *(t for t in varied_texts() if t)]
    for r in byte_bpe.decode_texts(byte_bpe.encode_texts(documents(spark, texts), ranks), ranks).collect():
        text = texts[r["doc_id"]] or ""
        assert list(r["ids"]) == library.encode_ordinary(text) and r["text"] == text
    tokens = {rank: token for token, rank in ranks.items()}
    assert "".join(byte_bpe.stream_text(library.encode_ordinary("é \U0001F600 日本"), tokens)) == "é \U0001F600 日本"


def test_languages_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.where(held_out), model).join(docs, "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark, ["der die das und", "the of and", None, "", "12 !?", "日本"], ["de", "en", None, "en", "en", "en"])
    for model in (language_id.learn_languages(docs), None):
        found = {r["doc_id"]: r for r in language_id.identify_languages(docs, model).collect()}
        assert [found[i]["lang_pred"] for i in (2, 3, 4)] == ["und"] * 3 and found[2]["score"] == 0
    code = language_id.codewords(9)
    assert min((code[a] != code[b]).sum() for a in range(9) for b in range(a)) >= 4


def test_quality_keeps_trusted_texts_and_drops_noise(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    found = quality.judge_quality(docs, labels).join(labels, "doc_id").toPandas()
    trusted = (found.quality == 1) & (found.toxic == 0)
    assert found[trusted].kept.mean() > 0.97 and found[found.quality == 0].kept.mean() < 0.3
    assert quality.judge_quality(documents(spark, [None, "", "ab", "abc"]), labels.limit(0)).where("kept").count() == 4
    runs, bounds = quality.character_runs(pa.array(["abcdé", None, "ab", "Abc", "日"]))
    assert bounds.tolist() == [0, 5, 5, 7, 10, 13] and runs[2] == runs[9] and len(set(runs.tolist())) == 8


def chances_of(texts: list[str], asked: list[tuple]) -> dict[tuple, float]:
    """Interpolated modified Kneser-Ney of five characters, by its definition."""
    def cut(text):
        padded = [""] * (quality.RUN - 1) + list(text)
        return [tuple(padded[i:i + quality.RUN]) for i in range(len(text))]
    level = Counter(run for t in texts for run in cut(t))
    levels = [level]
    while len(next(iter(level))) > 1:
        level = Counter(run[1:] for run in level)
        levels.insert(0, level)

    def chance(run):
        if not run:
            return 1 / quality.CHARACTERS
        counts = levels[len(run) - 1]
        n1, n2, n3, n4 = (max(1, sum(n == k for n in counts.values())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        d = [0] + [min(max(0.1, v), k) for v, k in ((1 - 2 * y * n2 / n1, 1), (2 - 3 * y * n3 / n2, 2), (3 - 4 * y * n4 / n3, 3))]
        follows = [n for other, n in counts.items() if other[:-1] == run[:-1]]
        if not follows:
            return chance(run[1:])
        left = sum(d[min(n, 3)] for n in follows)
        n = counts.get(run, 0)
        return (n - d[min(n, 3)] + left * chance(run[1:])) / sum(follows)
    return {run: chance(run) for t in asked for run in cut(t)}, [cut(t) for t in asked]


@pytest.mark.parametrize("part_runs", [10**6, 150])
def test_perplexity_equals_brute_force(spark, part_runs):
    rng = np.random.default_rng(9)
    texts = ["".join(rng.choice(list("abcdé "), rng.integers(1, 40))) for _ in range(60)]
    asked = texts[:20] + ["abcxyz", "zz", "éé a", ""] + texts[:2]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = table.mapInArrow(quality._count_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    docs = spark.createDataFrame([(i % 24, t, "en") for i, t in enumerate(asked)] + [(None, None, None)], "doc_id long, text string, lang string")
    found = quality.score_runs(docs, quality.learn_runs(counts), part_runs).collect()
    assert len(found) == len(asked) + 1
    chances, runs = chances_of(texts, asked)
    expected = {i: 10 ** -np.mean([np.log10(chances[r]) for r in own]) if own else None for i, own in enumerate(runs[:24])}
    assert Counter(r["doc_id"] for r in found) == Counter([i % 24 for i in range(len(asked))] + [None])
    for r in found:
        wanted = expected.get(r["doc_id"])
        assert r["perplexity"] == (wanted and pytest.approx(wanted, rel=1e-4))


def test_quality_rejects_toxic_words_in_normal_text(spark):
    # Sentences and insults made up for this test.
    rng = np.random.default_rng(4)
    words = ["the", "river", "garden", "walks", "under", "morning", "light", "and", "brings", "water", "to", "every", "house"]
    texts = [" ".join(rng.choice(words, 150)) for _ in range(400)]
    for i in range(0, 400, 10):
        own = texts[i].split()
        own[20], own[70], own[120] = "idiot", "moron", "worthless"
        texts[i] = " ".join(own)
    labels = spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(0, 400) if i % 4], "doc_id long, quality int, toxic int")
    found = quality.judge_quality(documents(spark, texts), labels).toPandas().set_index("doc_id").kept
    toxic = found.index % 10 == 0
    assert not found[toxic].any() and found[~toxic].mean() > 0.95


FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "card":
        doubled = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits[::-1]))
        return 13 <= len(digits) <= 19 and doubled % 10 == 0
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_equals_brute_force(spark):
    # Addresses and numbers made up for this test.
    texts = ["x@y.z.w..a@b.c", "a@b.c.._x@y.z", "1.2.3.4.5.6.7.8 999.1.1.1", "+1 (555) 123-4567. +123", "\U0001F600 a@b.cc 1.2.3.4",
             "4111 1111 1111 1111", "0 4111 1111 1111 1111", "4111-1111-1111-1111- 4111  1111", "1" * 40, "5" * 3000, "a" * 3000 + "@b.c", None, "",
             "10.0.0.1 0.0.0.0, 127.0.0.1 192.168.0.10 000.00.1.0255 1.2.3.256 1.2.3.00300 00010.1.1.1"]
    for r in personal_data.find_personal_data(documents(spark, texts)).collect():
        for kind, form in FORMS.items():
            expected = [m.span() for m in re.finditer(form, texts[r["doc_id"]] or "") if holds(kind, m.group())]
            assert [tuple(s) for s in r[kind]] == expected, (kind, r["doc_id"])


def test_contexts_discover_unseen_numbers_and_masking(spark):
    # Phone numbers made up for this test; the last one lacks the fixed form.
    texts = [f"please call me at +1 555 010 {i:04d} today" for i in range(40)] + ["please call me at 555 010 7777 today", "it is 555 010 7777 long", None]
    docs = documents(spark, texts)
    found = {r["doc_id"]: r["learned"] for r in personal_data.find_personal_data(docs).collect()}
    assert [s["kind"] for s in found[40]] == ["phone"] and not found[41]
    masked = {r["doc_id"]: r for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0]["text"] == masked[40]["text"] == "please call me at [phone] today"
    assert masked[0]["n_chars"] == len(masked[0]["text"]) and masked[41]["text"] == texts[41] and masked[42]["text"] is None


def test_masking_keeps_repeated_rows_and_clashing_columns(spark):
    # Addresses made up for this test.
    rows = [(1, "to a@b.cc", 5, "x"), (1, "to a@b.cc", 5, "y"), (1, "10.0.0.1 up", 6, "z"), (None, "a@b.cc", 7, None), (2, None, None, "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id long, _text string").withColumn("spans", F.lit(3)).withColumn("id", F.lit(4))
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert Counter(map(tuple, masked.collect())) == Counter([
        (1, "to [email]", 5, "x", 3, 4), (1, "to [email]", 5, "y", 3, 4), (1, "[ip] up", 6, "z", 3, 4), (None, "[email]", 7, None, 3, 4),
        (2, None, None, "v", 3, 4)])


def test_discovered_numbers_lead_to_further_contexts(spark):
    # Phone numbers made up for this test. Only "tel:" precedes the fixed form, after varying words.
    texts = [f"w{chr(97 + i)} tel: +1 555 010 {i:04d} today" for i in range(26)]
    texts += [f"x{chr(97 + i)} tel: 555 010 {i:04d} today" for i in range(5)]
    texts += [f"reach us under 555 010 {i:04d} today" for i in range(5)] + ["reach us under 555 010 7777 today", "it is 555 010 8888 long"]
    texts += [f"y{chr(97 + i)} the +1 555 020 {i:04d} of the day and the night" for i in range(26)] + ["the 555 020 9999 of the day"]
    found = [r["learned"] for r in personal_data.find_personal_data(documents(spark, texts)).sort("doc_id").collect()]
    assert [[s["kind"] for s in own] for own in found] == [[]] * 26 + [["phone"]] * 11 + [[]] * 28


def test_pipeline_keeps_one_of_each_group(spark, sf0001):
    import corpus_pipeline
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns, name
    found = corpus_pipeline.run(spark, sf0001)
    assert 0.7 * docs.count() < found.count() <= docs.count()
