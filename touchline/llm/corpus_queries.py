"""The operators of this package applied to the landed corpus tables, one function a job.

Each takes the session and the folder with ``documents``, ``benchmark``,
``embeddings`` and ``labels``, works on the whole table and returns one row per
document (or per query and rank for the vector search). Texts and spans are
reported as checksums where that is enough to compare runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import byte_bpe, collocations, decontamination, language_id, near_duplicates, periodic_runs, personal_data
from touchline.llm import quality, repeated_lines, sharding, token_files, vector_search, word_model
from touchline.session import scratch_path

SHARDS = 40
SHINGLE_WORDS, SIMILAR_PERCENT = 3, 85


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int) -> Column:
    """Every ``parts``-th document by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), width=SHINGLE_WORDS, percent=SIMILAR_PERCENT)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes, and each document's place in its shard."""
    placed = sharding.shard_by_bytes(table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best matches of every twentieth embedding among all others."""
    return vector_search.top_k_search(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and from which items."""
    found = decontamination.find_benchmark_text(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    hits = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def token_index(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's token ids as ORC files and list, from these files, where each document's ids lie."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizers))
    return token_files.read_token_index(spark, path)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model of the labelled ones outside every fifth."""
    docs = table(spark, data_dir, "documents")
    model = language_id.learn_languages(docs.where(~_held_out(5)))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", _held_out(5).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document, by a word model of those outside every tenth."""
    docs = table(spark, data_dir, "documents")
    scored = word_model.score_texts(docs, *word_model.learn_words(docs.where(~_held_out(10))))
    return scored.select("doc_id", _held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def byte_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level token ids of every document and the text they decode to, as checksums."""
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers), "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    decoded = byte_bpe.decode_texts(byte_bpe.encode_texts(table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document against trusted text, and whether it stays."""
    return quality.judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    kinds = personal_data.KINDS

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
            ":", F.element_at(F.array(*map(F.lit, kinds)), s["kind"]), s["start"], s["end"])), ",")

    def numbered(spans: str, kind: Column | None = None) -> Column:
        place = F.create_map(*(x for k, name in enumerate(kinds, 1) for x in (F.lit(name), F.lit(k))))
        return F.transform(spans, lambda s: F.struct((place[s["kind"]] if kind is None else kind).alias("kind"),
                                                     s["start"].alias("start"), s["end"].alias("end")))
    base = F.flatten(F.array(*(numbered(name, F.lit(k)) for k, name in enumerate(kinds, 1))))
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in kinds),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.concat(base, numbered("learned"))).alias("spans"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Self-repeating passages of every document: their number, the one with most periods, and checksums of all and of the rest."""
    def better(best: Column, run: Column) -> Column:
        # Runs come by start and period, so the first one stays on ties. Whole numbers keep the comparison exact.
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    found = periodic_runs.find_periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    nothing = F.lit(None).cast("struct<start:long,length:long,period:long>")
    return (found.withColumn("best", F.aggregate("runs", nothing, better))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten documents share, as a checksum."""
    docs = table(spark, data_dir, "documents")
    kept = repeated_lines.drop_lines(docs, repeated_lines.find_repeated_lines(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand phrases of each language whose words most belong together."""
    return collocations.find_collocations(table(spark, data_dir, "documents"))
