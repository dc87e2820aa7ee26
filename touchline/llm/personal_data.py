"""Find and mask personal data: fixed forms first, then contexts learned from them.

E-mail addresses, IP addresses, payment cards and phone numbers with a fixed
form are the seeds. The last word and the last two words before a string are its
patterns. A pattern that almost only precedes known personal data also claims the
number-like or address-like strings that no fixed form covers. In the next round these
count as known wherever they follow other words, so they lead to further patterns.
A single word, such as "tel:", must also stand before such strings nearly wherever it occurs; "the" does not.

Everything is built from Spark's own functions. Regular expressions use possessive
repetition, so very long texts need neither deep recursion nor repeated scans.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import scratch_path

KINDS = ("email", "ip", "card", "phone")
# A form starts where the last match ended (\G) or where its first run of characters starts: the leftmost place.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "loose": r"(?:\G|(?<![0-9A-Za-z.@+-]))[0-9A-Za-z.+-]*+(?:@[0-9A-Za-z.-]++|(?<=[0-9])(?:[\x20().-]{0,2}+[0-9]++){2,}+)",
}
# A cheap look that spares most texts the search for positions.
HINTS = {
    "email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}",
    "phone": r"\+[0-9]", "loose": r"@[0-9A-Za-z]|[0-9](?:[\x20().-]{0,2}[0-9]){6}",
}
OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
CONTEXT = 60        # characters before a string in which its context words are sought
SUPPORT = 5         # different known strings that a pattern must precede
CONFIDENCE = 0.8    # share of personal data among all that a pattern precedes
_ID = "struct<doc:long,version:long>"  # tells rows apart that share an id; the text's checksum is its version


def _row_key(row: str = "") -> Column:
    return F.struct(F.coalesce(F.col(f"{row}doc_id").cast("long"), F.lit(-2**63)).alias("doc"),
                    F.crc32(F.coalesce(F.col(f"{row}text"), F.lit(""))).alias("version"))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(text: Column) -> Column:
    """Whether the digits of ``text`` pass the payment-card checksum."""
    places = F.reverse(_digits(text))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(places, at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(places)), F.lit(0), add) % 10 == 0


def _holds(kind: str, text: Column) -> Column:
    """What a match must also satisfy; one that fails is dropped."""
    length = F.length(_digits(text))
    return {"email": F.lit(True), "ip": text.rlike(OCTETS), "card": passes_luhn(text),
            "phone": length.between(9, 15), "loose": (length >= 7) | text.contains("@")}[kind]


def find_form(text: Column, kind: str) -> Column:
    """Matches of one form from left to right, without overlap: start, end (exclusive), text and what stands before.

    Positions count characters. Each match is taken with the text since the
    last one, so lengths add up to positions; \\G keeps the search from starting
    anywhere else.
    """
    pattern = F.lit(rf"(?s)\G(.*?)({FORMS[kind]})")
    nothing = F.lit([]).cast("array<struct<start:long,end:long,text:string,before:string>>")

    def add(state: Column, found: Column) -> Column:
        start = state["at"] + F.length(found["gap"])
        end = start + F.length(found["own"])
        span = F.struct(start.alias("start"), end.alias("end"), found["own"].alias("text"),
                        F.right(found["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    found = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(2)).alias("own"))
    spans = F.aggregate(found, F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("spans")), add)["spans"]
    return F.when(text.rlike(HINTS[kind]), F.filter(spans, lambda s: _holds(kind, s["text"]))).otherwise(nothing)


def _common_words(strings: DataFrame, docs: DataFrame) -> DataFrame:
    """Single words among the patterns that mostly precede other things than the found strings: pattern."""
    spark = docs.sparkSession
    path = scratch_path(spark, "single-words")
    (strings.where(~F.col("pattern").rlike(r"\s")).groupBy("pattern").agg(F.count("*").alias("used")).write.parquet(path))
    single = spark.read.schema("pattern string, used long").parquet(path)
    every = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("pattern")).groupBy("pattern").agg(F.count("*").alias("all"))
    return single.join(every, "pattern").where(F.col("used") < CONFIDENCE * F.col("all")).select("pattern")


def _learned_spans(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Strings without a fixed form that good patterns precede: id, kind, start, end."""
    spark = found.sparkSession
    # Words with digits are no pattern.
    contexts = F.array_distinct(F.array(*(F.lower(F.regexp_extract("span.before", form, 1))
                                          for form in (r"(\S+)\s+$", r"(\S+\s+\S+)\s*$"))))
    patterns = F.filter(contexts, lambda c: (c != "") & ~c.rlike("[0-9]"))
    seeds = functools.reduce(DataFrame.union, [
        found.select("id", F.lit(kind).alias("kind"), F.explode(kind).alias("span")) for kind in KINDS])
    overlaps = functools.reduce(lambda a, b: a | b, [
        F.exists(F.col(kind), lambda s: (s["start"] < F.col("span.end")) & (F.col("span.start") < s["end"]))
        for kind in KINDS])
    others = found.select("id", *KINDS, F.explode("loose").alias("span")).where(~overlaps)
    strings = (seeds.select("id", "kind", "span", F.explode(patterns).alias("pattern"))
               .unionByName(others.select("id", F.lit(None).cast("string").alias("kind"), "span", F.explode(patterns).alias("pattern"))))
    path = scratch_path(spark, "identifiers")
    strings.select("id", "kind", "span.start", "span.end", "span.text", "pattern").write.parquet(path)
    strings = spark.read.schema(f"id {_ID}, kind string, start long, end long, text string, pattern string").parquet(path)

    if strings.where("kind is null").isEmpty():
        return strings.select("id", "start", "end", "kind").limit(0)
    path = scratch_path(spark, "pattern-strings")
    (strings.join(_common_words(strings, docs), "pattern", "left_anti").groupBy("pattern", "text").agg(F.max("kind").alias("kind"))
     .withColumn("word", F.regexp_extract("pattern", r"(\S+)$", 1)).write.parquet(path))
    edges = spark.read.schema("pattern string, text string, kind string, word string").parquet(path)
    known, good = edges, spark.createDataFrame([], "pattern string, kind string")
    while True:
        more = (known.groupBy("pattern", "kind").agg(F.count("*").alias("n")).groupBy("pattern")
                .agg(F.max_by("kind", F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("kind"),
                     F.sum(F.when(F.col("kind").isNotNull(), F.col("n"))).alias("known"), F.sum("n").alias("all"))
                .where((F.col("known") >= SUPPORT) & (F.col("known") >= CONFIDENCE * F.col("all"))).select("pattern", "kind")
                .join(good, "pattern", "left_anti"))
        path = scratch_path(spark, "accepted-patterns")
        more.write.parquet(path)
        more = spark.read.schema("pattern string, kind string").parquet(path)
        if more.isEmpty():
            break
        good = good.union(more)  # accepted patterns stay, so the rounds come to an end
        # A string counts as known for a pattern only by patterns that end in another word, so none confirms itself.
        by = F.struct("word", "found")
        reached = (edges.where("kind is null").join(good.toDF("pattern", "found"), "pattern")
                   .groupBy("text").agg(F.min(by).alias("low"), F.max(by).alias("high")))
        other = F.when(F.col("low.word") != F.col("word"), F.col("low.found")).when(F.col("high.word") != F.col("word"), F.col("high.found"))
        known = edges.join(reached, "text", "left").select("pattern", F.coalesce("kind", other).alias("kind"))
    return (strings.where("kind is null").drop("kind").join(good, "pattern").groupBy("id", "start", "end")
            .agg(F.min("kind").alias("kind")).select("id", "kind", "start", "end"))


def _spans(docs: DataFrame) -> DataFrame:
    """The spans of each row of ``docs``, under its key: id, one array for each fixed form, and learned."""
    spark = docs.sparkSession
    path = scratch_path(spark, "personal-data")
    docs.select(_row_key().alias("id"),
                *(find_form(F.coalesce("text", F.lit("")), kind).alias(kind) for kind in FORMS)).write.parquet(path)
    found = spark.read.parquet(path)
    learned = _learned_spans(found, docs).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("learned"))
    nothing = F.lit([]).cast("array<struct<kind:string,start:long,end:long>>")
    return found.join(learned, "id", "left").select(
        "id", *(F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(kind) for kind in KINDS),
        F.coalesce("learned", nothing).alias("learned"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every text: doc_id, one array of (start, end) per fixed form, and ``learned`` (kind, start, end).

    The arrays are named email, ip, card and phone. Positions count characters
    from 0, ends are exclusive. Null and empty texts have none. Patterns are learned until no text yields
    another one. ``doc_id`` is a whole number; rows may share one or have none, each gets its own text's spans.
    """
    return _spans(docs).select(F.nullif("id.doc", F.lit(-2**63)).alias("doc_id"), *KINDS, "learned")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace every span of personal data by its kind in brackets; all columns and rows stay, n_chars follows the text."""
    def named(spans: str, kind: Column | None = None) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                     (s["kind"] if kind is None else kind).alias("kind")))

    every = F.flatten(F.array(*(named(kind, F.lit(kind)) for kind in KINDS), named("learned")))
    found = _spans(docs).select("id", F.sort_array(every).alias("spans")).where("size(spans) > 0").dropDuplicates(["id"])
    text = F.col("row.text")

    def cut(state: Column, span: Column) -> Column:
        # A span inside or across the last one only moves the place where the text goes on.
        fresh = F.concat(state["text"], F.substring(text, state["at"].cast("int") + 1, (span["start"] - state["at"]).cast("int")),
                         F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], fresh).otherwise(state["text"]).alias("text"))

    state = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")), cut)
    masked = F.concat(state["text"], F.substring(text, state["at"].cast("int") + 1, F.length(text)))
    # The documents' columns stay inside one, so none can clash with the spans'.
    joined = (docs.select(F.struct("*").alias("row")).withColumn("id", _row_key("row.")).join(found, "id", "left")
              .select("row", F.when(F.col("spans").isNull(), text).otherwise(masked).alias("masked"), F.col("spans").isNull().alias("same")))
    changed = {"text": F.col("masked"),
               "n_chars": F.when(F.col("same"), F.col("row.n_chars")).otherwise(F.length("masked").cast("long"))
               if "n_chars" in docs.columns else None}
    return joined.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))
