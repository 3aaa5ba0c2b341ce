"""Personal data: patterns first, then terms that give a protected value away.

Email and IP addresses, card and phone numbers are found by pattern. A word
that stands near such a value also reveals it when the corpus shows the word
mostly together with that value: knowing the word then discloses most of the
value's information. Those words are masked too, wherever they occur.

Null text counts as empty. Spans are in code points, end exclusive. Copies of a
text count once as evidence, so a value that is only copied discloses nothing
new. Only built-in expressions are used; no text leaves its row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.llm.storage import read_table, stored

KINDS = ["email", "ip", "card", "phone"]
# Possessive quantifiers and the look-behind keep the search linear on very long runs. \G admits a
# match that starts where the one before it ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a pattern cannot match.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
WORD = r"[\p{L}\p{N}_]{4,}+"
CONTEXT = 48
SPAN = "struct<start:int,end:int,value:string>"


def spans(text: Column, pattern: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """All matches of ``pattern`` with their places, or those that are ``wanted``, by cutting the text at the matches.

    The text is the gaps between matches plus the matches, so running lengths give the places.
    """
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        more = F.array_append(state["found"], F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("value")))
        if wanted:
            more = F.when(wanted(pair["hit"]), more).otherwise(state["found"])
        return F.struct(end.alias("at"), more.alias("found"))

    return F.when(F.regexp_like(text, F.lit(pattern)),
                  F.aggregate(F.filter(pairs, lambda p: p["hit"].isNotNull()), empty, step, lambda s: s["found"])
                  ).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double."""
    def weight(d: Column, i: Column) -> Column:
        n = F.ascii(d) - 48
        return F.when(i % 2 == 0, n).otherwise(2 * n - F.when(n > 4, 9).otherwise(0))

    digits = F.split(F.reverse(_digits(value)), "")
    return F.aggregate(F.transform(F.filter(digits, lambda d: d != ""), weight), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid_spans(kind: str, text: Column) -> Column:
    return F.filter(spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.regexp_like(value, F.lit(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(16, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def find_values(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and one array of spans for each kind of personal data."""
    text = F.col("text")
    out = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast(f"array<{SPAN}>")
    return out.select("doc_id", "text", *[
        F.when(F.contains(text, F.lit(NEEDS[k])) if k in NEEDS else F.lit(True),
               _valid_spans(k, text)).otherwise(none).alias(k)
        for k in KINDS])


def _nearby_words(found: DataFrame) -> DataFrame:
    """``value``, ``source``, ``context``, ``term``: words close to each value, with hashes of the text and the part around."""
    each = found.select("text", F.xxhash64("text").alias("source"), F.explode(F.concat(*KINDS)).alias("s"))
    first = F.greatest(F.col("s.start") - CONTEXT, F.lit(0))
    cut = each.select("source", F.col("s.value").alias("value"), F.col("s.start").alias("from"),
                      F.col("s.end").alias("to"), first.alias("first"),
                      F.substring("text", first + 1, F.col("s.end") + CONTEXT - first).alias("context"))
    words = cut.select("source", "value", "from", "to", "first", "context",
                       F.explode(spans(F.col("context"), WORD)).alias("w"))
    start, end = F.col("first") + F.col("w.start"), F.col("first") + F.col("w.end")
    whole = ((F.col("w.start") > 0) | (F.col("first") == 0)) & (F.col("w.end") < F.length("context"))
    return (words.where(whole & ((end <= F.col("from")) | (start >= F.col("to"))))
            .select("value", "source", F.xxhash64("context").alias("context"), F.lower("w.value").alias("term")))


def _different_words() -> Column:
    """The words of ``text`` in lower case, each once."""
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    return F.array_distinct(F.transform(words, F.lower))


def revealing_terms(docs: DataFrame, near: DataFrame, min_contexts: int = 3, disclosure: float = 0.5) -> DataFrame:
    """``value``, ``term`` pairs where the term gives the value away.

    P(value | term) is estimated from the different texts: those with both, or the different
    contexts with both if these are more, over all with the term. Its logarithm is the pointwise mutual information less
    the value's own information, so the threshold asks how much of the value is disclosed.
    """
    together = (near.groupBy("value", "term").agg(F.countDistinct("context").alias("contexts"), F.countDistinct("source").alias("sources"))
                .where(F.col("contexts") >= min_contexts)
                .select("value", "term", F.greatest("contexts", "sources").alias("both")))
    together = stored(together, "revealing-candidates")
    words = docs.select("text").distinct().select(F.explode(_different_words()).alias("term"))
    # counted before the join, so that common words are combined where they are read
    usage = words.groupBy("term").agg(F.count("*").alias("n"))
    return together.join(usage, "term").where(F.col("both") >= disclosure * F.col("n")).select("value", "term")


def find_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id``, ``terms``: every place of each ``term`` in the whole texts, for documents that hold one."""
    words = docs.select("doc_id", F.explode(_different_words()).alias("term"))
    held = words.join(terms, "term", "left_semi").groupBy("doc_id").agg(F.collect_set("term").alias("held"))
    places = spans(F.col("text"), WORD, lambda word: F.array_contains("held", F.lower(word)))
    return docs.select("doc_id", "text").join(held, "doc_id").select("doc_id", F.transform(places, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lower(s["value"]).alias("value"))).alias("terms"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, a span array for each kind, and ``terms``: spans of words that reveal a value."""
    found = find_values(docs)
    hits = stored(found.withColumn("text", F.when(F.size(F.concat(*KINDS)) > 0, F.col("text"))), "personal-values")
    near = stored(_nearby_words(hits.where("text is not null")), "personal-context")
    revealing = stored(revealing_terms(docs, near).select("term").distinct(), "revealing-terms")
    return hits.drop("text").join(find_terms(docs, revealing), "doc_id", "left").withColumn(
        "terms", F.coalesce("terms", F.array().cast(f"array<{SPAN}>")))


def mask_personal_data(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with each value generalised to its kind in brackets and each revealing term removed."""
    def named(kind: str, label: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(label).alias("label")))

    marks = F.array_sort(F.concat(*[named(k, f"[{k}]") for k in KINDS], named("terms", "")))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    tagged = docs.join(found.select(F.col("doc_id").alias("_found_id"), marks.alias("_marks")),
                       F.col("doc_id") == F.col("_found_id"), "left")
    text = F.col("text")
    # a mark that begins inside the one before it still hides what lies beyond that one
    masked = F.aggregate("_marks", begin, lambda s, m: F.when(m["end"] <= s["at"], s).otherwise(F.struct(
        m["end"].alias("at"),
        F.concat(s["out"], F.substring(text, s["at"] + 1, m["start"] - s["at"]), m["label"]).alias("out"))),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return tagged.withColumn("text", F.coalesce(masked, text)).drop("_found_id", "_marks")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(kind: str, name: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(name), s["start"], s["end"]))

    base = F.concat(*[listed(k, k) for k in KINDS])
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(base, listed("terms", "term")), ",").alias("spans"))
