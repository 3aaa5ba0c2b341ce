"""Quality filter: a decision list learned from labelled documents.

Every document gets statistics of its whole text. Sequential covering learns
conjunctions of thresholds that single out documents labelled as poor, and the
learned list becomes one Spark conditional expression.

Null text counts as empty: no words, so the length rule rejects it. Null
labels are left out of training. Without usable labels only the fixed rules
apply. Other columns of the input are neither read nor changed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.llm.storage import read_table, stored

SPACES = " \t\n\x0b\x0c\r"
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MARKS = "!?"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LABELLED = 10_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the learned rules may test; each is a ratio, so long texts are judged like short ones.
FEATURES = ["symbols_per_word", "repeated_share", "dup_lines_per_word", "word_length", "capital_share", "marks_per_word"]


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Keys ``doc_id`` with the counts and features of each whole text, beside ``carried`` columns.

    Repeated three-word windows are found inside the row: window hashes carry
    their position in the low bits, so one sort of numbers brings equal windows
    together and no word leaves its document.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    base = (docs.select("doc_id", *carried, text.alias("text"))
            # the few characters that are counted by kind, so that each count scans a short string
            .withColumns({"words": words, "lines": lines,
                          "signs": F.regexp_replace("text", f"[^A-Z{SYMBOLS}{MARKS}]++".replace("&", "\\&"), "")})
            .withColumns({"n_words": F.size("words").cast("long"),
                          # a power of two above the number of words
                          "span": F.coalesce(F.pow(F.lit(2.0), F.ceil(F.log2(F.size("words") + F.lit(2)))).cast("long"),
                                             F.lit(1).cast("long"))}))
    window = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
        .bitwiseAND(-F.col("span")).bitwiseOR(i.cast("long")))
    base = base.withColumn("windows", F.sort_array(window))

    def top(key: Column) -> Column:
        return key.bitwiseAND(-F.col("span"))

    repeated = F.filter("windows", lambda k, i: (top(k) == top(F.get("windows", i + 1)))
                        | (top(k) == top(F.get("windows", i - 1))))
    covered = F.flatten(F.transform(repeated, lambda k: F.transform(
        F.array(F.lit(0), F.lit(1), F.lit(2)), lambda step: k.bitwiseAND(F.col("span") - 1) + step)))
    counted = base.select(
        "doc_id", *carried, "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_of(F.col("signs"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
        _count_of(F.col("signs"), CAPITALS).alias("n_capitals"),
        _count_of(F.col("signs"), MARKS).alias("n_marks"))
    per_word = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return counted.select(
        "doc_id", *carried, *COUNTS,
        (F.col("n_symbols") / per_word).alias("symbols_per_word"),
        (F.col("n_repeat_words") / per_word).alias("repeated_share"),
        (F.col("n_dup_lines") / per_word).alias("dup_lines_per_word"),
        (F.col("word_chars") / per_word).alias("word_length"),
        (F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))).alias("capital_share"),
        (F.col("n_marks") / per_word).alias("marks_per_word"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        column = x[:, FEATURES.index(self.feature)]
        return column > self.threshold if self.above else column <= self.threshold

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(x) for c in rule), np.ones(len(x), bool))


def _grow(x: np.ndarray, poor: np.ndarray, candidates: list[Condition], longest: int) -> Rule:
    """Add the condition with the best information gain until only poor documents are covered."""
    rule: Rule = ()
    inside = np.ones(len(x), bool)
    while len(rule) < longest and (inside & ~poor).any():
        p0, n0 = (inside & poor).sum(), (inside & ~poor).sum()
        best, gain = None, 1e-9
        for c in candidates:
            now = inside & c.holds(x)
            p, n = (now & poor).sum(), (now & ~poor).sum()
            if p and (g := p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0)))) > gain:
                best, gain = c, g
        if best is None:
            break
        rule, inside = (*rule, best), inside & best.holds(x)
    return rule


def _prune(rule: Rule, x: np.ndarray, poor: np.ndarray) -> Rule:
    """Drop trailing conditions while the rule does no worse on held-back documents."""
    def worth(r: Rule) -> float:
        inside = _covers(r, x)
        p, n = (inside & poor).sum(), (inside & ~poor).sum()
        return (p - n) / max(p + n, 1)

    options = [rule[:k] for k in range(1, len(rule) + 1)]
    return max(options, key=lambda r: (worth(r), -len(r)), default=())


def learn_rules(x: np.ndarray, poor: np.ndarray, min_precision: float = 0.95, min_covered: int = 5,
                max_rules: int = 12, longest: int = 3, thresholds: int = 40) -> list[Rule]:
    """Ordered rules, each of which covers poor documents with ``min_precision`` on both
    the growing two thirds and the held-back third. Rows must be in an order that
    does not depend on their label."""
    if not len(x) or not poor.any() or poor.all():
        return []
    held = np.arange(len(x)) % 3 == 2
    candidates = [Condition(f, above, float(t)) for k, f in enumerate(FEATURES)
                  for t in np.unique(np.quantile(x[:, k], np.linspace(0, 1, thresholds + 1)[1:-1]))
                  for above in (True, False)]
    left, rules = np.ones(len(x), bool), []
    while len(rules) < max_rules:
        grow, check = left & ~held, left & held
        if (poor & grow).sum() < min_covered:
            break
        rule = _prune(_grow(x[grow], poor[grow], candidates, longest), x[check], poor[check])
        if not rule:
            break
        inside = _covers(rule, x)
        good = [(inside & part & poor).sum() >= min_precision * (inside & part).sum() for part in (grow, check)]
        if (inside & left & poor).sum() < min_covered or not all(good):
            break
        rules.append(rule)
        left &= ~inside
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn from at most ``max_labelled`` labelled documents, chosen by a hash of their id."""
    picked = (labels.where("quality is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    found = stored(text_statistics(sample), "labelled-statistics").join(F.broadcast(picked), "doc_id")
    rows = (found.where(F.col("n_words") >= MIN_WORDS)
            .select("quality", *FEATURES).orderBy(F.xxhash64("doc_id"), "doc_id").collect())
    x = np.array([[r[f] for f in FEATURES] for r in rows], float).reshape(len(rows), len(FEATURES))
    return learn_rules(x, np.array([r["quality"] == 0 for r in rows], bool))


def verdict(rules: list[Rule]) -> Column:
    """True for documents that no rule of the ordered list rejects."""
    out = None
    for rule in rules:
        test = reduce(lambda a, b: a & b, (c.column() for c in rule))
        out = F.when(test, F.lit(False)) if out is None else out.when(test, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def judge(docs: DataFrame, rules: list[Rule], carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``carried`` columns, the counts, ``base_failed`` and ``kept`` for every document."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (text_statistics(docs, carried).withColumn("base_failed", failed)
            .select("doc_id", *carried, *COUNTS, "base_failed", (~F.col("base_failed") & verdict(rules)).alias("kept")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the verdict of fixed and learned rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    return judge(docs, fit_rules(docs, read_table(spark, data_dir, "labels")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows whose text passes, with all their columns, whatever their names.

    Each row carries itself through the judgement, so texts are not joined with verdicts.
    """
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    judged = judge(rows, fit_rules(docs, labels), ("_row",))
    # not a filter, as Spark would repeat the statistics' expressions in it
    return judged.select(F.inline(F.when(F.col("kept"), F.array("_row"))))
