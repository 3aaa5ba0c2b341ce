"""Credentials in text: patterns first, then formats learned from what they find.

The patterns label credentials. A bounded sample of them becomes a prefix tree of
character classes, whose states are merged while their observed futures agree
within a Hoeffding bound. The result is a probabilistic automaton for each kind.
Every other token with digits and letters is then scored against all automata, and
it is reported as ``learned`` when it is no shorter than every labelled credential of a
kind and its likelihood for each symbol reaches that of nearly all of them.

Null text counts as empty. Spans are in code points, end exclusive; copies of a
text are searched like any other.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.llm.storage import read_table, small_batches, stored

KINDS = ["assign", "access", "hex"]
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Whole runs of key characters with both a digit and a letter; others are words or plain numbers.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{6,}")
MIN_ASSIGNED = 6
MAX_LABELLED = 400

FOUND = "struct<kind:string,start:int,end:int,value:string>"


def _base(text: str) -> list[tuple[str, int, int, str]]:
    found = [("assign", *m.span(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    return found


def _candidates(text: str, taken: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Mixed tokens that no pattern covers."""
    out, taken, k = [], sorted(taken, key=lambda f: f[1:3]), 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while k < len(taken) and taken[k][2] <= start:
            k += 1
        if not (k < len(taken) and taken[k][1] < end):
            out.append(("learned", start, end, m[0]))
    return out


def find_patterns(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``found``: spans of the patterns, and candidates marked ``learned``."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))

    def search(batches):
        names = ("kind", "start", "end", "value")
        for batch in small_batches(batches):
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = _base(text)
                rows.append([dict(zip(names, f, strict=True)) for f in base + _candidates(text, base)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id long, found array<{FOUND}>")


def symbols(value: str) -> str:
    """Character classes: digit, letter a-f, other small letter, capital, sign."""
    return "".join("d" if c.isdigit() else "h" if c in "abcdef" else "s" if c.islower() else "C" if c.isupper() else "_"
                   for c in value)


class Automaton:
    """A probabilistic automaton inferred from examples by merging compatible prefix-tree states."""

    def __init__(self, examples: list[str], alpha: float = 0.01):
        self.ends, self.seen, self.next = [0], [0], [{}]
        for text in examples:
            state = 0
            self.seen[0] += 1
            for c in text:
                if c not in self.next[state]:
                    self.next[state][c] = [len(self.next), 0]
                    self.next.append({})
                    self.seen.append(0)
                    self.ends.append(0)
                arc = self.next[state][c]
                arc[1] += 1
                state = arc[0]
                self.seen[state] += 1
            self.ends[state] += 1
        self.slack = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_all()
        self.shortest = min(map(len, examples))
        scores = sorted(self.score(text) for text in examples)
        #: Nearly all labelled examples score at least this.
        self.threshold = scores[len(scores) // 50]

    def _merge_all(self) -> None:
        settled, at = [0], 0
        while at < len(settled):
            for c in sorted(self.next[settled[at]]):
                new = self.next[settled[at]][c][0]
                if new in settled:
                    continue
                for old in settled:
                    if self._alike(old, new):
                        self.next[settled[at]][c][0] = old
                        self._fold(old, new)
                        break
                else:
                    settled.append(new)
            at += 1

    def _alike(self, a: int, b: int) -> bool:
        """Whether both states end and continue alike, as far down as either was seen."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            na, nb = self.seen[a], self.seen[b]
            if not na or not nb:
                continue
            bound = self.slack * (1 / math.sqrt(na) + 1 / math.sqrt(nb))
            if abs(self.ends[a] / na - self.ends[b] / nb) > bound:
                return False
            for c in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(c, (None, 0)), self.next[b].get(c, (None, 0))
                if abs(x[1] / na - y[1] / nb) > bound:
                    return False
                # a subtree below b is a tree, so this ends
                if x[0] is not None and y[0] is not None:
                    todo.append((x[0], y[0]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to ``a``."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for c, (target, count) in self.next[b].items():
                if c in self.next[a]:
                    self.next[a][c][1] += count
                    todo.append((self.next[a][c][0], target))
                else:
                    self.next[a][c] = [target, count]

    def score(self, text: str) -> float:
        """Mean log-likelihood of a symbol, its end included; minus infinity for an unseen form."""
        state, total = 0, 0.0
        for c in text:
            if c not in self.next[state]:
                return -math.inf
            target, count = self.next[state][c]
            total += math.log(count / self.seen[state])
            state = target
        return (total + math.log(self.ends[state] / self.seen[state])) / (len(text) + 1) if self.ends[state] else -math.inf


    def fits(self, text: str) -> bool:
        return len(text) >= self.shortest and self.score(text) >= self.threshold


def learn_formats(found: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Automaton]:
    """One automaton for each kind, from at most ``max_labelled`` different credentials of the kind."""
    each = found.select(F.explode("found").alias("f")).select("f.kind", "f.value").where(
        F.regexp_like("value", F.lit("[0-9]")) & F.regexp_like("value", F.lit("[A-Za-z]")))
    out = []
    for kind in KINDS:
        rows = (each.where(F.col("kind") == kind).distinct().orderBy(F.xxhash64("value"), "value").limit(max_labelled).collect())
        if len(rows) >= 20:
            out.append(Automaton([symbols(r["value"]) for r in rows]))
    return out


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``found``: all credentials of every document by kind, start and end."""
    found = stored(find_patterns(docs), "secret-candidates")
    formats = learn_formats(found)

    def judge(batches):
        for batch in batches:
            rows = [[f for f in row if f["kind"] != "learned" or any(a.fits(symbols(f["value"])) for a in formats)]
                    for row in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, batch.column(1).type)], ["doc_id", "found"])

    return found.mapInArrow(judge, f"doc_id long, found array<{FOUND}>")


def mask(text: str, formats: list[Automaton]) -> str:
    """``text`` with each credential replaced by ``[secret]``; credentials that overlap give one mark."""
    base = _base(text)
    learned = [f for f in _candidates(text, base) if any(a.fits(symbols(f[3])) for a in formats)]
    out, at = [], 0
    for start, end in sorted(f[1:3] for f in base + learned):
        if start >= at:
            out += text[at:start], "[secret]"
        at = max(at, end)
    return "".join([*out, text[at:]])


def remove_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every credential replaced by ``[secret]``; null texts, other columns and repeated rows stay.

    Formats are learned from all documents; each text is then masked where it is.
    """
    formats = learn_formats(stored(find_patterns(docs), "secret-candidates"))
    place = docs.columns.index("text")

    def clean(batches):
        for batch in small_batches(batches):
            texts = [None if t is None else mask(t, formats) for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(clean, docs.schema)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    rank = F.create_map(*[F.lit(x) for k, kind in enumerate([*KINDS, "learned"]) for x in (kind, k)])
    ordered = F.array_sort(F.transform("found", lambda f: F.struct(
        f["start"].alias("start"), rank[f["kind"]].alias("rank"), f["kind"].alias("kind"), f["end"].alias("end"))))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    return found.withColumn("ordered", ordered).select(
        "doc_id", *[_count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.filter("ordered", lambda f: f["kind"] != "learned")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("ordered")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long")
