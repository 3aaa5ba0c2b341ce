"""Fingerprints, ranked search and the prefix trie against plain Python. All texts and chat turns are made up."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, log

import numpy as np
import pytest

from deckscope.llm import fingerprints as fp
from deckscope.llm import lexical_search, prefix_trie

ODD = [None, "", " ", "\n\n", "a", "é \x85 ß\t\n", "x" * 30_000, "word " * 3000, "same text\nsame text\nsame text", "..,,", "Ärger ÄRGER a_b A1"]


def prose(seed, n, kinds=300):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{k}" + (". " if k % 9 == 0 else "") for k in rng.integers(0, kinds, n))


def docs(spark, texts):
    # a column named like one of the results must not matter
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def test_fingerprints_add_and_subtract():
    one, other = (f"{prose(s, 400)}.".encode() for s in (1, 2))
    both = fp.fingerprint(one + other)
    assert (both == fp.fingerprint(other + one)).all() and (both == fp.combine(fp.fingerprint(one), fp.fingerprint(other))).all()
    assert (fp.combine(both, fp.fingerprint(other), delete=True) == fp.fingerprint(one)).all()
    assert (fp.fingerprint(one * 5000) == fp.fingerprint(one) * np.uint16(5000)).all()  # lanes wrap around


def test_likeness_is_the_share_of_common_text(spark):
    base = [f"{prose(s, 12)}." for s in range(40)]
    texts = ["".join(base[:40 - k] + [f"{prose(100 + s, 12)}." for s in range(k)]) for k in (0, 10, 20, 40)]
    found = fp.with_fingerprint(docs(spark, [*ODD, *texts, texts[0]])).collect()
    marks = [fp.read(r.fingerprint) for r in found[len(ODD):]]
    assert [fp.likeness(marks[0], m) for m in marks] == pytest.approx([1, 0.75, 0.5, 0, 1], abs=0.15)
    assert found[0].fingerprint == found[1].fingerprint and len({r.fingerprint for r in found}) == len(ODD) - 1 + len(texts)
    assert [r.score for r in found] == ["x"] * len(found)
    pairs = spark.createDataFrame([(found[0].fingerprint, None), (found[4].fingerprint, found[0].fingerprint)], "a string, b string")
    assert [r.near for r in fp.with_likeness(pairs, near=("a", "b")).collect()] == [None, 0.0]
    assert fp.with_fingerprint(docs(spark, [])).count() == 0


def plain_search(texts, query, top=10):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    held = [Counter(terms(t)) for t in texts]
    n_docs, n_terms = sum(map(bool, held)), sum(c.total() for c in held)
    df = Counter(t for c in held for t in c)
    scores = []
    for doc, c in enumerate(held):
        norm = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
        score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                    for t in set(terms(query)) if c[t])
        scores.append((-score, doc))
    return [(i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:top]) if score]


@pytest.mark.parametrize("block", [7, 4096])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 4)
    texts = [*ODD, *[prose(s, 5 + 7 * s % 200) for s in range(120)], *[prose(3, 40)] * 15]
    queries = [*ODD[:6], "ärger a1", prose(3, 40), *[prose(500 + s, 25) for s in range(6)], "absent"]
    items = spark.createDataFrame(list(enumerate(queries)), "item_id int, text string")
    found = defaultdict(list)
    for r in lexical_search.search_documents(docs(spark, texts).repartition(3), items).collect():
        found[r.item_id].append((r.rank, r.doc_id, r.score))
    for i, query in enumerate(queries):
        assert sorted(found[i]) == plain_search(texts, query), query
    assert lexical_search.search_documents(docs(spark, []), items).count() == 0
    assert lexical_search.search_documents(docs(spark, texts), items.limit(0)).count() == 0


def test_search_stops_before_the_end_of_the_lists():
    """Rare terms settle the best documents, so documents with common terms only are never scored."""
    import pyarrow as pa
    n = 2000
    terms, counts = [[0, 1] if i < 20 else [1] for i in range(n)], [[5 + i % 3, 9] if i < 20 else [1 + i % 2] for i in range(n)]
    block = pa.record_batch([pa.array(range(n), pa.int64()), pa.array([50] * n, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                             pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n_terms", "terms", "counts"])
    lists, best = lexical_search.ImpactLists(block, np.array([9000, 10]), n, 50 * n), []
    read = []
    lists.doc = type("Read", (np.ndarray,), {"__getitem__": lambda self, at: (read.append(at), np.ndarray.__getitem__(self, at))[1]})(
        lists.doc.shape, lists.doc.dtype, lists.doc.tobytes())
    lists.search([0, 1], best, 10)
    assert all(-doc < 20 for _, doc in best) and len(best) == 10 and len(read) < 12


def plain_trie(turns, conversations):
    talks = {c: tuple(t[2:] for t in sorted((t is not None, t or 0, r or "", x or "") for d, t, r, x in turns if d == c)) for c in conversations}
    members = defaultdict(list)
    for c in sorted(talks):
        for k in range(len(talks[c]) + 1):
            members[talks[c][:k]].append(c)
    below, out = defaultdict(lambda: [0, 0, 0]), set()
    for p in sorted(members, key=len, reverse=True):
        children, leaves, saved = below[p]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        leaves, saved = leaves or 1, saved + (len(members[p]) - 1) * words
        if p:
            below[p[:-1]] = [a + b for a, b in zip(below[p[:-1]], (1, leaves, saved), strict=True)]
        ends = ",".join(str(c) for c in members[p] if len(talks[c]) == len(p))
        out.add((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), children, leaves, saved, sha256(ends.encode()).hexdigest()))
    return out


def trie(spark, turns, conversations):
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = prefix_trie.prefix_trie(rows, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    return [tuple(r) for r in found.collect()]


def test_trie_equals_plain_python(spark):
    rng = np.random.default_rng(6)
    turns = [(c, t, "user" if t % 2 else "assistant", f"say {rng.integers(0, 2)}") for c in range(60) for t in range(rng.integers(0, 9))]
    turns += [(60, t, "user", f"a long talk {t}") for t in range(150)] + [(61, t, "user", f"a long talk {t}") for t in range(90)]
    turns += [(62, None, None, None), (62, 1, "", ""), (63, 1, "ab", "c"), (64, 1, "a", "bc"), (65, 1, "a", "bc"), (65, 1, "a", "bc")]
    got = trie(spark, turns, range(68))
    assert len(got) == len(set(got)) and set(got) == plain_trie(turns, range(68))


def test_tries_without_branches_or_rows(spark):
    assert trie(spark, [(5, 1, "user", "hello there")], [5]) and trie(spark, [], []) == []
    assert set(trie(spark, [], [3, 4])) == plain_trie([], [3, 4])
