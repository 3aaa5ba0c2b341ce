"""Text jobs against plain Python on small rows, odd ones included. All texts and credentials are made up."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deckscope.llm import byte_bpe, near_duplicates, packing, personal_data, quality_rules, secrets
from deckscope.llm.components import components
from deckscope.llm.words import labelled, shingles, word_hashes

SCHEMA = "doc_id long, text string, digest string, found string"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    parts = ["ka", "lo", "mi", "ren", "tu", "sha", "vor", "el"]
    return " ".join("".join(rng.choice(parts, rng.integers(1, 5))) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " ", "\n\n", "a", "é \x85 ß\t\n", "x" * 30_000, "1" * 5000, "word " * 3000, "same text\nsame text\nsame text"]


def test_counts_equal_plain_python(spark):
    texts = [*ODD, prose(1, 200), "a b c a b c d a b c", "# $ 5 <b>\n#\n#"]
    got = {r.doc_id: r for r in quality_rules.judge(frame(spark, texts), []).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_rules_separate_held_out_documents():
    rng = np.random.default_rng(2)
    x = rng.random((900, len(quality_rules.FEATURES)))
    poor = (x[:, 0] > 0.7) & (x[:, 2] < 0.5)
    rules = quality_rules.learn_rules(x[:600], poor[:600])
    rejected = np.any([quality_rules._covers(r, x[600:]) for r in rules], axis=0)
    assert (rejected == poor[600:]).mean() > 0.95
    assert quality_rules.learn_rules(x[:0], poor[:0]) == []


def test_personal_data_equals_plain_search(spark):
    texts = [*ODD, "mail a.b@c.de_x@y.org now, +1 (209) 555-5975", "4111 1111 1111 1111 and 1.2.3.4.5.6.7.8 or 256.1.1.1",
             "@@ a@b a@b.c +12 +1234567890123456", "🙂 x@y.zz"]
    got = {r.doc_id: r for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    good = {"email": lambda v: True, "ip": lambda v: all(int(p) < 256 for p in v.split(".")),
            "phone": lambda v: 8 <= len(re.sub(r"\D", "", v)) <= 15}
    for i, text in enumerate(texts):
        for kind, pattern in plain.items():
            if len(text or "") < 20_000:
                assert [(s.start, s.end) for s in got[i][kind]] == [
                    m.span() for m in re.finditer(pattern, text or "") if good[kind](m[0])], (i, kind)
    assert [s.value for s in got[len(ODD) + 1].card] == ["4111 1111 1111 1111"]
    masked = personal_data.mask_personal_data(frame(spark, texts), personal_data.find_personal_data(frame(spark, texts)))
    assert {r.doc_id: r.text for r in masked.collect()}[len(ODD) + 3] == "🙂 [email]"


def test_revealing_terms_are_masked_in_every_text(spark):
    texts = [*[f"{w} zorblax ann@x.org" for w in ("one", "two", "three")], "far " * 30 + "Zorblax, zorblax@y.org zorblaxes", "no value: zorblax"]
    found = personal_data.find_personal_data(frame(spark, texts))
    got = {r.doc_id: [(s.start, s.end) for s in r.terms] for r in found.collect()}
    assert got == {i: [m.span() for m in re.finditer(r"(?i)\bzorblax\b", t)] for i, t in enumerate(texts)}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(frame(spark, texts), found).collect()}
    assert masked[0] == "one  [email]" and masked[3] == "far " * 30 + ", [email] zorblaxes" and masked[4] == "no value: "


def test_copies_of_a_text_hide_no_revealing_term(spark):
    text = (" far" * 20).join(f"{w} zorblax ann@x.org" for w in ("one", "two", "three"))
    for texts in ([text] * 9, [f"{text}{' far' * 20} {i}" for i in range(9)]):
        found = personal_data.find_personal_data(frame(spark, texts)).collect()
        assert [[s.value for s in r.terms] for r in found] == [["zorblax"] * 3] * 9


def test_secrets_by_pattern_and_by_learned_format(spark):
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    texts = [*ODD, *[f'the token = "{k}" is here' for k in keys], "Password: abc12 secret=abcdef", "AKIA" + "A1" * 8,
             f"upper {keys[0].upper()} stays"]
    rows = {r.doc_id: r.found for r in secrets.find_secrets(frame(spark, texts)).collect()}
    assert [f.kind for f in rows[len(ODD)]] == ["assign", "hex"]
    assert [f.value for f in rows[len(texts) - 3]] == ["abcdef"]
    assert [f.kind for f in rows[len(texts) - 2]] == ["access"]
    clean = {r.doc_id: r.text for r in secrets.remove_secrets(frame(spark, texts)).collect()}
    assert all(k not in clean[len(ODD) + i] for i, k in enumerate(keys)) and clean[0] is None and clean[8] == ODD[8]
    hexes = secrets.Automaton([secrets.symbols(k) for k in keys])
    assert hexes.score(secrets.symbols(hashlib.sha1(b"new").hexdigest())) > hexes.score(secrets.symbols("Internationalisation"))


@pytest.fixture(scope="module")
def byte_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_byte_tokens_equal_the_library_and_decode_back(spark, byte_vocabulary):
    texts = [*ODD, prose(3, 500), "don't  stop\n\n <|endoftext|> 🙂中文", "ab" * 9000, "=" * 70_001]
    library = Tokenizer.from_file(byte_vocabulary)
    encoded = byte_bpe.encode_documents(frame(spark, texts), byte_vocabulary)
    for r in byte_bpe.decode_documents(encoded, byte_vocabulary).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert r.text == text


def test_packing_holds_every_piece_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, *[prose(i, 40 + 37 * i % 900) for i in range(60)], "Ängström's <|endoftext|> ΑΣ.. don't"]
    library = Tokenizer.from_file(path)
    pieces = packing.token_pieces(frame(spark, texts), path, 1000).collect()
    for i, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(pieces, key=lambda p: p.piece) if p.doc_id == i])
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    table = spark.createDataFrame([(p.doc_id, p.piece, p.length) for p in pieces], "doc_id long, piece int, length long")
    packed = packing.pack(table, 1000, island_pieces=20).toPandas()
    assert len(packed) == len(pieces)
    ordered = packed.sort_values(["sequence_id", "offset"])
    before = ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"]
    assert (before == ordered["offset"]).all() and ordered.groupby("sequence_id")["length"].sum().max() <= 1000
    assert packed["sequence_id"].nunique() <= 1.05 * packed["length"].sum() / 1000 + 1
    assert packing.pack(table.limit(0)).count() == 0


def test_near_duplicates_share_a_class(spark):
    base = prose(5, 150).split()
    copies = []
    for k in range(12):
        words = list(base)
        words[10 * k + 7] = "changed"
        copies.append(" ".join(words))
    texts = [*ODD, " ".join(base), *copies, " ".join(base), prose(6, 150), " ".join(base[75:] + prose(7, 75).split())]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()}
    first = len(ODD)
    assert {got[i] for i in range(first, first + 14)} == {first}
    assert got[len(texts) - 2] == len(texts) - 2 and got[len(texts) - 1] == len(texts) - 1
    assert got[0] == got[1] == 0 and got[2] == 2
    assert near_duplicates.near_duplicate_classes(frame(spark, texts).limit(0)).count() == 0


def test_one_row_of_each_class_is_kept(spark):
    one, other = prose(30, 80), prose(31, 80)
    rows = [(1, one), (1, one), (1, one), (2, one), (3, other), (None, one), (None, None), (4, None)]
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, text string, leader string, `key` int")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(1, one), (3, other), (0, one), (0, ""), (4, "")])


def test_copies_of_a_revision_meet_without_their_original(spark):
    """A text with edited copies, and a revised version, less than 0.8 similar to it, with edited copies of its own."""
    first = prose(40, 300).split()
    revised = first[:230] + prose(41, 70).split()
    texts = []
    for base in (first, revised):
        for k in range(40):
            words = list(base)
            words[3 * k + 5] = f"edit{k}"
            texts.append(" ".join(words))
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()}
    assert [got[i] for i in range(80)] == [0] * 40 + [40] * 40


def test_every_similar_pair_of_a_sketch_group_is_connected(spark):
    texts = []
    for family in range(7):
        # families share their first half; each is a chain whose ends are not similar to each other
        words = (prose(20, 100) + " " + prose(21 + family, 60)).split()
        for k in range(6):
            words[100 + 9 * k:104 + 9 * k] = [f"new{family}x{k}x{i}" for i in range(4)]
            texts.append(" ".join(words))
    docs = frame(spark, texts)
    one_group = docs.selectExpr("doc_id", "array(1L) as sketches")
    got = {r.node: r.component for r in components(near_duplicates.link_texts(docs, one_group)).collect()}
    values = [labelled(shingles(word_hashes(t.encode())[0])) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if near_duplicates.similarity(a, b):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    assert 1 < len(set(label)) < len(texts)
    assert [got.get(i, i) for i in range(len(texts))] == label


def test_similarity_keeps_order():
    a, b = prose(8, 100).split(), prose(9, 100).split()
    one, moved = (labelled(shingles(word_hashes(" ".join(x).encode())[0])) for x in (a + b, b + a))
    assert near_duplicates.similarity(one, one) == 1.0
    assert near_duplicates.similarity(one, moved, 0.1) < 0.6


def test_addresses_and_card_numbers_equal_plain_search(spark):
    """Made-up addresses with every kind of part, and digit runs of which some pass the card check."""
    rng = np.random.default_rng(12)
    parts = ["0", "00", "1", "10", "099", "127", "199", "249", "255", "256", "0256", "300", "1000", "000000"]
    addresses = [".".join(rng.choice(parts, 4)) for _ in range(400)] + ["10.0.0.1", "127.0.0.1", "192.168.0.1", "0.0.0.0", "8.8.8.8"]
    cards = ["".join(map(str, rng.integers(0, 10, rng.integers(14, 21)))) for _ in range(400)]

    def passes(digits):
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(n - 9 * (n > 9) for n in twice) % 10 == 0

    got = personal_data.find_personal_data(frame(spark, [*(f"at {a} now" for a in addresses), *cards])).collect()
    found = {r.doc_id: r for r in got}
    for i, address in enumerate(addresses):
        assert bool(found[i].ip) == all(int(p) < 256 for p in address.split(".")), address
    for i, card in enumerate(cards, len(addresses)):
        assert bool(found[i].card) == passes(card), card


def test_short_formats_are_learned_and_plain_text_stays(spark):
    """Made-up keys of eight characters: labelled by name in some texts, bare in others."""
    rng = np.random.default_rng(3)
    keys = ["".join(rng.choice(list("ABCDEFGH"), 4)) + "".join(rng.choice(list("0123456789"), 4)) for _ in range(60)]
    clean = [prose(40 + i, 60) + " room12b 4th mail7 2nd-hand" for i in range(10)]
    texts = [*[f"token={k}" for k in keys[:50]], *[f"use {k} here" for k in keys[50:]], *clean]
    got = {r.doc_id: r.text for r in secrets.remove_secrets(frame(spark, texts)).collect()}
    assert [got[i] for i in range(50, 60)] == ["use [secret] here"] * 10
    assert [got[i] for i in range(60, 70)] == clean


def test_filters_keep_repeated_rows_and_clashing_names(spark):
    good, poor = prose(50, 80), "word " * 80
    rows = [(1, good, "a", True, 5), (1, good, "a", True, 5), (2, poor, "b", True, 6), (3, None, None, None, None), (4, f"{good} secret=abc123", "c", False, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string, kept boolean, n_words int").select(
        "doc_id", "text", "_row", F.col("kept").alias("found"), "n_words")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [rows[0], rows[1], rows[4]]
    masked = secrets.remove_secrets(docs).collect()
    assert sorted(r.doc_id for r in masked) == [1, 1, 2, 3, 4] and {r.doc_id: r.text for r in masked}[4] == f"{good} [secret]"
