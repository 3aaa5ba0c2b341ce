"""Serving cells: decoding, lookups and two-hop expansion against plain-Python versions."""

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deckscope.operators import serving as V

NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
STATS = V.STATS_NUMBERS
RELS = V.REL_SLOTS


def text(b):
    return b.decode("utf-8", errors="replace").strip(" \t\n\r\f\v")


def number(t):
    if t is None:
        return None
    if NUM.match(t):
        v = float(t)
        return v if math.isfinite(v) else 0.0
    return 0.0


def py_decoded(d):
    cells = pq.read_table(f"{d}/serving_cells.parquet").to_pylist()
    out = {}
    for c in cells:
        out.setdefault(c["row_key"], {})[c["column"]] = text(c["value"])
    rows = {}
    for key, cols in out.items():
        rows[key] = {
            **{s: number(cols.get(f"stats:{s}")) for s in STATS},
            **{r: cols.get(f"rel:{r}") for r in RELS},
            "other": {k: v for k, v in cols.items()
                      if k not in {f"stats:{s}" for s in STATS} | {f"rel:{r}" for r in RELS}},
        }
    return rows


def py_names(d):
    cat = pq.read_table(f"{d}/card_catalog.parquet").to_pylist()
    best = {}
    for r in cat:
        if r["card_id"] not in best or r["updated_at"] > best[r["card_id"]]["updated_at"]:
            best[r["card_id"]] = r
    return {str(k): v["card_name"].strip(" \t\n\r\f\v") for k, v in best.items()}


def name_of(names, i, fallback):
    n = names.get(i)
    return n if n else fallback


def pct(x):
    if x is None:
        return None
    v = Decimal(repr(x * 100)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return round(float(v), 6) if abs(v) < 1000 else None


def _cells(spark, rows):
    return spark.createDataFrame([(k, c, v.encode("utf-8") if isinstance(v, str) else v) for k, c, v in rows],
                                 "row_key string, column string, value binary")


def test_decode_edge_cells(spark):
    cells = _cells(spark, [
        ("1", "stats:win_rate", " 0.5\n"), ("2", "stats:win_rate", ""), ("3", "stats:win_rate", "abc"),
        ("4", "stats:win_rate", "NaN"), ("5", "meta:x", "hello"), ("6", "stats:wins", b"\xff1"),
        ("7", "rel:top_synergy_1", " 12 "),
    ])
    got = {r.row_key: r for r in V.decode_cells(cells).collect()}
    assert got["1"].win_rate == 0.5
    assert got["2"].win_rate == 0.0 and got["3"].win_rate == 0.0 and got["4"].win_rate == 0.0
    assert got["5"].win_rate is None and got["5"].other == {"meta:x": "hello"}
    assert got["6"].wins == 0.0
    assert got["7"].top_synergy_1 == "12"



def test_decode_repeated_cells_keep_largest_text(spark):
    # Made-up cells: the same (row_key, column) stored twice, for a known and an unknown column.
    cells = _cells(spark, [
        ("1", "meta:source", "b"), ("1", "meta:source", "a"), ("1", "meta:note", "x"),
        ("1", "rel:top_counter_1", "5"), ("1", "rel:top_counter_1", "7"),
        ("2", "meta:source", "only"),
    ])
    got = {r.row_key: r for r in V.decode_cells(cells).collect()}
    assert got["1"].other == {"meta:source": "b", "meta:note": "x"}
    assert got["1"].top_counter_1 == "7"
    assert got["2"].other == {"meta:source": "only"}

def test_deck_lookup_edge_cells(spark):
    cells = _cells(spark, [
        ("1", "rec:deck1", "[2, 3]"), ("2", "rec:deck1", "[1,2"), ("3", "rec:deck1", "{}"),
        ("4", "stats:wins", "1"), ("5", "rec:deck1", "[]"),
    ])
    names = spark.createDataFrame([(1, "One"), (2, "Two"), (3, "")], "card_id int, card_name string")
    reqs = spark.createDataFrame([(i, k) for i, k in enumerate(["1", "2", "3", "4", "5", "9", None, "", " 1"])],
                                 "request_id long, card_id string")
    got = {r.request_id: (r.status, r.card_name, r.deck) for r in V.deck_lookup(reqs, V.decode_cells(cells), names).collect()}
    assert got[0] == ("ok", "One", ["Two", "3"])
    assert got[1] == ("empty", "Two", []) and got[2] == ("empty", "Unknown Card", [])
    assert got[3] == ("empty", "Unknown Card", []) and got[4][0] == "empty"
    assert got[5] == ("not_found", None, []) and got[6][0] == got[7][0] == "missing_id"
    assert got[8][0] == "not_found"


def test_upsert_keeps_absent_keys(spark):
    old = _cells(spark, [("1", "rec:deck1", "[9]"), ("2", "rec:deck1", "[8]"), ("2", "meta:x", "m")])
    new = _cells(spark, [("2", "rec:deck1", "[7]"), ("3", "rec:deck1", "[6]")])
    got = {(r.row_key, r.column): bytes(r.value).decode() for r in V.upsert_cells(old, new).collect()}
    assert got == {("1", "rec:deck1"): "[9]", ("2", "rec:deck1"): "[7]", ("3", "rec:deck1"): "[6]",
                   ("2", "meta:x"): "m"}
    twice = {(r.row_key, r.column) for r in V.upsert_cells(V.upsert_cells(old, new), new).collect()}
    assert twice == set(got)


def test_stats_cells_round_trip(spark, sf001):
    from deckscope.plans.battle_queries import card_stats_assemble
    stats = card_stats_assemble(spark, sf001)
    decoded = {r.row_key: r for r in V.decode_cells(V.stats_cells(stats)).collect()}
    for r in stats.collect():
        d = decoded[str(r.card_id)]
        for s in STATS:
            assert (getattr(r, s) is None and getattr(d, s) is None) or getattr(d, s) == float(getattr(r, s))
        for c in RELS:
            v = getattr(r, c)
            assert getattr(d, c) == (None if v is None else str(v))
