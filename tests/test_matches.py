"""Match events: typing, validation, JSON messages, against plain-Python versions."""

import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deckscope.operators import matches as M
from tests.compare import assert_same_rows, spark_rows

INT_RE = re.compile(r"^[+-]?[0-9]+$")
REASONS = M.REJECT_REASONS


def py_int(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not INT_RE.match(t):
        return None
    v = int(t)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def py_reason(m, w, p, o, catalog):
    if m is None or w is None:
        return "invalid_count"
    if m < 0 or w < 0:
        return "negative_count"
    if m == 0:
        return "zero_matches"
    if w > m:
        return "wins_exceed_matches"
    for deck in (p, o):
        if deck is None or len(deck) != 8 or any(x is None or x == 0 for x in deck):
            return "missing_slot"
    if len(set(p)) != 8:
        return "duplicate_player_card"
    if len(set(o)) != 8:
        return "duplicate_opponent_card"
    if any(x not in catalog for x in p + o):
        return "unknown_card"
    return None


def rows(path):
    return pq.read_table(path).to_pylist()


def py_parse(value):
    if value is None:
        return None
    try:
        o = json.loads(value)
    except ValueError:
        return None
    if not isinstance(o, dict):
        return None
    m, w = o.get("matches"), o.get("wins")
    if type(m) is not int or type(w) is not int:
        return None
    decks = []
    for snake, camel in (("player_cards", "playerCards"), ("opponent_cards", "opponentCards")):
        deck = o.get(snake) if o.get(snake) is not None else o.get(camel)
        if deck is None:
            deck = []
        if not isinstance(deck, list) or any(type(x) is not int for x in deck):
            return None
        decks.append(tuple(deck))
    ts = o.get("timestamp")
    return ts, m, w, decks[0], decks[1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_messages_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    expected = []
    for r in rows(f"{d}/match_messages.parquet"):
        parsed = py_parse(r["value"])
        if parsed is not None:
            expected.append((r["msg_offset"], *parsed))
    messages = spark.read.parquet(f"{d}/match_messages.parquet")
    assert_same_rows(spark_rows(M.parse_messages(messages)), expected)


def test_parse_edge_messages(spark):
    values = ['{bad', '', '{}', None, '[1,2]', '{"matches":2.5,"wins":1}', '{"matches":"2","wins":1}',
              '{"matches":2,"wins":null}', '{"matches": 3 , "wins": 1, "playerCards": [1,2], "x": "long"}',
              '{"matches":3,"wins":1,"player_cards":[1,"a"]}', '{"matches":3,"wins":1}']
    df = spark.createDataFrame(list(enumerate(values)), "msg_offset long, value string")
    got = {r.msg_offset: r for r in M.parse_messages(df).collect()}
    assert set(got) == {8, 10}
    assert got[8].player_cards == [1, 2] and got[8].opponent_cards == []
    assert got[10].timestamp is None and got[10].player_cards == []


def test_logged_submission_round_trip(spark):
    # A submission as typed into the form and the message it must produce.
    player = [26000006, 28000006, 26000000, 26000018, 26000001, 26000002, 26000010, 26000003]
    opp = [26000003, 26000017, 26000022, 26000002, 26000039, 26000013, 26000064, 28000015]
    import datetime as dt
    sent = dt.datetime.fromtimestamp(1765414701723 / 1000, dt.timezone.utc).replace(tzinfo=None)
    row = (1, sent, "20", "4", *[str(x) for x in player], *[str(x) for x in opp])
    from deckscope import schemas
    subs = spark.createDataFrame([row], schemas.MATCH_SUBMISSIONS)
    catalog = spark.createDataFrame([(x,) for x in set(player + opp)], "card_id int")
    validated = M.validate(M.build_events(subs), M.catalog_id_set(catalog))
    r = validated.select(M.event_json(validated).alias("v"), "reject_reason").first()
    assert r.reject_reason is None
    assert r.v == ('{"timestamp":1765414701723,"matches":20,"wins":4,"player_cards":[26000006,28000006,'
                   '26000000,26000018,26000001,26000002,26000010,26000003],"opponent_cards":[26000003,'
                   '26000017,26000022,26000002,26000039,26000013,26000064,28000015]}')
    back = M.parse_messages(spark.createDataFrame([(7, r.v)], "msg_offset long, value string")).first()
    assert (back.timestamp, back.matches, back.wins, back.player_cards, back.opponent_cards) == (
        1765414701723, 20, 4, player, opp)


def test_validation_rule_order(spark):
    base = [1, 2, 3, 4, 5, 6, 7, 8]
    cases = [
        (1, None, 1, base, base, "invalid_count"),
        (2, 3, -1, base, base, "negative_count"),
        (3, 0, 1, base, base, "zero_matches"),
        (4, 2, 3, base, base, "wins_exceed_matches"),
        (5, 2, 1, base[:7] + [0], base, "missing_slot"),
        (6, 2, 1, base, base[:7], "missing_slot"),
        (7, 2, 1, [1] + base[1:7] + [1], base, "duplicate_player_card"),
        (8, 2, 1, base, [2] + base[1:], "duplicate_opponent_card"),
        (9, 2, 1, base, base[:7] + [99], "unknown_card"),
        (10, 2, 0, base, base, None),
        (11, 2, 2, base, base, None),
    ]
    df = spark.createDataFrame([c[:5] for c in cases],
                               "msg_offset long, matches int, wins int, player_cards array<int>, opponent_cards array<int>")
    known = M.catalog_id_set(spark.createDataFrame([(i,) for i in range(1, 9)], "card_id int"))
    got = {r.msg_offset: r.reject_reason for r in M.validate(df, known).collect()}
    assert got == {c[0]: c[5] for c in cases}


def test_weighted_battles(spark):
    df = spark.createDataFrame([(1, 5, 2, [1, 2], [3, 4]), (2, 3, 0, [1, 2], [3, 4]), (3, 3, 3, [1, 2], [3, 4])],
                               "msg_offset long, matches int, wins int, player_cards array<int>, opponent_cards array<int>")
    got = sorted((r.msg_offset, r.won_by, r.weight) for r in M.weighted_battles(df).collect())
    assert got == [(1, "opponent", 3), (1, "player", 2), (2, "opponent", 3), (3, "player", 3)]


def test_validation_rule_order_with_catalog_join(spark):
    # The same cases with the catalog checked by a join: a limit of 2 ids
    # forces the join path, which must give the same reasons.
    base = [1, 2, 3, 4, 5, 6, 7, 8]
    cases = [
        (1, None, 1, base, base, "invalid_count"),
        (4, 2, 3, base, base, "wins_exceed_matches"),
        (5, 2, 1, base[:7] + [None], base, "missing_slot"),
        (6, 2, 1, None, base, "missing_slot"),
        (7, 2, 1, [1] + base[1:7] + [1], base, "duplicate_player_card"),
        (9, 2, 1, base, base[:7] + [99], "unknown_card"),
        (12, 2, 1, [99] + base[1:], base, "unknown_card"),
        (13, 2, 1, [99] + base[1:], base, "unknown_card"),
        (10, 2, 0, base, base, None),
        (11, 2, 2, list(reversed(base)), base, None),
    ]
    df = spark.createDataFrame([c[:5] for c in cases],
                               "msg_offset long, matches int, wins int, player_cards array<int>, opponent_cards array<int>")
    catalog = spark.createDataFrame([(i,) for i in range(1, 9)] + [(None,), (3,)], "card_id int")
    assert M.small_catalog_ids(catalog, limit=2) is None
    out = M.validate_against(df, catalog, limit=2)
    assert out.columns == df.columns + ["reject_reason"]
    got = {r.msg_offset: r.reject_reason for r in out.collect()}
    assert got == {c[0]: c[5] for c in cases}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_join_matches_literal(spark, data_root, folder):
    from deckscope.sources.inputs import DataDir
    d = DataDir(spark, f"{data_root}/{folder}")
    events = M.build_events(d.match_submissions())
    literal = M.validate_against(events, d.card_catalog())
    joined = M.validate_against(events, d.card_catalog(), limit=1)
    assert_same_rows(spark_rows(joined), spark_rows(literal))
