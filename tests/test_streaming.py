"""Stream jobs: restart safety, stream equals batch, replay-safe snapshots."""

import time

import pytest
from pyspark.sql import functions as F

from deckscope.operators import battles as B
from deckscope.operators import matches as M
from deckscope.operators import relations as R
from deckscope.operators import stats as S
from deckscope.operators.decks import complete_winning_decks, deck_card_pairs, opposing_card_pairs
from deckscope.operators.events import card_events
from deckscope.sources.inputs import DataDir
from deckscope.streaming import live_stats as L
from deckscope.workspace import new_run_dir
from tests.compare import assert_same_rows, spark_rows


def _landing(spark, data_dir, parts=5):
    """Split the message table into several files, as a connector would land them."""
    root = new_run_dir(spark, "landing")
    msgs = DataDir(spark, data_dir).match_messages()
    msgs.repartitionByRange(parts, "msg_offset").write.parquet(f"{root}/messages")
    return root


def _batch_live(spark, data_dir, topics=None):
    """Brute-force batch version of the live totals: baseline plus weighted battles."""
    d = DataDir(spark, data_dir)
    battles = B.battles_from_log(d.battle_log())
    msgs = d.match_messages()
    if topics:
        msgs = msgs.where(F.col("topic").isin(topics))
    ok = M.accepted(M.validate(M.parse_messages(msgs), M.catalog_id_set(d.card_catalog())))
    w = M.weighted_battles(ok).collect()
    core = {r.card_id: [r.total_appearances, r.wins] for r in S.card_core_stats(card_events(battles)).collect()}
    pairs = {(r.card_id, r.partner_id): r.cnt for r in
             R.pair_counts(deck_card_pairs(complete_winning_decks(battles))).collect()}
    counters = {(r.card_id, r.counter_id): r.cnt for r in R.counter_counts(opposing_card_pairs(battles)).collect()}
    for r in w:
        for c in r.winner_cards:
            core.setdefault(c, [0, 0])
            core[c][0] += r.weight
            core[c][1] += r.weight
        for c in r.loser_cards:
            core.setdefault(c, [0, 0])
            core[c][0] += r.weight
        for a in r.winner_cards:
            for b in r.winner_cards:
                if a != b:
                    pairs[(a, b)] = pairs.get((a, b), 0) + r.weight
        for a in r.loser_cards:
            for b in r.winner_cards:
                if a != b:
                    counters[(a, b)] = counters.get((a, b), 0) + r.weight
    return core, pairs, counters


def _top3(counts, kind):
    by = {}
    for (a, b), n in counts.items():
        by.setdefault(a, []).append((-n, b))
    out = []
    for a, lst in by.items():
        for rank, (n, b) in enumerate(sorted(lst)[:3], 1):
            out.append((a, kind, rank, b, -n))
    return out


def test_replayed_batch_leaves_snapshot_unchanged(spark, sf001):
    d = DataDir(spark, sf001)
    paths = L.LiveStatsPaths(new_run_dir(spark, "replay"))
    L.write_baseline(B.battles_from_log(d.battle_log()), paths)
    ok = M.accepted(M.validate(M.parse_messages(d.match_messages()), M.catalog_id_set(d.card_catalog())))
    totals = L.running_totals(ok)
    handle = L.publish_snapshots(paths)
    handle(totals, 0)
    first = spark_rows(L.latest_snapshot(spark, paths, "card_stats"))
    handle(totals.limit(3), 0)
    assert spark.read.parquet(paths.commits).count() == 1
    assert_same_rows(spark_rows(L.latest_snapshot(spark, paths, "card_stats")), first)
