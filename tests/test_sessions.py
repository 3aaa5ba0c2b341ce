"""Player sessions against plain Python: whole log, any order of arrival, replays and late battles."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np

from deckscope.streaming import sessions
from tests.builders import T0, battle_log, battle_row
from tests.plain_battles import Battle

BREAK = dt.timedelta(minutes=30)


def plain_sessions(battles):
    plays = defaultdict(list)
    for b in battles:
        if b.winner_tag != b.loser_tag:
            for tag, won in ((b.winner_tag, True), (b.loser_tag, False)):
                if tag is not None:
                    plays[tag].append((b.time, b.battle_id, won))
    out = set()
    for tag, found in plays.items():
        streak, now = 0, None
        for time, _, won in sorted(found):
            if now is None or time - now[1] > BREAK:
                if now:
                    out.add((tag, *now))
                now = [time, time, 0, 0, 0]
            streak = streak + 1 if won else 0
            now[1:] = [time, now[2] + 1, now[3] + won, streak]
        out.add((tag, *now))
    return out


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_order_of_arrival_and_replays_change_nothing(spark, tmp_path):
    rng = np.random.default_rng(8)
    tags, log, battles = [f"#{i}" for i in range(5)] + [None], [], []
    for i in range(150):
        # exact half hours, ties and breaks of just 30 minutes are frequent
        time = T0.replace(hour=22) + dt.timedelta(minutes=int(rng.integers(0, 90)) * 10)
        w, l = rng.choice(len(tags), 2)
        row = list(battle_row(i, [1], 3.0, [2], 3.0, time=time))
        row[5], row[17] = tags[w], tags[l]
        battles.append(Battle(i, time, tags[w], tags[l], [1], [2]))
        log.append(tuple(row))
        if i % 10 == 0:  # two copies, each without one of the tags
            row[5], log[-1] = None, (*log[-1][:17], None, *log[-1][18:])
            log.append(tuple(row))
    order = rng.permutation(len(log))
    handle = sessions.update_sessions(str(tmp_path))
    parts = [battle_log(spark, [log[i] for i in part]) for part in np.array_split(order, 3)]
    for batch_id, part in ((0, parts[0]), (1, parts[1]), (1, parts[1]), (2, parts[2]), (2, parts[2])):
        handle(part, batch_id)
    assert rows(sessions.current_sessions(spark, str(tmp_path))) == plain_sessions(battles)


def test_a_late_battle_joins_two_sessions_and_ends_a_streak(spark, tmp_path):
    def battle(i, minute, winner="#W"):
        row = list(battle_row(i, [1], 3.0, [2], 3.0, time=T0 + dt.timedelta(minutes=minute)))
        row[5], row[17] = winner, None if winner == "#W" else "#W"
        return tuple(row)

    handle = sessions.update_sessions(str(tmp_path))
    handle(battle_log(spark, [battle(1, 0), battle(2, 50), battle(3, 200)]), 0)
    first = {(r.battles, r.win_streak) for r in sessions.current_sessions(spark, str(tmp_path)).collect()}
    assert first == {(1, 1), (1, 2), (1, 3)}
    handle(battle_log(spark, [battle(4, 25, "#X")]), 1)
    after = {(r.battles, r.wins, r.win_streak) for r in sessions.current_sessions(spark, str(tmp_path)).where("player_tag = '#W'").collect()}
    assert after == {(3, 2, 1), (1, 1, 2)}
