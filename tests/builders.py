"""Small input tables built by the tests."""

import datetime as dt

from deckscope import schemas

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def battle_row(battle_id, winner, w_elixir, loser, l_elixir, ingested=None, time=None):
    winner = list(winner) + [None] * (8 - len(winner))
    loser = list(loser) + [None] * (8 - len(loser))
    t = time or T0 + dt.timedelta(minutes=battle_id)
    return (battle_id, t, ingested or t + dt.timedelta(minutes=5), "Ladder", 54000001,
            "#W", 5000, 3, *winner, w_elixir, "#L", 4900, 0, *loser, l_elixir)


def battle_log(spark, rows):
    return spark.createDataFrame(rows, schemas.BATTLE_LOG)


# Three battles small enough to check by hand.
GOLDEN = [
    battle_row(1, [1, 2, 3, 4, 5, 6, 7, 8], 3.0, [5, 6, 7, 8, 9, 10, 11, 13], 4.0),
    battle_row(2, [1, 2, 3, 4, 5, 6, 7, 9], 3.5, [1, 2, 3, 4, 9, 10, 11, 12], 4.5),
    battle_row(3, [1, 2, 5, 6, 9, 10, 11, 12], 4.0, [1, 2, 3, 4, 5, 6, 7, 8], 3.0),
]
