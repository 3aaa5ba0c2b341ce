"""The date on which each card's win rate shifted most, and how easily chance shows such a shift.

Spark reduces the battles to one row per card and date. A card's dates are then looked at
together: every date but the first may split them, and the same search over the dates in
random order tells how often chance alone gives a split as strong.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Random orders tried for each card: the p-value's standard error is at most 0.0036.
ORDERS = 20_000
SHIFTS = "card_id int, split_date date, win_rate_before double, win_rate_after double, p_value double"


def daily_decks(battles: DataFrame) -> DataFrame:
    """(card_id, date, decks, wins): sides holding each card, by UTC date in a UTC session."""
    sides = F.array(F.struct(F.array_distinct(F.array_compact("winner_cards")).alias("cards"), F.lit(1).alias("won")),
                    F.struct(F.array_distinct(F.array_compact("loser_cards")).alias("cards"), F.lit(0).alias("won")))
    return (battles.select(F.to_date("battle_time").alias("date"), F.inline(sides))
            .where("date is not null").select("date", "won", F.explode("cards").alias("card_id"))
            .groupBy("card_id", "date").agg(F.count("*").alias("decks"), F.sum("won").alias("wins")))


def split_scores(decks: np.ndarray, wins: np.ndarray) -> np.ndarray:
    """Score of each split along the last axis: decks before * decks after * squared difference of win rates."""
    n, w = decks.cumsum(-1, dtype=float), wins.cumsum(-1, dtype=float)
    before, after = n[..., :-1], n[..., -1:] - n[..., :-1]
    return (w[..., :-1] * after - (w[..., -1:] - w[..., :-1]) * before) ** 2 / (before * after)


def strongest_shift(decks: np.ndarray, wins: np.ndarray, orders: int = ORDERS, seed: int = 0) -> tuple[int, float]:
    """The place of the first date after the best split, and its p-value over random orders.

    Scores that differ by rounding only count as equal; ties go to the earliest split.
    """
    scores = split_scores(decks, wins)
    enough = scores.max() * (1 - 1e-9)
    rng, reached = np.random.default_rng(seed), 0
    at_once = max(1, 1_000_000 // len(decks))
    for start in range(0, orders, at_once):
        order = rng.random((min(at_once, orders - start), len(decks))).argsort(axis=1)
        reached += int((split_scores(decks[order], wins[order]).max(axis=1) >= enough).sum())
    return int(np.argmax(scores >= enough)) + 1, reached / orders


def win_rate_shifts(battles: DataFrame) -> DataFrame:
    """The strongest split of each card that was played on two dates or more."""
    def judge(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        decks, wins = days["decks"].to_numpy(), days["wins"].to_numpy()
        if len(days) < 2:
            return pd.DataFrame(columns=["card_id", "split_date", "win_rate_before", "win_rate_after", "p_value"])
        card = int(days["card_id"].iloc[0])
        at, p = strongest_shift(decks, wins, seed=abs(card))
        rates = [float(wins[part].sum() / decks[part].sum()) for part in (slice(at), slice(at, None))]
        return pd.DataFrame([(card, days["date"].iloc[at], *rates, p)],
                            columns=["card_id", "split_date", "win_rate_before", "win_rate_after", "p_value"])

    return daily_decks(battles).groupBy("card_id").applyInPandas(judge, SHIFTS)
