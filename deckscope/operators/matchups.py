"""How often each card beats each other card, with rare matchups drawn towards even.

A card that beat another twice in two meetings is not its perfect counter. The true win
rates of all matchups are taken to follow one bell around one half, a Beta(k, k)
distribution, and k is fitted to all matchups together: the more alike they are, the
larger k, and the more meetings it takes to move a single win rate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckscope.workspace import written

#: The narrowest and widest bell considered, and how many values of k one pass compares.
LEAST_K, MOST_K, TRIED = 1.0, 1e6, 65
MATCHUPS = "card_id int, opponent_id int, wins long, losses long, win_rate double, low double, high double"


def met_cards(battles: DataFrame) -> DataFrame:
    """(card_id, opponent_id, wins, losses) with ``card_id`` below ``opponent_id``, for cards that met.

    A pair counts once for each battle and direction; a battle may count in both.
    """
    distinct = [F.array_distinct(F.array_compact(c)).alias(c) for c in ("winner_cards", "loser_cards")]
    pairs = (battles.select(*distinct).select("loser_cards", F.explode("winner_cards").alias("w"))
             .select("w", F.explode("loser_cards").alias("l")).where("w <> l"))
    return pairs.groupBy(F.least("w", "l").alias("card_id"), F.greatest("w", "l").alias("opponent_id")).agg(
        F.count_if(F.col("w") < F.col("l")).alias("wins"), F.count_if(F.col("w") > F.col("l")).alias("losses"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 1: Stirling's series, after eight steps up."""
    steps = sum(np.log(x + i) for i in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - steps


def fit_k(met: DataFrame) -> float:
    """The k under which the observed wins are most probable, the largest if several are.

    Each pass scores a range of values, and the next one looks closer around the best.
    """
    low, high = np.log(LEAST_K), np.log(MOST_K)
    while high - low > 1e-4:
        tried = np.exp(np.linspace(low, high, TRIED))

        def score(batches, tried=tried):
            total = np.zeros(len(tried))
            even = log_gamma(2 * tried) - 2 * log_gamma(tried)
            for batch in batches:
                wins, losses = (c.to_numpy().astype(float) for c in batch.columns)
                for i, k in enumerate(tried):
                    total[i] += (log_gamma(wins + k) + log_gamma(losses + k) - log_gamma(wins + losses + 2 * k) + even[i]).sum()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(tried))), pa.array(total)], ["place", "score"])

        scores = np.zeros(TRIED)
        for place, total in (met.select("wins", "losses").mapInArrow(score, "place long, score double")
                             .groupBy("place").agg(F.sum("score")).collect()):
            scores[place] = total
        best = TRIED - 1 - int(np.argmax(scores[::-1]))
        low, high = np.log(tried[max(best - 1, 0)]), np.log(tried[min(best + 1, TRIED - 1)])
    return float(np.exp(high if high == np.log(MOST_K) else (low + high) / 2))


def beta_range(a: np.ndarray, b: np.ndarray, points: tuple[float, float] = (0.025, 0.975)) -> np.ndarray:
    """Points of Beta(a, b) distributions for a, b >= 1, one row for each: the density is summed over the log odds."""
    grid = np.linspace(-16, 16, 4001)
    found = np.empty((len(a), len(points)))
    for i, (x, y) in enumerate(zip(a, b, strict=True)):
        odds = np.log(x / y) + grid * np.sqrt(1 / x + 1 / y)
        log_density = -x * np.logaddexp(0, -odds) - y * np.logaddexp(0, odds)
        density = np.exp(log_density - log_density.max())
        below = np.concatenate([[0.0], np.cumsum((density[1:] + density[:-1]) / 2)])
        found[i] = 1 / (1 + np.exp(-np.interp(np.multiply(points, below[-1]), below, odds)))
    return found


def card_matchups(battles: DataFrame) -> DataFrame:
    """Wins, losses and the drawn-in win rate with its 95% range, for every ordered pair of cards that met."""
    met = written(met_cards(battles), "card-matchups")
    k = fit_k(met)

    def judge(batches):
        for batch in batches:
            one, other, wins, losses = (c.to_numpy() for c in batch.columns)
            low, high = beta_range(wins + k, losses + k).T
            rate = (wins + k) / (wins + losses + 2 * k)
            columns = [(one, other), (other, one), (wins, losses), (losses, wins), (rate, 1 - rate), (low, 1 - high), (high, 1 - low)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns],
                                             ["card_id", "opponent_id", "wins", "losses", "win_rate", "low", "high"])

    return met.mapInArrow(judge, MATCHUPS)
