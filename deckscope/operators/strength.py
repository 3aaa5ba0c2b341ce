"""How much each card itself adds to a deck's chance of winning.

A strong card lifts the win rate of every card it is played with, so raw win rates
mix a card's own effect with that of its company. Here each card has a strength, a
deck is as strong as the sum of its cards, and the odds of winning a battle are the
exponential of the difference between the two decks (a paired-comparison regression).
The strengths minimise the log loss over all battles plus half their squared sum,
which keeps rare cards near zero and makes the solution unique.

The solver is Newton's method. Each pass over the battles sums the loss, its gradient
(one number per card) and its curvature (one number per pair of cards); the driver only
solves the small linear system. A task holds one sum per card pair, whatever the number
of battles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckscope.operators.decks import complete_battles
from deckscope.schemas import DECK_SIZE
from deckscope.workspace import written

#: Largest last step: the error left after it is of the order of its square.
TOLERANCE = 1e-5
_SIDES = np.repeat([1.0, -1.0], DECK_SIZE)
_ONE, _OTHER = np.triu_indices(2 * DECK_SIZE)
# the sum is mirrored, so a slot paired with itself counts half
_SIGNS = _SIDES[_ONE] * _SIDES[_OTHER] * np.where(_ONE == _OTHER, 0.5, 1.0)


def loss_sums(battles: DataFrame, cards: np.ndarray, strengths: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log loss over all battles with its gradient and curvature at ``strengths``.

    ``battles`` has ``winner_deck`` and ``loser_deck``; ``cards`` are all their ids, ascending.
    """
    n = len(cards)

    def sums(batches):
        loss, gradient, curvature = 0.0, np.zeros(n), np.zeros(n * n)
        for batch in batches:
            ids = np.hstack([c.flatten().to_numpy(zero_copy_only=False).reshape(-1, DECK_SIZE) for c in batch.columns])
            at = np.searchsorted(cards, ids)
            lead = strengths[at] @ _SIDES
            upset = 1 / (1 + np.exp(lead))
            loss += float(np.logaddexp(0, -lead).sum())
            gradient -= np.bincount(at.ravel(), np.outer(upset, _SIDES).ravel(), n)
            pairs = at[:, _ONE] * n + at[:, _OTHER]
            weights = np.outer(upset * (1 - upset), _SIGNS)
            curvature += np.bincount(pairs.ravel(), weights.ravel(), n * n)
        values = np.concatenate([[loss], gradient, curvature])
        filled = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(values[filled])], ["place", "value"])

    found = (battles.select("winner_deck", "loser_deck").mapInArrow(sums, "place long, value double")
             .groupBy("place").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros(1 + n + n * n)
    total[found["place"]] = found["value"]
    half = total[1 + n:].reshape(n, n)
    return total[0], total[1:1 + n], half + half.T


def fit_strengths(battles: DataFrame, cards: np.ndarray) -> np.ndarray:
    """The strengths that minimise log loss plus half their squared sum.

    A step that does not lower the objective is halved, so the search cannot run away
    where a card has only won.
    """
    now, step = np.zeros(len(cards)), np.zeros(len(cards))
    best = np.inf
    while True:
        loss, gradient, curvature = loss_sums(battles, cards, now + step)
        value = loss + ((now + step) ** 2).sum() / 2
        if value > best + 1e-9 * abs(best) and np.abs(step).max() > TOLERANCE:
            step /= 2
            continue
        now, best = now + step, value
        step = -np.linalg.solve(curvature + np.eye(len(cards)), gradient + now)
        if not len(cards) or np.abs(step).max() < TOLERANCE:
            return now + step


def card_strength(battles: DataFrame) -> DataFrame:
    """(card_id, decks, odds): how often a card was played and the factor by which it multiplies a deck's odds.

    Only battles between two complete decks count. A card on both sides has no effect
    there. Without such battles the result is empty.
    """
    spark = battles.sparkSession
    compared = written(complete_battles(battles), "compared-decks")
    sides = F.array("winner_deck", "loser_deck")
    counts = (compared.select(F.explode(F.flatten(sides)).alias("card_id")).groupBy("card_id")
              .agg(F.count("*").alias("decks")).orderBy("card_id").toPandas())
    cards = counts["card_id"].to_numpy(np.int64)
    odds = np.exp(fit_strengths(compared, cards)) if len(cards) else []
    rows = [(int(c), int(d), float(o)) for c, d, o in zip(cards, counts["decks"], odds, strict=True)]
    return spark.createDataFrame(rows, "card_id int, decks long, odds double")
