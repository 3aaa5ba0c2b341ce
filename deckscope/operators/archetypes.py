"""Played decks sorted into archetypes, each with its typical eight cards.

An archetype has a core of 8 cards, and a deck belongs to the core it shares most cards
with. The search starts from the most played decks as cores and repeats two steps: decks
go to their best core, and each core becomes the 8 cards that most of its decks hold.
Each round adds to the number of shared cards or ends the search, so it always ends, and
never below what it began with.

A round is one pass over the different decks. A task returns one count per archetype and
card, so what reaches the driver does not grow with the decks.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckscope.operators.decks import complete_battles
from deckscope.schemas import DECK_SIZE

ARCHETYPES = 24
Core = tuple[int, ...]


def nearest_core(decks: pa.Array, cores: list[Core]) -> np.ndarray:
    """For each deck the place in ``cores`` of the one it shares most cards with, ties to the first."""
    ids = np.unique(cores)
    member = np.zeros((len(ids) + 1, len(cores)), np.int8)  # the last row stands for cards in no core
    for i, core in enumerate(cores):
        member[np.searchsorted(ids, core), i] = 1
    cards = decks.flatten().to_numpy(zero_copy_only=False)
    at = np.minimum(np.searchsorted(ids, cards), len(ids) - 1)
    at[ids[at] != cards] = len(ids)
    return member[at].reshape(-1, DECK_SIZE, len(cores)).sum(axis=1, dtype=np.int8).argmax(axis=1)


def cards_by_core(played: DataFrame, cores: list[Core]) -> dict[int, Counter]:
    """How many played decks of each core's archetype hold each card."""
    def count(batches):
        totals: dict[tuple[int, int], int] = defaultdict(int)
        for batch in batches:
            core = np.repeat(nearest_core(batch.column(0), cores), DECK_SIZE)
            cards = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            keys, which = np.unique(np.stack([core, cards]), axis=1, return_inverse=True)
            decks = np.bincount(which.ravel(), np.repeat(batch.column(1).to_numpy(), DECK_SIZE))
            for place, card, n in zip(*keys.tolist(), decks.tolist(), strict=True):
                totals[place, card] += int(n)
        yield pa.RecordBatch.from_pylist([{"core": c, "card": k, "decks": n} for (c, k), n in totals.items()], schema)

    schema = pa.schema([("core", pa.int32()), ("card", pa.int32()), ("decks", pa.int64())])
    found: dict[int, Counter] = defaultdict(Counter)
    sums = played.select("cards", "decks").mapInArrow(count, "core int, card int, decks long")
    for core, card, decks in sums.groupBy("core", "card").agg(F.sum("decks")).collect():
        found[core][card] = decks
    return found


def find_cores(played: DataFrame, archetypes: int = ARCHETYPES) -> list[Core]:
    """Cores that no deck would leave for another one and no card outside would replace one inside.

    ``played`` has one row per different deck with ``cards`` ascending and ``decks``; it
    is read once a round, so it should be a written table. No deck, no core.
    """
    top = played.orderBy(F.col("decks").desc(), "cards").select("cards").limit(archetypes)
    cores = [tuple(r.cards) for r in top.collect()]
    gain = len(cores)
    while gain:
        gain, better = 0, list(cores)
        for i, count in cards_by_core(played, cores).items():
            typical = sorted(count, key=lambda card: (-count[card], card))[:DECK_SIZE]
            gained = sum(count[c] for c in typical) - sum(count[c] for c in cores[i])
            if gained:
                gain, better[i] = gain + gained, tuple(sorted(typical))
        cores = better
    return cores


def _core(place: str, cores: list[Core]) -> Column:
    known = F.array(*[F.array(*map(F.lit, core)) for core in cores]).cast("array<array<int>>")
    return F.get(known, F.col(place))


def deck_archetypes(played: DataFrame, cores: list[Core]) -> DataFrame:
    """(cards, core, decks, wins): each different deck with its archetype's core."""
    def place(batches):
        for batch in batches:
            yield batch.append_column("place", pa.array(nearest_core(batch.column(0), cores).astype(np.int32)))

    placed = played.select("cards", "decks", "wins").mapInArrow(place, "cards array<int>, decks long, wins long, place int")
    return placed.select("cards", _core("place", cores).alias("core"), "decks", "wins")


def archetype_matchups(battles: DataFrame, cores: list[Core]) -> DataFrame:
    """(core, opponent, battles, wins): how often each archetype met and beat each other one.

    Every battle between complete decks counts for both sides, also within an archetype.
    """
    def place(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(nearest_core(c, cores).astype(np.int32)) for c in batch.columns],
                                             ["winner", "loser"])

    met = complete_battles(battles).mapInArrow(place, "winner int, loser int").groupBy("winner", "loser").count()
    both = F.array(*[F.struct(_core(one, cores).alias("core"), _core(other, cores).alias("opponent"), F.col("count"), F.lit(won).alias("won"))
                     for one, other, won in (("winner", "loser", 1), ("loser", "winner", 0))])
    return met.select(F.inline(both)).groupBy("core", "opponent").agg(
        F.sum("count").alias("battles"), F.sum(F.col("count") * F.col("won")).alias("wins"))
