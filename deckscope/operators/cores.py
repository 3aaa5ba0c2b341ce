"""Card combinations that decks are built around.

Level by level: a set of cards can only be common if every set one card smaller is. Each
level is one pass over the different decks, which counts the candidates made from the
common sets of the level before. With a least share of 1/100 and decks of 8 cards there
are never more than 100 * 70 common sets of one size, however many battles there are, as
each deck holds at most 70 of them; so the candidates can go to every task, and a task
returns one sum for each.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckscope.schemas import DECK_SIZE
from deckscope.workspace import written

SMALLEST_CORE = 3
LEAST_SHARE = 100
CORES = "cards array<int>, decks long, wins long, win_rate double"


def candidates(common: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets one card larger than those of ``common`` whose smaller subsets are all common.

    Sets are ascending tuples; so is the result, in order.
    """
    known, made = set(common), []
    for head, group in groupby(sorted(common), lambda s: s[:-1]):
        ends = [s[-1] for s in group]
        for i, a in enumerate(ends):
            for b in ends[i + 1:]:
                larger = (*head, a, b)
                if all(larger[:k] + larger[k + 1:] in known for k in range(len(head))):
                    made.append(larger)
    return made


def count_sets(played: DataFrame, sets: list[tuple[int, ...]]) -> list[tuple[tuple[int, ...], int, int]]:
    """(set, decks, wins) of those of the ordered ``sets`` that some deck holds in full."""
    ids = np.array(sorted({c for s in sets for c in s}), np.int64)
    place = {c: i for i, c in enumerate(ids.tolist())}
    # sets that differ in their last card only are counted together
    families, at = [], 0
    for head, group in groupby(sets, lambda s: s[:-1]):
        ends = [place[s[-1]] for s in group]
        families.append((at, [place[c] for c in head], ends))
        at += len(ends)

    def count(batches):
        totals = np.zeros((len(sets), 2))
        for batch in batches:
            cards = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            column = np.minimum(np.searchsorted(ids, cards), len(ids) - 1)
            row = np.repeat(np.arange(batch.num_rows), DECK_SIZE)
            known = ids[column] == cards
            holds = np.zeros((batch.num_rows, len(ids)), bool)
            holds[row[known], column[known]] = True
            figures = np.stack([batch.column(1).to_numpy(), batch.column(2).to_numpy()], axis=1).astype(float)
            for start, head, ends in families:
                rows = np.flatnonzero(holds[:, head].all(axis=1))
                totals[start:start + len(ends)] += holds[np.ix_(rows, ends)].T.astype(float) @ figures[rows]
        found = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(totals[found, k].astype(np.int64)) for k in (0, 1))],
                                         ["place", "decks", "wins"])

    sums = (played.select("cards", "decks", "wins").mapInArrow(count, "place long, decks long, wins long")
            .groupBy("place").agg(F.sum("decks"), F.sum("wins")))
    return [(sets[i], decks, wins) for i, decks, wins in sums.collect()]


def deck_cores(played: DataFrame, least_share: int = LEAST_SHARE) -> DataFrame:
    """(cards, decks, wins, win_rate): sets of 3 or more cards in at least one of ``least_share`` decks.

    ``played`` has one row per different complete deck with ``cards`` ascending, ``decks``
    and ``wins``. Subsets of a listed set are listed too. No deck, no row.
    """
    spark = played.sparkSession
    played = written(played, "played-decks")
    total = played.agg(F.coalesce(F.sum("decks"), F.lit(0))).first()[0]
    cards = (played.select(F.explode("cards").alias("card"), "decks").groupBy("card").agg(F.sum("decks").alias("decks"))
             .where(F.col("decks") * least_share >= F.lit(total)))
    common, cores = [(r.card,) for r in cards.collect()], []
    while sets := candidates(common):
        counted = [(s, decks, wins) for s, decks, wins in count_sets(played, sets) if decks * least_share >= total]
        common = [s for s, _, _ in counted]
        cores += [(list(s), decks, wins, wins / decks) for s, decks, wins in counted if len(s) >= SMALLEST_CORE]
    return spark.createDataFrame(cores, CORES)
