"""Decks that differ in one card only, compared for every possible swap.

Two decks of 8 cards share 7 cards exactly if leaving out one card of each gives the same
rest. Each different deck is therefore listed under its 8 rests, and decks meet in their
rest: no deck is compared with decks that are not similar. A rest has at most one row per
card, so no group outgrows the catalog, however often its decks are played.

Rests are made where they meet: a deck travels once for every three cards that its rests
begin with, which are four, instead of once for each rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_rests(played: DataFrame) -> DataFrame:
    """(rest, completed): the decks that complete each set of 7 cards, where there are two or more.

    ``played`` has one row per different deck with ``cards`` ascending, ``decks`` and
    ``wins``; ``completed`` lists (card, decks, wins) by card.
    """
    one = F.struct(F.col("card"), "decks", "wins")
    # A rest's home is told by its three lowest cards, so the rests of a deck have four homes at most:
    # one without each of its three lowest cards, and one of all others.
    def home_of(three):
        return F.pmod(F.xxhash64(three), F.lit(1 << 16)).cast("int")

    homes = [F.struct(home_of(F.slice(F.array_remove("cards", F.get("cards", F.lit(k))), 1, 3)).alias("home"),
                      F.lit(k).alias("without")) for k in range(3)]
    homes.append(F.struct(home_of(F.slice("cards", 1, 3)).alias("home"), F.lit(3).alias("without")))
    at_home = played.select("cards", "decks", "wins", F.inline(F.array(*homes))).repartition("home")
    left_out = F.slice("cards", F.col("without") + 1, F.when(F.col("without") < 3, 1).otherwise(F.size("cards")))
    return (at_home.select("home", "cards", "decks", "wins", F.explode(left_out).alias("card"))
            .groupBy("home", F.array_remove("cards", F.col("card")).alias("rest"))
            .agg(F.array_sort(F.collect_list(one)).alias("completed"))
            .where(F.size("completed") > 1).drop("home"))


def similar_decks(played: DataFrame) -> DataFrame:
    """(cards, similar): every pair of different decks that share all cards but one, each pair once."""
    pairs = (shared_rests(played).select("rest", F.posexplode("completed").alias("place", "one"), "completed")
             .select("rest", "one", F.explode(F.slice("completed", F.col("place") + 2, F.size("completed"))).alias("other")))
    return pairs.select(*[F.array_sort(F.array_append("rest", F.col(side)["card"])).alias(name)
                          for side, name in (("one", "cards"), ("other", "similar"))])


def card_swaps(played: DataFrame) -> DataFrame:
    """(card_out, card_in, rests, win_rate_out, win_rate_in) for every ordered pair of cards that share a rest.

    A rest played a times with one card and b times with the other weighs a * b / (a + b),
    as the difference of their win rates is then known best. Each pair is summed once and
    listed in both directions.
    """
    pairs = (shared_rests(played).select(F.posexplode("completed").alias("place", "a"), "completed")
             .select("a", F.explode(F.slice("completed", F.col("place") + 2, F.size("completed"))).alias("b")))
    a, b = F.col("a"), F.col("b")
    weight = a["decks"] * b["decks"] / (a["decks"] + b["decks"])
    sums = pairs.groupBy(a["card"].alias("card_a"), b["card"].alias("card_b")).agg(
        F.count("*").alias("rests"), F.sum(weight).alias("weight"),
        F.sum(weight * a["wins"] / a["decks"]).alias("won_a"), F.sum(weight * b["wins"] / b["decks"]).alias("won_b"))
    rates = [F.struct(F.col(f"card_{x}").alias("card_out"), F.col(f"card_{y}").alias("card_in"), "rests",
                      (F.col(f"won_{x}") / F.col("weight")).alias("win_rate_out"),
                      (F.col(f"won_{y}") / F.col("weight")).alias("win_rate_in")) for x, y in ("ab", "ba")]
    return sums.select(F.inline(F.array(*rates)))
