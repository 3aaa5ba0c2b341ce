"""Do recommended decks foretell the decks that win later?

Winning decks are split by time. Recommendations come from the earlier ones alone and
are compared with the later ones, beside a plain rival: naming the most popular cards.
One pass over the battles counts, for every pair of cards, the earlier and the later
decks that hold both; everything after it works on that table, which has at most one row
per pair of cards.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckscope.operators.decks import deck_set
from deckscope.operators.relations import RECOMMENDED_DECK_SIZE, rank_by_count
from deckscope.schemas import DECK_SIZE
from deckscope.workspace import written

HELD_OUT = timedelta(days=7)


def pairs_before_and_after(battles: DataFrame, since) -> DataFrame:
    """(card_id, partner_id, past, later): complete winning decks holding both, before ``since`` and from then on.

    A card is its own partner in every deck that holds it.
    """
    early = F.coalesce(F.col("battle_time") < F.lit(since), F.lit(False)).cast("int")
    decks = battles.select(deck_set(F.col("winner_cards")).alias("deck"), early.alias("early")).where(
        F.size("deck") == DECK_SIZE)
    return (decks.select("early", "deck", F.explode("deck").alias("card_id"))
            .select("early", "card_id", F.explode("deck").alias("partner_id"))
            .groupBy("card_id", "partner_id")
            .agg(F.sum("early").alias("past"), F.sum(1 - F.col("early")).alias("later")))


def recommendation_backtest(battles: DataFrame, held_out: timedelta = HELD_OUT,
                            k: int = RECOMMENDED_DECK_SIZE) -> DataFrame:
    """How many cards of later winning decks the recommended and the popular cards name, per card.

    Decks of the last ``held_out`` before the latest battle are the later ones. A card's
    popular list is the ``k`` other cards in the most past decks. Hits are summed over the
    later decks with the card; the rates divide them by the cards there were to name.
    """
    latest = battles.agg(F.max("battle_time")).first()[0]
    pairs = written(pairs_before_and_after(battles, latest - held_out if latest else None), "pairs-before-and-after")
    own = F.col("card_id") == F.col("partner_id")
    past = pairs.where(~own & (F.col("past") > 0)).select("card_id", "partner_id", F.col("past").alias("cnt"))
    recommended = rank_by_count(past, "partner_id", k).select("card_id", "partner_id", F.lit(1).alias("recommended"))
    # the k + 1 most popular cards hold every card's k most popular others
    popular = (pairs.where(own & (F.col("past") > 0)).orderBy(F.col("past").desc(), "card_id").limit(k + 1)
               .select(F.col("card_id").alias("partner_id"), F.col("past").alias("cnt"),
                       F.row_number().over(Window.orderBy(F.col("past").desc(), "card_id")).alias("place")))
    later = pairs.where("later > 0")
    # a card that is popular itself leaves its place in its list to the next one
    own_place = popular.select(F.col("partner_id").alias("card_id"), F.col("place").alias("own_place"))
    judged = (later.join(recommended, ["card_id", "partner_id"], "left")
              .join(popular.select("partner_id", "place"), "partner_id", "left")
              .join(own_place, "card_id", "left"))
    named = F.col("place") <= F.when(F.col("own_place") <= k, k + 1).otherwise(k)
    totals = judged.groupBy("card_id").agg(
        F.sum(F.when(own, F.col("later"))).alias("later_decks"),
        F.coalesce(F.sum(F.when(F.col("recommended") == 1, F.col("later"))), F.lit(0)).alias("recommended_hits"),
        F.coalesce(F.sum(F.when(~own & named, F.col("later"))), F.lit(0)).alias("popular_hits"))
    chances = (DECK_SIZE - 1) * F.col("later_decks")
    return totals.select("*", (F.col("recommended_hits") / chances).alias("recommended_rate"),
                         (F.col("popular_hits") / chances).alias("popular_rate"))
