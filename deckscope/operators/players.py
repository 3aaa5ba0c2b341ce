"""Per-player deck usage: how often each player plays each deck, and their favourite deck.

A deck is identified by its set of cards: the sorted distinct non-null ids of
one side, so slot order and repeated or missing slots do not split a deck.

Player activity is heavily skewed: one tag can take part in a large share of
all battles. Every step is therefore a combinable aggregate: counts per
(tag, deck), then per-tag sums and a minimum over a struct that picks the
favourite deck. A hot tag is pre-aggregated map-side, so no task ever holds
its battles or sorts all of its decks, as a ranking window partitioned by
tag would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckscope.operators.battles import BATTLES_CTE
from deckscope.operators.decks import deck_set


def player_sides(battles: DataFrame) -> DataFrame:
    """(player_tag, deck, won): one row per side of a battle whose player tag is known.

    ``battles`` must carry winner_tag and loser_tag.
    """
    sides = F.array(
        F.struct(F.col("winner_tag").alias("player_tag"), F.col("winner_cards").alias("cards"),
                 F.lit(1).alias("won")),
        F.struct(F.col("loser_tag").alias("player_tag"), F.col("loser_cards").alias("cards"),
                 F.lit(0).alias("won")),
    )
    return (
        battles.select(F.inline(sides))
        .where(F.col("player_tag").isNotNull())
        .select("player_tag", deck_set(F.col("cards")).alias("deck"), "won")
    )


def player_deck_usage(battles: DataFrame) -> DataFrame:
    """(player_tag, deck, battles, wins) for every deck a player used."""
    return player_sides(battles).groupBy("player_tag", "deck").agg(
        F.count("*").alias("battles"), F.sum("won").cast("long").alias("wins")
    )


def player_summary(battles: DataFrame) -> DataFrame:
    """One row per player: battles, wins, win rate, decks used, and the favourite deck.

    The favourite deck is the one played most; ties go to the deck with more
    wins, then to the smaller deck in array order, so the choice does not
    depend on partitioning.
    """
    usage = player_deck_usage(battles)
    favourite = F.min(
        F.struct(
            (-F.col("battles")).alias("neg_battles"),
            (-F.col("wins")).alias("neg_wins"),
            F.col("deck").alias("deck"),
        )
    )
    totals = usage.groupBy("player_tag").agg(
        F.sum("battles").alias("battles"),
        F.sum("wins").alias("wins"),
        F.count("*").alias("decks_used"),
        favourite.alias("fav"),
    )
    return totals.select(
        "player_tag",
        F.col("battles").cast("long").alias("battles"),
        F.col("wins").cast("long").alias("wins"),
        (F.col("wins") / F.col("battles")).alias("win_rate"),
        F.col("decks_used").cast("long").alias("decks_used"),
        F.col("fav.deck").alias("favourite_deck"),
        (-F.col("fav.neg_battles")).cast("long").alias("favourite_deck_battles"),
        (-F.col("fav.neg_wins")).cast("long").alias("favourite_deck_wins"),
    )


# DuckDB statements of the same rules, used by the tests as an independent check.
_TAGGED_BATTLES_CTE = BATTLES_CTE.replace(
    "max(loser_elixir) AS loser_elixir\n",
    "max(loser_elixir) AS loser_elixir, max(winner_tag) AS winner_tag, max(loser_tag) AS loser_tag\n",
).replace(
    "loser_elixir\n  FROM merged", "loser_elixir, winner_tag, loser_tag\n  FROM merged"
)

_USAGE_CTE = """,
sides AS (
  SELECT winner_tag AS player_tag, list_sort(list_distinct(winner_cards)) AS deck, 1 AS won FROM battles
  UNION ALL
  SELECT loser_tag AS player_tag, list_sort(list_distinct(loser_cards)) AS deck, 0 AS won FROM battles
),
usage AS (
  SELECT player_tag, deck, count(*) AS battles, CAST(sum(won) AS BIGINT) AS wins
  FROM sides WHERE player_tag IS NOT NULL GROUP BY player_tag, deck
)"""

PLAYER_DECK_USAGE_SQL = "WITH " + _TAGGED_BATTLES_CTE + _USAGE_CTE + " SELECT * FROM usage"

PLAYER_SUMMARY_SQL = "WITH " + _TAGGED_BATTLES_CTE + _USAGE_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_tag ORDER BY battles DESC, wins DESC, deck ASC) AS rn
  FROM usage
)
SELECT player_tag, CAST(sum(battles) AS BIGINT) AS battles, CAST(sum(wins) AS BIGINT) AS wins,
       CAST(sum(wins) AS DOUBLE) / sum(battles) AS win_rate, count(*) AS decks_used,
       max(CASE WHEN rn = 1 THEN deck END) AS favourite_deck,
       max(CASE WHEN rn = 1 THEN battles END) AS favourite_deck_battles,
       max(CASE WHEN rn = 1 THEN wins END) AS favourite_deck_wins
FROM ranked GROUP BY player_tag
"""
