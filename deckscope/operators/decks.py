"""Decks as sets of cards, and the card pairs they imply.

A deck is the set of distinct non-null card ids of one side of a battle; it
is complete when it holds exactly ``deck_size`` cards. Decks come straight
from the battle's arrays, so no regrouping by battle is needed: the pairs
are generated row-locally and only their pre-aggregated counts shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckscope.operators.battles import BATTLES_CTE
from deckscope.schemas import DECK_SIZE


def deck_set(cards: Column) -> Column:
    """Distinct non-null ids of a deck array, sorted ascending."""
    return F.array_sort(F.array_distinct(F.array_compact(cards)))


def winning_decks(battles: DataFrame) -> DataFrame:
    """(battle_id, deck) for every battle with at least one winner card."""
    return (
        battles.select("battle_id", deck_set(F.col("winner_cards")).alias("deck"))
        .where(F.size("deck") > 0)
    )


def winning_decks_from_events(events: DataFrame) -> DataFrame:
    """Rebuild winning decks from a card events table.

    When the events table is bucketed by battle_id the grouping needs no
    shuffle; otherwise the partial aggregate collects sets map-side first.
    """
    return (
        events.where(F.col("won") == 1)
        .select("battle_id", "card_id")
        .groupBy("battle_id")
        .agg(F.array_sort(F.collect_set("card_id")).alias("deck"))
    )


def complete_decks(decks: DataFrame, deck_size: int = DECK_SIZE) -> DataFrame:
    """Keep decks of exactly ``deck_size`` distinct cards."""
    return decks.where(F.size("deck") == F.lit(deck_size))


def complete_winning_decks(battles: DataFrame, deck_size: int = DECK_SIZE) -> DataFrame:
    return complete_decks(winning_decks(battles), deck_size)


def deck_card_pairs(decks: DataFrame) -> DataFrame:
    """Every ordered pair of different cards of each deck: n * (n - 1) rows."""
    return (
        decks.select("battle_id", "deck", F.explode("deck").alias("card_id"))
        .select("battle_id", "card_id", F.explode("deck").alias("partner_id"))
        .where(F.col("card_id") != F.col("partner_id"))
    )


def opposing_card_pairs(battles: DataFrame, deck_size: int = DECK_SIZE) -> DataFrame:
    """(battle_id, card_id, counter_id): a losing card and a different winning card.

    Only battles whose two decks are both complete take part.
    """
    sets = battles.select(
        "battle_id",
        deck_set(F.col("loser_cards")).alias("loser_deck"),
        deck_set(F.col("winner_cards")).alias("winner_deck"),
    ).where((F.size("loser_deck") == deck_size) & (F.size("winner_deck") == deck_size))
    return (
        sets.select("battle_id", "winner_deck", F.explode("loser_deck").alias("card_id"))
        .select("battle_id", "card_id", F.explode("winner_deck").alias("counter_id"))
        .where(F.col("card_id") != F.col("counter_id"))
    )


def played_decks(battles: DataFrame, deck_size: int = DECK_SIZE) -> DataFrame:
    """(cards, decks, wins): how often each complete deck was played and won, both sides counted.

    ``cards`` is ascending, so slot order makes no difference. Equal decks are summed
    map-side; work on decks starts from this table, one row per different deck.
    """
    sides = F.array(
        F.struct(deck_set(F.col("winner_cards")).alias("cards"), F.lit(1).alias("won")),
        F.struct(deck_set(F.col("loser_cards")).alias("cards"), F.lit(0).alias("won")),
    )
    return (
        battles.select(F.inline(sides))
        .where(F.size("cards") == F.lit(deck_size))
        .groupBy("cards")
        .agg(F.count("*").alias("decks"), F.sum("won").cast("long").alias("wins"))
    )


def complete_battles(battles: DataFrame, deck_size: int = DECK_SIZE) -> DataFrame:
    """(winner_deck, loser_deck), both ascending, of the battles whose two decks are complete."""
    return battles.select(
        deck_set(F.col("winner_cards")).alias("winner_deck"), deck_set(F.col("loser_cards")).alias("loser_deck")
    ).where((F.size("winner_deck") == deck_size) & (F.size("loser_deck") == deck_size))


def deck_stats(battles: DataFrame, deck_size: int = DECK_SIZE) -> DataFrame:
    """(deck, appearances, wins, win_rate, avg_elixir) for every complete deck, both sides.

    A mirror match counts the deck twice, once as winner and once as loser.
    The key is the deck's sorted card set and the aggregate is combinable,
    so a deck played in a large share of battles is summed map-side.
    """
    sides = F.array(
        F.struct(deck_set(F.col("winner_cards")).alias("deck"), F.lit(1).alias("won"),
                 F.col("winner_elixir").alias("elixir")),
        F.struct(deck_set(F.col("loser_cards")).alias("deck"), F.lit(0).alias("won"),
                 F.col("loser_elixir").alias("elixir")),
    )
    return (
        battles.select(F.inline(sides))
        .where(F.size("deck") == F.lit(deck_size))
        .groupBy("deck")
        .agg(
            F.count("*").alias("appearances"),
            F.sum("won").cast("long").alias("wins"),
            F.avg("elixir").alias("avg_elixir"),
        )
        .select("deck", "appearances", "wins", (F.col("wins") / F.col("appearances")).alias("win_rate"),
                "avg_elixir")
    )


DECKS_CTE = """
winning_decks AS (
  SELECT battle_id, list_sort(list_distinct(list_filter(winner_cards, lambda x: x IS NOT NULL))) AS deck
  FROM battles
),
losing_decks AS (
  SELECT battle_id, list_sort(list_distinct(list_filter(loser_cards, lambda x: x IS NOT NULL))) AS deck
  FROM battles
),
complete_decks AS (
  SELECT battle_id, deck FROM winning_decks WHERE len(deck) = 8
),
deck_pairs AS (
  SELECT battle_id, card_id, partner_id FROM (
    SELECT battle_id, deck, unnest(deck) AS card_id FROM complete_decks
  ) c, unnest(c.deck) AS p(partner_id)
  WHERE card_id <> partner_id
),
opposing_pairs AS (
  SELECT l.battle_id, l.card_id, w.counter_id FROM
    (SELECT battle_id, unnest(deck) AS card_id FROM losing_decks WHERE len(deck) = 8) l
    JOIN (SELECT battle_id, unnest(deck) AS counter_id FROM winning_decks WHERE len(deck) = 8) w
    ON l.battle_id = w.battle_id
  WHERE l.card_id <> w.counter_id
)"""

_WITH = "WITH " + BATTLES_CTE + ", " + DECKS_CTE
WINNING_DECKS_SQL = _WITH + " SELECT battle_id, deck FROM winning_decks WHERE len(deck) > 0"
COMPLETE_DECKS_SQL = _WITH + " SELECT battle_id, deck FROM complete_decks"
DECK_CARD_PAIRS_SQL = _WITH + " SELECT battle_id, card_id, partner_id FROM deck_pairs"
OPPOSING_CARD_PAIRS_SQL = _WITH + " SELECT battle_id, card_id, counter_id FROM opposing_pairs"
DECK_STATS_SQL = _WITH + """,
sides AS (
  SELECT w.deck, 1 AS won, b.winner_elixir AS elixir FROM winning_decks w JOIN battles b USING (battle_id)
  UNION ALL
  SELECT l.deck, 0 AS won, b.loser_elixir AS elixir FROM losing_decks l JOIN battles b USING (battle_id)
)
SELECT deck, count(*) AS appearances, CAST(sum(won) AS BIGINT) AS wins,
       CAST(sum(won) AS DOUBLE) / count(*) AS win_rate, avg(elixir) AS avg_elixir
FROM sides WHERE len(deck) = 8 GROUP BY deck
"""
