"""Card usage and win rate broken down by battle date, game mode and arena.

Balance changes (a card update, a new card) show up as a change in a card's
daily win rate or usage; game modes differ in which cards work, and arenas
show how card choice changes as players climb. Both are
one aggregate over the card events, keyed by a low-cardinality column and
the card, so the partial aggregate keeps the shuffle small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckscope.operators.events import card_events


def _usage(events: DataFrame, by: str) -> DataFrame:
    return (
        events.groupBy(by, "card_id")
        .agg(F.count("*").alias("total_appearances"), F.count_if(F.col("won") == 1).alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("total_appearances"))
    )


def card_daily_trend(battles: DataFrame) -> DataFrame:
    """(battle_date, card_id, total_appearances, wins, win_rate); dates in the session time zone."""
    dated = battles.withColumn("battle_date", F.to_date("battle_time"))
    return _usage(card_events(dated, keep=("battle_date",)), "battle_date")


def mode_card_stats(battles: DataFrame) -> DataFrame:
    """(game_mode, card_id, total_appearances, wins, win_rate); battles must carry game_mode."""
    return _usage(card_events(battles, keep=("game_mode",)), "game_mode")


def arena_card_stats(battles: DataFrame) -> DataFrame:
    """(arena_id, card_id, total_appearances, wins, win_rate); battles must carry arena_id."""
    return _usage(card_events(battles, keep=("arena_id",)), "arena_id")


# DuckDB statements of the same rules, used by the tests as an independent check.
_EVENTS_BY = """
WITH merged AS (
  SELECT battle_id, max(battle_time) AS battle_time, max(game_mode) AS game_mode, max(arena_id) AS arena_id,
         max(winner_card1) AS w1, max(winner_card2) AS w2, max(winner_card3) AS w3, max(winner_card4) AS w4,
         max(winner_card5) AS w5, max(winner_card6) AS w6, max(winner_card7) AS w7, max(winner_card8) AS w8,
         max(loser_card1) AS l1, max(loser_card2) AS l2, max(loser_card3) AS l3, max(loser_card4) AS l4,
         max(loser_card5) AS l5, max(loser_card6) AS l6, max(loser_card7) AS l7, max(loser_card8) AS l8
  FROM battle_log GROUP BY battle_id
),
events AS (
  SELECT CAST(battle_time AS DATE) AS battle_date, game_mode, arena_id, 1 AS won,
         unnest([w1, w2, w3, w4, w5, w6, w7, w8]) AS card_id FROM merged
  UNION ALL
  SELECT CAST(battle_time AS DATE) AS battle_date, game_mode, arena_id, 0 AS won,
         unnest([l1, l2, l3, l4, l5, l6, l7, l8]) AS card_id FROM merged
)
SELECT {by}, card_id, count(*) AS total_appearances, count(*) FILTER (WHERE won = 1) AS wins,
       CAST(count(*) FILTER (WHERE won = 1) AS DOUBLE) / count(*) AS win_rate
FROM events WHERE card_id IS NOT NULL GROUP BY {by}, card_id
"""

CARD_DAILY_TREND_SQL = _EVENTS_BY.format(by="battle_date")
MODE_CARD_STATS_SQL = _EVENTS_BY.format(by="game_mode")
ARENA_CARD_STATS_SQL = _EVENTS_BY.format(by="arena_id")


def new_card_adoption(battles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Usage and win rate of each card released inside the battles' span, by whole days since release.

    The release list is a part of the card catalog, which does not grow with
    the battles. Each battle meets the cards already released then, and the
    rows are counted where they arise, so only one row per card and day is
    shuffled. A day with battles but without the card has a usage rate of 0.
    """
    span = battles.agg(F.min("battle_time").alias("first"), F.max("battle_time").alias("last"))
    released = catalog.groupBy("card_id").agg(F.max_by("released_at", "updated_at").alias("released_at"))
    new = released.join(span, F.col("released_at").between(F.col("first"), F.col("last"))).select("card_id", "released_at")
    won, lost = (F.coalesce(F.array_contains(side, F.col("card_id")), F.lit(False)).cast("long")
                 for side in ("winner_cards", "loser_cards"))
    days = (F.unix_micros("battle_time") - F.unix_micros("released_at")) / F.lit(86_400_000_000)
    return (
        battles.join(new, F.col("battle_time") >= F.col("released_at"))
        .groupBy("card_id", F.floor(days).cast("int").alias("days_since_release"))
        .agg(F.count("*").alias("battles"), F.sum(won + lost).alias("decks"), F.sum(won).alias("wins"))
        .withColumns({"usage_rate": F.col("decks") / (2 * F.col("battles")),
                      "win_rate": F.col("wins") / F.nullif(F.col("decks"), F.lit(0))})
    )
