"""Card events: one row per card slot of each side of a battle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckscope.operators.battles import BATTLES_CTE


def card_events(battles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Expand battles into (battle_id, card_id, won, slot, elixir).

    A battle gives one row per non-null slot of both decks, won 1 on the
    winning side. Both generators are narrow, so the expansion runs inside
    the scan's stage with no shuffle. Columns named in ``keep`` are carried.
    """
    sides = F.array(
        F.struct(F.lit(1).alias("won"), F.col("winner_cards").alias("cards"),
                 F.col("winner_elixir").alias("elixir")),
        F.struct(F.lit(0).alias("won"), F.col("loser_cards").alias("cards"),
                 F.col("loser_elixir").alias("elixir")),
    )
    per_side = battles.select("battle_id", *keep, F.inline(sides))
    return (
        per_side.select("battle_id", *keep, "won", "elixir",
                        F.posexplode("cards").alias("pos", "card_id"))
        .where(F.col("card_id").isNotNull())
        .select(
            "battle_id",
            *keep,
            "card_id",
            F.col("won").cast("int").alias("won"),
            (F.col("pos") + 1).cast("int").alias("slot"),
            "elixir",
        )
    )


def winning_card_events(events: DataFrame) -> DataFrame:
    """Winning-side events projected to (battle_id, card_id)."""
    return events.where(F.col("won") == 1).select("battle_id", "card_id")


EVENTS_CTE = """
sides AS (
  SELECT battle_id, 1 AS won, winner_cards AS cards, winner_elixir AS elixir FROM battles
  UNION ALL
  SELECT battle_id, 0 AS won, loser_cards AS cards, loser_elixir AS elixir FROM battles
),
slots AS (
  SELECT battle_id, won, elixir, unnest(cards) AS card_id, unnest(range(1, 9)) AS slot FROM sides
),
card_events AS (
  SELECT battle_id, card_id, won, CAST(slot AS INTEGER) AS slot, elixir
  FROM slots WHERE card_id IS NOT NULL
)"""

CARD_EVENTS_SQL = "WITH " + BATTLES_CTE + ", " + EVENTS_CTE + " SELECT * FROM card_events"

WINNING_CARD_EVENTS_SQL = (
    "WITH " + BATTLES_CTE + ", " + EVENTS_CTE
    + " SELECT battle_id, card_id FROM card_events WHERE won = 1"
)
