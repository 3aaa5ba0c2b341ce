"""From raw battle-log rows to one typed battle per battle id.

The battle log holds exact copies and re-fetches of the same battle. A battle
counts once, so every statistic starts from ``battles_from_log``. The copies
are dropped before the decks are packed into arrays: a hash aggregate over
flat columns keeps the de-duplication in whole-stage codegen and collapses
repeated copies map-side, so even a battle copied a million times costs one
row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckscope.schemas import LOSER_SLOTS, WINNER_SLOTS

BATTLE_COLUMNS = [
    "battle_id",
    "battle_time",
    "winner_cards",
    "winner_elixir",
    "loser_cards",
    "loser_elixir",
]

# Constants of the deterministic subset rule: a multiplicative hash of the
# battle id modulo a prime, compared with the kept fraction of that prime.
SUBSET_PRIME = 1000003
SUBSET_MULTIPLIER = 48271
DEFAULT_SUBSET_FRACTION = 1 / 30


def pack_decks(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Pack the 16 card slot columns into two arrays in slot order."""
    return rows.select(
        "battle_id",
        "battle_time",
        F.array(*WINNER_SLOTS).alias("winner_cards"),
        "winner_elixir",
        F.array(*LOSER_SLOTS).alias("loser_cards"),
        "loser_elixir",
        *extra,
    )


def battles_from_log(log: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct battle_id, decks as arrays with null slots kept.

    Columns named in ``extra`` (such as game_mode) are carried along. Copies
    of a battle describe the same battle, but a copy may miss a value that
    another copy holds. Copies are therefore merged field by field,
    keeping the non-null value, which is also independent of which copy a
    task happens to see first.
    """
    fields = ["battle_time", *WINNER_SLOTS, "winner_elixir", *LOSER_SLOTS, "loser_elixir", *extra]
    merged = log.groupBy("battle_id").agg(*[F.max(c).alias(c) for c in fields])
    return pack_decks(merged, extra)


def subset_predicate(battle_id: Column, fraction: float) -> Column:
    """True for the battles of the deterministic subset.

    The choice depends on the battle id only, so it is the same on any
    partitioning, in any run and for every copy of a battle.
    """
    hashed = ((battle_id % F.lit(SUBSET_PRIME)) * F.lit(SUBSET_MULTIPLIER)) % F.lit(SUBSET_PRIME)
    return hashed.cast("double") < F.lit(float(fraction) * SUBSET_PRIME)


def battle_subset(log: DataFrame, fraction: float = DEFAULT_SUBSET_FRACTION) -> DataFrame:
    """Battles of the deterministic subset.

    The filter runs on raw rows before the de-duplicating shuffle, so the
    dropped battles never cross the network.
    """
    return battles_from_log(log.where(subset_predicate(F.col("battle_id"), fraction)))


# A battle first seen this long after it ended counts as late in the lag report.
LATE_AFTER_SECONDS = 12 * 3600


def ingest_lag_report(log: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per battle date: battles, raw rows, late battles and the largest lag, in seconds.

    A battle's lag is from its end to its first fetch. The per-battle step
    is a hash aggregate over timestamps (fixed-width buffers), merged
    map-side like the de-duplication, so repeated copies cost no shuffle.
    Late battles are what the incremental refresh has to pick up in windows
    after their battle date.
    """
    per_battle = log.groupBy("battle_id").agg(
        F.max("battle_time").alias("battle_time"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.count("*").alias("copies"),
    )
    lag = (F.unix_micros("first_ingested_at") - F.unix_micros("battle_time")) / F.lit(1e6)
    return (
        per_battle.select(F.to_date("battle_time").alias("battle_date"), "copies", lag.alias("lag"))
        .groupBy("battle_date")
        .agg(
            F.count("*").alias("battles"),
            F.sum("copies").cast("long").alias("log_rows"),
            F.count_if(F.col("lag") > F.lit(float(late_after_seconds))).alias("late_battles"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


# DuckDB statement of the same rules, used by the tests as an independent check.
BATTLES_CTE = """
merged AS (
  SELECT battle_id, max(battle_time) AS battle_time,
         max(winner_card1) AS w1, max(winner_card2) AS w2, max(winner_card3) AS w3, max(winner_card4) AS w4,
         max(winner_card5) AS w5, max(winner_card6) AS w6, max(winner_card7) AS w7, max(winner_card8) AS w8,
         max(winner_elixir) AS winner_elixir,
         max(loser_card1) AS l1, max(loser_card2) AS l2, max(loser_card3) AS l3, max(loser_card4) AS l4,
         max(loser_card5) AS l5, max(loser_card6) AS l6, max(loser_card7) AS l7, max(loser_card8) AS l8,
         max(loser_elixir) AS loser_elixir
  FROM battle_log GROUP BY battle_id
),
battles AS (
  SELECT battle_id, battle_time, [w1, w2, w3, w4, w5, w6, w7, w8] AS winner_cards, winner_elixir,
         [l1, l2, l3, l4, l5, l6, l7, l8] AS loser_cards, loser_elixir
  FROM merged
)"""

BATTLES_SQL = "WITH " + BATTLES_CTE + " SELECT * FROM battles"

SUBSET_FILTER_SQL = "CAST(((battle_id % 1000003) * 48271) % 1000003 AS DOUBLE) < (1.0 / 30) * 1000003"

# The battles CTE restricted to the deterministic subset.
SUBSET_BATTLES_CTE = BATTLES_CTE.replace(
    "FROM battle_log GROUP BY battle_id", "FROM battle_log WHERE " + SUBSET_FILTER_SQL + " GROUP BY battle_id"
)

RAW_BATTLES_SQL = """
SELECT battle_id, battle_time,
       [winner_card1, winner_card2, winner_card3, winner_card4,
        winner_card5, winner_card6, winner_card7, winner_card8] AS winner_cards, winner_elixir,
       [loser_card1, loser_card2, loser_card3, loser_card4,
        loser_card5, loser_card6, loser_card7, loser_card8] AS loser_cards, loser_elixir
FROM battle_log
"""

BATTLE_SUBSET_SQL = (
    "WITH " + BATTLES_CTE + " SELECT * FROM battles"
    " WHERE CAST(((battle_id % 1000003) * 48271) % 1000003 AS DOUBLE) < (1.0 / 30) * 1000003"
)

INGEST_LAG_REPORT_SQL = """
WITH per_battle AS (
  SELECT battle_id, max(battle_time) AS battle_time, min(ingested_at) AS first_ingested_at, count(*) AS copies
  FROM battle_log GROUP BY battle_id
)
SELECT CAST(battle_time AS DATE) AS battle_date, count(*) AS battles, CAST(sum(copies) AS BIGINT) AS log_rows,
       count(*) FILTER (WHERE (epoch_us(first_ingested_at) - epoch_us(battle_time)) / 1e6 > 43200) AS late_battles,
       max((epoch_us(first_ingested_at) - epoch_us(battle_time)) / 1e6) AS max_lag_seconds
FROM per_battle GROUP BY CAST(battle_time AS DATE)
"""
