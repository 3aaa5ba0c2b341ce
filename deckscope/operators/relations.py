"""Synergy and counter relations between cards, and recommended decks.

Pair and counter counts are grouped by (card, other). With a catalog of C
cards there are at most C * (C - 1) keys, so the partial aggregate leaves at
most that many rows per map task whatever the input size, and a hot card
never concentrates raw rows in one reducer. Ranking then runs on the small
count tables; Spark pushes the per-card row limit below the window's shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckscope.operators.battles import BATTLES_CTE
from deckscope.operators.decks import DECKS_CTE

RECOMMENDED_DECK_SIZE = 8
TOP_RELATIONS = 3


def pair_counts(pairs: DataFrame) -> DataFrame:
    """(card_id, partner_id, cnt): complete winning decks holding both cards."""
    return pairs.groupBy("card_id", "partner_id").agg(F.count("*").alias("cnt"))


def counter_counts(opposing: DataFrame) -> DataFrame:
    """(card_id, counter_id, cnt): battles where card_id lost to a deck with counter_id."""
    return opposing.groupBy("card_id", "counter_id").agg(F.count("*").alias("cnt"))


def rank_by_count(counts: DataFrame, other: str, k: int | None = None,
                  key: str = "card_id") -> DataFrame:
    """Number each key's rows 1, 2, ... by cnt descending, then lower ``other``.

    With ``k`` only ranks up to k are kept; the literal bound lets Spark apply
    the limit per partition before the shuffle.
    """
    order = Window.partitionBy(key).orderBy(F.col("cnt").desc(), F.col(other).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(k))
    return ranked


def top_k(counts: DataFrame, other: str, k: int, key: str = "card_id") -> DataFrame:
    """(key, rank, other, cnt) for ranks 1..k."""
    return rank_by_count(counts, other, k, key).select(key, "rank", other, "cnt")


def collect_ranked(top: DataFrame, other: str, out: str, key: str = "card_id") -> DataFrame:
    """Gather each key's ranked ``other`` ids into an array in rank order."""
    gathered = top.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("rank", other))).alias("_ranked")
    )
    return gathered.select(key, F.transform("_ranked", lambda x: x[other]).alias(out))


def recommended_decks(pairs: DataFrame, k: int = RECOMMENDED_DECK_SIZE) -> DataFrame:
    """(card_id, recommended): a card's k most frequent partners, best first."""
    top = top_k(pair_counts(pairs), "partner_id", k)
    return collect_ranked(top, "partner_id", "recommended")


def relation_slots(top: DataFrame, other: str, prefix: str, k: int = TOP_RELATIONS) -> DataFrame:
    """Turn ranked rows into columns ``<prefix>_1 .. <prefix>_k`` per card."""
    return top.groupBy("card_id").agg(
        *[F.max(F.when(F.col("rank") == r, F.col(other))).alias(f"{prefix}_{r}")
          for r in range(1, k + 1)]
    )


RELATIONS_CTE = """
pair_counts AS (
  SELECT card_id, partner_id, CAST(count(*) AS BIGINT) AS cnt FROM deck_pairs GROUP BY ALL
),
partner_rank AS (
  SELECT card_id, partner_id, cnt,
         CAST(row_number() OVER (PARTITION BY card_id ORDER BY cnt DESC, partner_id) AS INTEGER) AS rank
  FROM pair_counts
),
counter_counts AS (
  SELECT card_id, counter_id, CAST(count(*) AS BIGINT) AS cnt FROM opposing_pairs GROUP BY ALL
),
counter_rank AS (
  SELECT card_id, counter_id, cnt,
         CAST(row_number() OVER (PARTITION BY card_id ORDER BY cnt DESC, counter_id) AS INTEGER) AS rank
  FROM counter_counts
)"""

_WITH = "WITH " + BATTLES_CTE + ", " + DECKS_CTE + ", " + RELATIONS_CTE
PAIR_COUNTS_SQL = _WITH + " SELECT * FROM pair_counts"
PARTNER_RANK_SQL = _WITH + " SELECT card_id, partner_id, cnt, rank FROM partner_rank"
TOP_PARTNERS_SQL = _WITH + " SELECT card_id, rank, partner_id, cnt FROM partner_rank WHERE rank <= 8"
TOP_SYNERGIES_SQL = _WITH + " SELECT card_id, rank, partner_id, cnt FROM partner_rank WHERE rank <= 3"
COUNTER_COUNTS_SQL = _WITH + " SELECT * FROM counter_counts"
TOP_COUNTERS_SQL = _WITH + " SELECT card_id, rank, counter_id, cnt FROM counter_rank WHERE rank <= 3"
RECOMMENDED_DECKS_SQL = (
    _WITH + " SELECT card_id, list(partner_id ORDER BY rank) AS recommended"
    " FROM partner_rank WHERE rank <= 8 GROUP BY card_id"
)
RECOMMENDATIONS_SORTED_SQL = RECOMMENDED_DECKS_SQL + " ORDER BY card_id"


def recommendations_sql(battles_cte: str = BATTLES_CTE) -> str:
    """DuckDB statement of the sorted recommendations over the battles of ``battles_cte``."""
    return (
        "WITH " + battles_cte + ", " + DECKS_CTE + ", " + RELATIONS_CTE
        + " SELECT card_id, list(partner_id ORDER BY rank) AS recommended"
        " FROM partner_rank WHERE rank <= 8 GROUP BY card_id ORDER BY card_id"
    )
