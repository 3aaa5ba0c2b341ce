"""How many different players use each card, over any span of days.

Players cannot be added up over days, as someone who plays on two of them counts once.
Each card and day therefore keeps a sketch of its players (HyperLogLog), and sketches of
several days merge into one for the whole span. The daily summary is a table of its own:
a new day adds its rows, and no old battle is read again. Adding the same battles twice
changes no sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: 2**15 registers: a standard error of 0.6%, so 5% is some eight of them.
SKETCH_BITS = 15
#: A card's players of one day are sketched in so many parts, which then merge.
PARTS = 16
SPANS = (1, 7, 28)


def daily_players(battles: DataFrame) -> DataFrame:
    """(card_id, date, players): a sketch of the players who used the card on the date.

    ``battles`` has ``winner_tag`` and ``loser_tag``. Sketching starts after the shuffle:
    before it, every task would build one sketch for each card and date it meets.
    """
    sides = F.array(*[F.struct(F.col(f"{s}_tag").alias("player"), F.array_distinct(F.array_compact(f"{s}_cards")).alias("cards"))
                      for s in ("winner", "loser")])
    plays = (battles.select(F.to_date("battle_time").alias("date"), F.inline(sides))
             .where("player is not null and date is not null")
             .select("date", "player", F.explode("cards").alias("card_id"))
             .withColumn("part", F.pmod(F.xxhash64("player"), F.lit(PARTS))))
    return (plays.repartition("card_id", "date", "part").groupBy("card_id", "date", "part")
            .agg(F.hll_sketch_agg("player", SKETCH_BITS).alias("players"))
            .groupBy("card_id", "date").agg(F.hll_union_agg("players").alias("players")))


def players_over_spans(summary: DataFrame, last_date, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """(card_id, date, players_<n>d ...): different players in the n days up to each date.

    ``summary`` is a table of ``daily_players`` rows; several rows of one card and date
    merge. Every date from a card's first to ``last_date`` has a row.
    """
    daily = summary.groupBy("card_id", "date").agg(F.hll_union_agg("players").alias("players"))
    dates = daily.groupBy("card_id").agg(F.min("date").alias("first")).select(
        "card_id", F.explode(F.sequence("first", F.lit(last_date))).alias("date"))
    dated = dates.join(daily, ["card_id", "date"], "left").withColumn("day", F.unix_date("date"))
    order = Window.partitionBy("card_id").orderBy("day")

    def players(n: int):
        merged = F.hll_union_agg("players").over(order.rangeBetween(1 - n, 0))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("double").alias(f"players_{n}d")

    return dated.select("card_id", "date", *[players(n) for n in spans])
