"""Usage and win rate of each card under every version of its catalog entry.

Each battle belongs to the card rows that were in force when it was played. Joining every
played card with its versions by time would sort all plays of a popular card in one task.
Instead plays are first counted by card and time slice, where a slice is a day, cut where
a version begins; then one sorted pass over these counts and the versions together finds
each slice's version. That pass holds at most one row per card, day and version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckscope.workspace import written


def slice_counts(battles: DataFrame, starts: DataFrame) -> DataFrame:
    """(card_id, since, decks, wins): sides holding each card from ``since`` until the next slice.

    Rows with a null ``card_id`` count the battles themselves. ``starts`` has the times
    ``start`` at which slices must be cut, besides midnight.
    """
    cuts = starts.groupBy(F.to_date("start").alias("day")).agg(F.collect_set("start").alias("cuts"))
    dated = battles.withColumn("day", F.to_date("battle_time")).join(cuts, "day", "left")
    last_cut = F.array_max(F.filter("cuts", lambda c: c <= F.col("battle_time")))

    def held(side: str, won: int):
        return F.transform(F.array_distinct(F.array_compact(side)), lambda c: F.struct(c.alias("card_id"), F.lit(won).alias("won")))

    itself = F.array(F.struct(F.lit(None).cast("int").alias("card_id"), F.lit(0).alias("won")))
    rows = F.concat(itself, held("winner_cards", 1), held("loser_cards", 0))
    return (dated.select(F.coalesce(last_cut, F.col("day").cast("timestamp")).alias("since"), F.inline(rows))
            .groupBy("card_id", "since").agg(F.count("*").alias("decks"), F.sum("won").alias("wins")))


def card_version_stats(battles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Battles, decks, wins and rates for every row of the catalog, played or not.

    A version is in force from its ``updated_at`` until the card's next one; the first also
    covers what was played before it. ``battles`` counts all battles of that time, with or
    without the card. Repeated catalog rows are one version.
    """
    versions = catalog.groupBy("card_id", "updated_at").agg(F.max("elixir_cost").alias("elixir_cost"))
    versions = versions.withColumn("next_at", F.lead("updated_at").over(Window.partitionBy("card_id").orderBy("updated_at")))
    starts = versions.select(F.col("updated_at").alias("start")).distinct()
    counts = written(slice_counts(battles, starts), "card-time-slices")

    # each version's plays: the last version that began before the slice, else the first
    plays = counts.where("card_id is not null").select("card_id", F.col("since").alias("at"), "decks", "wins")
    begun = versions.select("card_id", F.col("updated_at").alias("at"), "updated_at")
    order = Window.partitionBy("card_id").orderBy("at", F.col("updated_at").isNull())
    first = F.min("updated_at").over(Window.partitionBy("card_id"))
    used = (plays.unionByName(begun, allowMissingColumns=True)
            .select("card_id", "decks", "wins", F.coalesce(F.last("updated_at", True).over(order), first).alias("updated_at"))
            .groupBy("card_id", "updated_at").agg(F.sum("decks").alias("decks"), F.sum("wins").alias("wins")))

    # battles before each start, summed once over all slices: one row per day and start
    days = counts.where("card_id is null").select(F.col("since").alias("at"), "decks")
    before = (days.unionByName(starts.select(F.col("start").alias("at"), F.lit(0).cast("long").alias("decks")))
              .groupBy("at").agg(F.sum("decks").alias("decks"))
              .select("at", (F.sum("decks").over(Window.orderBy("at")) - F.col("decks")).alias("before")))
    total = F.coalesce(F.lit(days.agg(F.sum("decks")).first()[0]), F.lit(0))
    low, high = before.toDF("updated_at", "low"), before.toDF("next_at", "high")
    is_first = F.row_number().over(Window.partitionBy("card_id").orderBy("updated_at")) == 1
    spans = (versions.withColumn("is_first", is_first).join(low, "updated_at").join(high, "next_at", "left")
             .withColumn("battles", F.coalesce("high", total) - F.when(F.col("is_first"), 0).otherwise(F.col("low"))))
    decks = F.coalesce("decks", F.lit(0))
    return (spans.join(used, ["card_id", "updated_at"], "left")
            .select("card_id", "updated_at", "elixir_cost", "battles", decks.alias("decks"),
                    F.coalesce("wins", F.lit(0)).alias("wins"),
                    F.when(F.col("battles") > 0, decks / (2 * F.col("battles"))).alias("usage_rate"),
                    (F.col("wins") / F.col("decks")).alias("win_rate")))
