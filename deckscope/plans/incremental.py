"""Incremental refresh of the battles and card statistics tables.

Battles are stored by battle date. A run takes the battle-log rows of one window of
``ingested_at``, merges them with the stored battles of the dates they fall on, and writes
those dates anew; all other dates stay as they are. A battle counts once however many
windows or copies hold it, and a late copy may fill in what the stored battle lacked.

Card totals are kept by date as well, so the statistics follow from the totals of all dates
without another look at old battles. A window that runs again finds its battles stored and
changes nothing. How far the log is merged is noted last: a run that dies midway is simply
run again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckscope import schemas
from deckscope.operators import battles as B
from deckscope.operators import stats as S

STORED_BATTLES = T.StructType(schemas.BATTLES.fields + [T.StructField("battle_date", T.DateType())])


@dataclass(frozen=True)
class BattleTables:
    """The tables of one deployment, all below ``root``."""

    root: str

    @property
    def battles(self) -> str:
        return f"{self.root}/battles"

    @property
    def card_totals(self) -> str:
        return f"{self.root}/card_totals"

    @property
    def card_stats(self) -> str:
        return f"{self.root}/card_stats"

    @property
    def progress(self) -> str:
        return f"{self.root}/merged_until"


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def merged_until(spark: SparkSession, tables: BattleTables):
    """The last ingested_at that a finished run covered, or None."""
    done = read_or_none(spark, tables.progress, "ingested_at timestamp")
    return done.agg(F.max("ingested_at")).first()[0] if done is not None else None


def as_log_rows(battles: DataFrame) -> DataFrame:
    """Stored battles with a column for each card slot again, as the log has them."""
    slots = [F.get(side, F.lit(i)).alias(slot) for side, names in (("winner_cards", schemas.WINNER_SLOTS), ("loser_cards", schemas.LOSER_SLOTS))
             for i, slot in enumerate(names)]
    return battles.select("battle_id", "battle_time", "winner_elixir", "loser_elixir", *slots)


def write_dates(rows: DataFrame, path: str) -> None:
    """Replace the battle dates that ``rows`` hold."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("battle_date").parquet(path)


def merge_window(spark: SparkSession, log: DataFrame, tables: BattleTables, low=None, high=None, with_stats: bool = True) -> None:
    """Merge the battle-log rows with low <= ingested_at < high; ``low`` defaults to where the last run ended."""
    low = merged_until(spark, tables) if low is None else low
    window = log
    if low is not None:
        window = window.where(F.col("ingested_at") >= F.lit(low))
    if high is not None:
        window = window.where(F.col("ingested_at") < F.lit(high))
    touched = window.groupBy(F.to_date("battle_time").alias("date")).agg(F.max("ingested_at").alias("last")).collect()
    if not touched:
        return
    on_dates = F.col("battle_date").isin([r.date for r in touched if r.date])
    fresh = window.select("battle_id", "battle_time", "winner_elixir", "loser_elixir", *schemas.WINNER_SLOTS, *schemas.LOSER_SLOTS)
    stored = read_or_none(spark, tables.battles, STORED_BATTLES)
    if stored is not None:
        fresh = fresh.unionByName(as_log_rows(stored.where(on_dates)))
    battles = B.battles_from_log(fresh).withColumn("battle_date", F.to_date("battle_time"))
    # dealt in order, so that each task writes a run of dates and a date has few files
    write_dates(battles.repartitionByRange("battle_date", "battle_id"), tables.battles)
    if with_stats:
        merged = spark.read.schema(STORED_BATTLES).parquet(tables.battles).where(on_dates)
        totals = S.contribution_sums(S.card_contributions(merged, keep=("battle_date",)), by=("battle_date",))
        write_dates(totals, tables.card_totals)
        all_totals = S.add_sums(spark.read.parquet(tables.card_totals))
        S.stats_from_sums(all_totals).write.mode("overwrite").parquet(tables.card_stats)
    last = max(r.last for r in touched)
    spark.createDataFrame([(last,)], "ingested_at timestamp").write.mode("append").parquet(tables.progress)


def ingest_midpoint(log: DataFrame):
    """The midpoint of the ingested_at span of a battle log."""
    span = log.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    return span["lo"] + (span["hi"] - span["lo"]) / 2
