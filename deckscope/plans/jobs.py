"""Nightly batch jobs that write tables: ingest, statistics, recommendations, serving.

Each stage writes its table and the next stage reads that table back, so a
failed stage reruns from the last written table instead of from the raw
log, and long lineages are cut at every write. Tables are external catalog
tables stored below a folder the caller names; a rerun replaces them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.operators import battles as B
from deckscope.operators import decks as D
from deckscope.operators import events as E
from deckscope.operators import relations as R
from deckscope.operators import serving as V
from deckscope.operators import stats as S
from deckscope.sources.files import buckets_for, save_table
from deckscope.workspace import table_name


@dataclass(frozen=True)
class Warehouse:
    """Table names and storage folder of one deployment."""

    root: str
    battles: str = "battles"
    card_events: str = "card_events"
    card_stats: str = "card_stats"
    recommendations: str = "recommended_decks"

    @classmethod
    def fresh(cls, root: str) -> "Warehouse":
        """Table names no other run in this session uses."""
        return cls(root, table_name("battles"), table_name("card_events"), table_name("card_stats"),
                   table_name("recommended_decks"))

    @property
    def totals(self) -> str:
        return f"{self.root}/tables/card_totals"

    def path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"


def ingest_battles(log: DataFrame, wh: Warehouse) -> DataFrame:
    """Write the typed battles table, one row per battle id, partitioned by battle date."""
    battles = B.battles_from_log(log).withColumn("battle_date", F.to_date("battle_time"))
    # Range partitioning on (date, id) gives each task a contiguous run of
    # dates, so the partitioned write makes few files per date.
    parts = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    battles = battles.repartitionByRange(parts, "battle_date", "battle_id")
    stored = save_table(battles, wh.battles, wh.path(wh.battles), fmt="parquet", partition_by=["battle_date"])
    return stored.select(*B.BATTLE_COLUMNS)


def write_card_events(battles: DataFrame, wh: Warehouse, buckets: int | None = None) -> DataFrame:
    """Write the card events table bucketed by battle_id.

    Bucketing co-locates a battle's events, so regrouping them into decks
    (as the recommender does) reads the table without a shuffle. Battles are
    dealt to the buckets before they expand, so one row of each crosses the network.
    Without ``buckets`` the battles are counted first, which is cheap on a stored table.
    """
    buckets = buckets or buckets_for(battles.sparkSession, battles.count())
    return save_table(E.card_events(battles.repartition(buckets, "battle_id")), wh.card_events, wh.path(wh.card_events), fmt="orc",
                      bucket_by="battle_id", buckets=buckets)


def write_card_stats(battles: DataFrame, wh: Warehouse) -> DataFrame:
    """Compute and write the card statistics table, and the totals behind it, from the battles table."""
    S.battle_sums(battles).write.mode("overwrite").parquet(wh.totals)
    totals = battles.sparkSession.read.parquet(wh.totals)
    return save_table(S.stats_from_sums(totals), wh.card_stats, wh.path(wh.card_stats), fmt="parquet")


def publish_cells(cells: DataFrame, target: str) -> DataFrame:
    """Write a serving snapshot folder and return it read back."""
    cells.write.mode("overwrite").parquet(target)
    return cells.sparkSession.read.parquet(target)


def card_stats_pipeline(log: DataFrame, wh: Warehouse) -> DataFrame:
    """Raw log to battles, card events and statistics tables, plus a statistics cells export."""
    battles = ingest_battles(log, wh)
    write_card_events(battles, wh)
    stats = write_card_stats(battles, wh)
    publish_cells(V.stats_cells(stats), f"{wh.root}/exports/stats_cells")
    return stats


def recommend_from_events(events: DataFrame, k: int = R.RECOMMENDED_DECK_SIZE) -> DataFrame:
    """Recommended decks from a card events table: winning events regrouped into decks."""
    decks = D.complete_decks(D.winning_decks_from_events(events))
    return R.recommended_decks(D.deck_card_pairs(decks), k)


def recommend_from_totals(totals: DataFrame, k: int = R.RECOMMENDED_DECK_SIZE) -> DataFrame:
    """Recommended decks from the pair counts that the statistics already hold."""
    ranked = S.ranked_relations(totals.where(F.col("kind") == "synergy"), k)
    return ranked.groupBy("card_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "other_id"))), lambda r: r["other_id"]).alias("recommended"))


def nightly_snapshot(log: DataFrame, old_cells: DataFrame, wh: Warehouse, target: str) -> DataFrame:
    """Raw log to the next serving snapshot, written at ``target``."""
    stats = card_stats_pipeline(log, wh)
    recommended = recommend_from_totals(log.sparkSession.read.parquet(wh.totals))
    return publish_cells(nightly_cells(old_cells, stats, recommended), target)


@dataclass(frozen=True)
class Snapshots:
    """Serving snapshots side by side below ``root``, and a pointer to the current one.

    The pointer is a table to which each finished snapshot adds a row, so readers
    see either the old snapshot or the new one, whole.
    """

    root: str

    def new_folder(self) -> str:
        return f"{self.root}/{table_name('snapshot')}"

    def make_current(self, spark: SparkSession, snapshot: str) -> None:
        """Point readers to ``snapshot``, which must be written completely."""
        row = spark.range(1).select(F.current_timestamp().alias("since"), F.lit(snapshot).alias("snapshot"))
        row.write.mode("append").parquet(f"{self.root}/current")

    def current(self, spark: SparkSession) -> DataFrame:
        """The cells of the current snapshot."""
        pointer = spark.read.parquet(f"{self.root}/current")
        return spark.read.parquet(pointer.agg(F.max_by("snapshot", "since")).first()[0])


def deck_recommend_pipeline(spark: SparkSession, wh: Warehouse, old_cells: DataFrame,
                            snapshot: str, overwrite: bool = False) -> DataFrame:
    """Read the card events table by name, write sorted recommendations, upsert rec:deck1 cells.

    With ``overwrite`` the new snapshot holds only the new cells; by default
    cells of cards absent from the run stay.
    """
    recs = recommend_from_events(spark.table(wh.card_events)).orderBy("card_id")
    stored = save_table(recs, wh.recommendations, wh.path(wh.recommendations), fmt="parquet")
    new_cells = V.deck_cells(stored)
    cells = new_cells if overwrite else V.upsert_cells(old_cells, new_cells)
    publish_cells(cells, snapshot)
    # File splits are packed by size on read, so the stored order is restated.
    return stored.orderBy("card_id")


def nightly_cells(old_cells: DataFrame, stats: DataFrame, recommendations: DataFrame) -> DataFrame:
    """The next serving snapshot: fresh statistics and decks upserted into the old cells."""
    stat_cells = V.stats_cells(stats)
    keys = stats.select(F.col("card_id").cast("string").alias("row_key"))
    with_stats = V.replace_card_families(old_cells, stat_cells, keys)
    return V.upsert_cells(with_stats, V.deck_cells(recommendations))
