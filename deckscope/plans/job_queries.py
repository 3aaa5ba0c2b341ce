"""Registered forms of the table-writing jobs, each of (spark, data_dir).

Each call writes its tables below a fresh run folder in the shared folder
and returns the job's result read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.operators import battles as B
from deckscope.operators import events as E
from deckscope.operators import serving as V
from deckscope.operators.catalog import card_names
from deckscope.plans import incremental as I
from deckscope.plans import jobs as J
from deckscope.sources.files import buckets_for, save_table
from deckscope.sources.inputs import DataDir
from deckscope.workspace import new_run_dir, table_name


def _warehouse(spark: SparkSession, label: str) -> J.Warehouse:
    return J.Warehouse.fresh(new_run_dir(spark, label))


def battle_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw battle log as a typed battles table; a rerun replaces it."""
    return J.ingest_battles(DataDir(spark, data_dir).battle_log(), _warehouse(spark, "battle-ingest"))


def orc_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed battles stored as an ORC catalog table and read back by name."""
    root = new_run_dir(spark, "orc-table")
    name = table_name("battles_orc")
    battles = B.battles_from_log(DataDir(spark, data_dir).battle_log())
    return save_table(battles, name, f"{root}/{name}", fmt="orc")


def card_events_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card events table written by the expansion, read by its catalog name."""
    wh = _warehouse(spark, "card-events")
    log = DataDir(spark, data_dir).battle_log()
    buckets = buckets_for(spark, log.count())
    # copies of a battle are merged in the bucket that its events go to
    J.write_card_events(B.battles_from_log(log.repartition(buckets, "battle_id")), wh, buckets)
    return spark.table(wh.card_events).select("battle_id", "card_id", "won", "slot", "elixir")


def card_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly statistics: battles, card events and statistics tables, plus cells."""
    wh = _warehouse(spark, "card-stats")
    return J.card_stats_pipeline(DataDir(spark, data_dir).battle_log(), wh)


def card_stats_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics written as a typed snapshot and exported as stats and rel cells."""
    wh = _warehouse(spark, "stats-publish")
    battles = B.battles_from_log(DataDir(spark, data_dir).battle_log())
    stats = J.write_card_stats(battles, wh)
    return J.publish_cells(V.stats_cells(stats), f"{wh.root}/exports/stats_cells")


def deck_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: recommended decks from the card events table, upserted into the serving cells."""
    d = DataDir(spark, data_dir)
    wh = _warehouse(spark, "deck-recommend")
    battles = J.ingest_battles(d.battle_log(), wh)
    J.write_card_events(battles, wh)
    return J.deck_recommend_pipeline(spark, wh, d.serving_cells(), f"{wh.root}/serving/snapshot")


def deck_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving snapshot after upserting fresh rec:deck1 cells."""
    d = DataDir(spark, data_dir)
    wh = _warehouse(spark, "deck-publish")
    battles = J.ingest_battles(d.battle_log(), wh)
    J.write_card_events(battles, wh)
    target = f"{wh.root}/serving/snapshot"
    J.deck_recommend_pipeline(spark, wh, d.serving_cells(), target)
    return spark.read.parquet(target)


def nightly_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new serving snapshot beside the old one: fresh stats, relations and decks upserted."""
    d = DataDir(spark, data_dir)
    wh = _warehouse(spark, "nightly-serving")
    return J.nightly_snapshot(d.battle_log(), d.serving_cells(), wh, f"{wh.root}/serving/snapshot-new")


def stats_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 'stats' page request answered from the snapshot that a nightly run has just made current."""
    d = DataDir(spark, data_dir)
    wh = _warehouse(spark, "stats-pages")
    snapshots = J.Snapshots(f"{wh.root}/serving")
    target = snapshots.new_folder()
    J.nightly_snapshot(d.battle_log(), d.serving_cells(), wh, target)
    snapshots.make_current(spark, target)
    requests = d.lookup_requests().where(F.col("page") == "stats")
    return V.stats_pages(requests, V.decode_cells(snapshots.current(spark)), card_names(d.card_catalog()))


def subset_card_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card statistics of the deterministic one-in-thirty battle subset."""
    wh = _warehouse(spark, "subset-stats")
    subset = B.battle_subset(DataDir(spark, data_dir).battle_log())
    stored = save_table(subset, wh.battles, wh.path(wh.battles), fmt="parquet")
    return J.write_card_stats(stored, wh)


def subset_deck_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended decks of the deterministic one-in-thirty battle subset, by card id."""
    wh = _warehouse(spark, "subset-recommend")
    subset = B.battle_subset(DataDir(spark, data_dir).battle_log())
    stored = save_table(subset, wh.battles, wh.path(wh.battles), fmt="parquet")
    recs = J.recommend_from_events(E.card_events(stored)).orderBy("card_id")
    return save_table(recs, wh.recommendations, wh.path(wh.recommendations), fmt="parquet").orderBy("card_id")


def _two_windows(spark: SparkSession, data_dir: str, with_stats: bool, label: str) -> I.BattleTables:
    log = DataDir(spark, data_dir).battle_log()
    tables = I.BattleTables(new_run_dir(spark, label))
    cutoff = I.ingest_midpoint(log)
    I.merge_window(spark, log, tables, high=cutoff, with_stats=with_stats)
    I.merge_window(spark, log, tables, low=cutoff, with_stats=with_stats)
    return tables


def battle_ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The battles table after merging two ingestion windows."""
    tables = _two_windows(spark, data_dir, False, "battles-incremental")
    return spark.read.schema(I.STORED_BATTLES).parquet(tables.battles).select(*B.BATTLE_COLUMNS)


def card_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card statistics refreshed window by window from totals kept by date."""
    return spark.read.parquet(_two_windows(spark, data_dir, True, "stats-incremental").card_stats)
