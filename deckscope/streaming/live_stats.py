"""Card statistics kept current from the match stream, on top of a batch baseline.

Each accepted match event becomes weighted battles (the player deck beats
the opponent deck ``wins`` times and loses ``matches - wins`` times). Their
contributions are summed by ONE streaming aggregation keyed by
(kind, card_id, other_id) whose state lives in the query checkpoint:

* kind 'card': appearances and wins of a card,
* kind 'synergy': weighted co-occurrence of two cards in a winning deck,
* kind 'counter': weighted wins of a deck holding ``other_id`` over ``card_id``.

Validation rejects ids outside the catalog, so the state is bounded by
C + 2 * C * (C - 1) rows for a catalog of C cards and needs no watermark.
Rankings cannot be merged incrementally, so full counts are kept and the
top 3 are recomputed in ``foreachBatch``, where the batch baseline is added.
Every batch writes absolute values to a snapshot folder named by its batch
id and then records the id in a commit table; a replayed batch id that is
already committed is skipped, and readers take the newest committed
snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckscope.operators import matches as M
from deckscope.operators import serving as V
from deckscope.operators import stats as S
from deckscope.streaming.match_stream import run_batches

SNAPSHOT_PARTS = ["card_totals", "relations", "card_stats", "cells"]

COMMITS_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("path", T.StringType())]
)


@dataclass(frozen=True)
class LiveStatsPaths:
    """Folders of one live-statistics deployment, all below the shared folder."""

    root: str

    @property
    def baseline(self) -> str:
        return f"{self.root}/baseline_sums"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def commits(self) -> str:
        return f"{self.root}/commits"

    def snapshot(self, batch_id: int) -> str:
        return f"{self.root}/snapshots/batch_id={batch_id}"


def write_baseline(battles: DataFrame, paths: LiveStatsPaths) -> None:
    """Store the batch totals the stream adds to, computed in one pass over the battles."""
    S.battle_sums(battles).write.mode("overwrite").parquet(paths.baseline)


def contributions(accepted_events: DataFrame) -> DataFrame:
    """(kind, card_id, other_id, won, weight) rows of accepted events.

    Each event becomes weighted battles, and each weighted battle yields the
    same rows a recorded battle does, produced by the same single generator,
    carrying the battle's weight.
    """
    battles = M.weighted_battles(accepted_events).select(
        "winner_cards", "loser_cards", "weight",
        F.lit(None).cast("double").alias("winner_elixir"), F.lit(None).cast("double").alias("loser_elixir"),
    )
    return S.card_contributions(battles, keep=("weight",)).select("kind", "card_id", "other_id", "won", "weight")


def running_totals(accepted_events: DataFrame) -> DataFrame:
    """The stateful aggregation: stream totals per (kind, card_id, other_id)."""
    return contributions(accepted_events).groupBy("kind", "card_id", "other_id").agg(
        F.sum("weight").alias("n"), F.sum(F.when(F.col("won") == 1, F.col("weight")).otherwise(0)).alias("w")
    )


def combined_sums(spark: SparkSession, totals: DataFrame, paths: LiveStatsPaths) -> DataFrame:
    """Baseline plus stream totals.

    Streamed events carry no elixir, so the elixir sums and counts, and with
    them the elixir averages, are the baseline's.
    """
    streamed = totals.select(
        "kind", "card_id", "other_id", F.col("n").cast("long").alias("n"), F.col("w").cast("long").alias("w"),
        F.lit(None).cast("double").alias("sw"), F.lit(0).cast("long").alias("cw"),
        F.lit(None).cast("double").alias("sl"), F.lit(0).cast("long").alias("cl"),
    )
    return S.add_sums(spark.read.parquet(paths.baseline), streamed)


def snapshot_tables(sums: DataFrame) -> dict[str, DataFrame]:
    """The published tables derived from combined totals."""
    card_stats = S.stats_from_sums(sums)
    return {
        "card_totals": S.card_totals(sums),
        "relations": S.ranked_relations(sums),
        "card_stats": card_stats,
        "cells": V.stats_cells(card_stats),
    }


def write_snapshot(spark: SparkSession, totals: DataFrame, paths: LiveStatsPaths, target: str) -> None:
    """Write the combined totals once, then every published table from them."""
    combined_sums(spark, totals, paths).write.mode("overwrite").parquet(f"{target}/sums")
    tables = snapshot_tables(spark.read.parquet(f"{target}/sums"))
    tables["card_stats"].write.mode("overwrite").parquet(f"{target}/card_stats")
    tables["card_totals"].write.mode("overwrite").parquet(f"{target}/card_totals")
    tables["relations"].write.mode("overwrite").parquet(f"{target}/relations")
    V.stats_cells(spark.read.parquet(f"{target}/card_stats")).write.mode("overwrite").parquet(
        f"{target}/cells"
    )


def _committed(spark: SparkSession, paths: LiveStatsPaths) -> DataFrame | None:
    try:
        return spark.read.schema(COMMITS_SCHEMA).parquet(paths.commits)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def publish_snapshots(paths: LiveStatsPaths):
    """The foreachBatch handler: one complete, absolute snapshot per batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = _committed(spark, paths)
        if done is not None and done.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return
        target = paths.snapshot(batch_id)
        write_snapshot(spark, batch, paths, target)
        spark.createDataFrame([(int(batch_id), target)], COMMITS_SCHEMA).write.mode("append").parquet(
            paths.commits
        )

    return handle


def start_live_stats(accepted_events: DataFrame, paths: LiveStatsPaths, trigger: str):
    """Start the stream; the baseline must already be written."""
    return run_batches(running_totals(accepted_events), publish_snapshots(paths), paths.checkpoint,
                       trigger, output_mode="complete")


def latest_snapshot(spark: SparkSession, paths: LiveStatsPaths, part: str) -> DataFrame:
    """A table of the newest committed snapshot; the baseline alone when none exists."""
    done = _committed(spark, paths)
    newest = done.agg(F.max("batch_id").alias("b")).first()["b"] if done is not None else None
    if newest is None:
        empty = spark.createDataFrame([], "kind string, card_id int, other_id int, n long, w long")
        return snapshot_tables(combined_sums(spark, empty, paths))[part]
    return spark.read.parquet(f"{paths.snapshot(newest)}/{part}")
