"""Players followed live: playing sessions with battles, wins and winning streaks.

Battles arrive late and in any order, and a late one may lengthen a session, join two, or
end a winning streak that later sessions build on. Sessions are therefore never patched.
Each batch of the stream does three things below one folder:

* ``battles/batch=<n>``: the battles of the batch, by day; a replay overwrites them;
* ``halves``: one row for each player and half hour, made anew for the days the batch touches;
* ``sessions/batch=<n>``: all sessions, put together from the half hours.

Two battles within one half hour are always in one session, so a half hour is the largest
piece that can be counted without looking further. Putting sessions together reads at most
48 rows for a player's day, however much they play, and every step gives the same rows for
the same battles: replays, restarts and the order of arrival make no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckscope.schemas import BATTLE_LOG
from deckscope.streaming.match_stream import run_batches
from deckscope.streaming.source import MessageSource

#: A longer break than this ends a session; pieces of this length hold no such break.
BREAK_SECONDS = 30 * 60
SLIM = ["battle_time", "winner_tag", "loser_tag"]


def one_row_per_battle(log: DataFrame) -> DataFrame:
    """The time and players of each battle, its copies merged value by value."""
    return log.groupBy("battle_id").agg(*[F.max(c).alias(c) for c in SLIM])


def half_hours(battles: DataFrame) -> DataFrame:
    """(player_tag, half, start, end, battles, wins, lost, last_wins, day): play by half hour.

    ``last_wins`` counts the wins after the last loss, all of them if ``lost`` is false.
    Players without a tag and battles of a player against themselves are left out.
    """
    sides = F.array(*[F.struct(F.col(f"{s}_tag").alias("player_tag"), F.lit(s == "winner").alias("won")) for s in ("winner", "loser")])
    plays = (battles.where("battle_time is not null and not winner_tag <=> loser_tag")
             .select("battle_time", F.struct("battle_time", "battle_id").alias("place"), F.inline(sides))
             .where("player_tag is not null")
             .withColumn("half", F.floor(F.unix_seconds("battle_time") / BREAK_SECONDS)))
    last_loss = F.max(F.when(~F.col("won"), F.col("place"))).over(Window.partitionBy("player_tag", "half"))
    after = F.col("won") & (F.col("last_loss").isNull() | (F.col("place") > F.col("last_loss")))
    return (plays.withColumn("last_loss", last_loss).groupBy("player_tag", "half").agg(
        F.min("battle_time").alias("start"), F.max("battle_time").alias("end"), F.count("*").alias("battles"),
        F.count_if("won").alias("wins"), F.bool_or(~F.col("won")).alias("lost"), F.count_if(after).alias("last_wins"))
        .withColumn("day", F.to_date("start")))


def sessions(halves: DataFrame) -> DataFrame:
    """(player_tag, session_start, session_end, battles, wins, win_streak) from rows of ``half_hours``.

    ``win_streak`` is the number of wins in a row up to the session's last battle, earlier
    sessions included.
    """
    order = Window.partitionBy("player_tag").orderBy("half")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(order))
    opened = F.when(pause <= BREAK_SECONDS * 1_000_000, 0).otherwise(1)
    # wins before the present streak: those up to the last loss
    before = F.last(F.when(F.col("lost"), F.col("all_wins") - F.col("last_wins")), True).over(so_far)
    return (halves.withColumn("opened", opened).withColumn("all_wins", F.sum("wins").over(so_far))
            .withColumn("session", F.sum("opened").over(so_far))
            .withColumn("streak", F.col("all_wins") - F.coalesce(before, F.lit(0)))
            .groupBy("player_tag", "session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("battles").alias("battles"),
                 F.sum("wins").alias("wins"), F.max_by("streak", "half").alias("win_streak"))
            .drop("session"))


def _write_by_day(rows: DataFrame, key: str, path: str) -> None:
    """Replace the days that ``rows`` hold; each task writes a run of days, so a day has few files."""
    (rows.repartitionByRange("day", key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def update_sessions(root: str):
    """The handler of one batch of battle-log rows; see the module's text."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = f"{root}/battles/batch={batch_id}"
        _write_by_day(one_row_per_battle(batch).withColumn("day", F.to_date("battle_time")), "battle_id", arrived)
        days = [r.day for r in spark.read.option("basePath", arrived).parquet(arrived).select("day").distinct().collect()]
        known = spark.read.parquet(f"{root}/battles").where(F.col("day").isin(days))
        _write_by_day(half_hours(one_row_per_battle(known)), "player_tag", f"{root}/halves")
        sessions(spark.read.parquet(f"{root}/halves")).write.mode("overwrite").parquet(f"{root}/sessions/batch={batch_id}")

    return handle


def start_sessions(spark: SparkSession, source: MessageSource, root: str, trigger: str):
    """Follow the battle log as a stream, with its checkpoint and tables below ``root``."""
    log = spark.readStream.schema(BATTLE_LOG).options(**source.options).format(source.fmt).load(source.path)
    return run_batches(log.select("battle_id", *SLIM), update_sessions(root), f"{root}/checkpoint", trigger)


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions after the last batch."""
    written = spark.read.parquet(f"{root}/sessions")
    return written.where(F.col("batch") == written.agg(F.max("batch")).first()[0]).drop("batch")
