"""Command-line entry for the batch jobs, for ``spark-submit``.

    spark-submit --py-files deckscope.zip deckscope/cli.py nightly \\
        --input /data/raw --warehouse /data/wh --snapshot /data/serving/next

Every job reads the raw tables from ``--input`` (one ``<table>.parquet`` per
table) and writes below ``--warehouse`` or the paths given. With
``--input-bytes`` the session's shuffle and file partitions are sized for
that much battle log before the job starts.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deckscope.operators import battles as B
from deckscope.operators import decks as D
from deckscope.operators import matches as M
from deckscope.operators import players as P
from deckscope.operators import trends as T
from deckscope.plans import incremental as I
from deckscope.plans import jobs as J
from deckscope.sources.inputs import DataDir
from deckscope.streaming import live_stats as L
from deckscope.streaming import match_stream as MS
from deckscope.streaming.source import MessageSource, read_messages
from deckscope.tuning import apply_scale_settings

# Reports written by the ``report`` job: name -> function of the raw battle log.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "card_daily_trend": lambda log: T.card_daily_trend(B.battles_from_log(log)),
    "mode_card_stats": lambda log: T.mode_card_stats(B.battles_from_log(log, extra=("game_mode",))),
    "arena_card_stats": lambda log: T.arena_card_stats(B.battles_from_log(log, extra=("arena_id",))),
    "player_summary": lambda log: P.player_summary(B.battles_from_log(log, extra=("winner_tag", "loser_tag"))),
    "deck_stats": lambda log: D.deck_stats(B.battles_from_log(log)),
    "ingest_lag_report": B.ingest_lag_report,
}


def run_stats(spark: SparkSession, args) -> None:
    J.card_stats_pipeline(DataDir(spark, args.input).battle_log(), J.Warehouse(args.warehouse))


def run_recommend(spark: SparkSession, args) -> None:
    d = DataDir(spark, args.input)
    wh = J.Warehouse(args.warehouse)
    J.write_card_events(J.ingest_battles(d.battle_log(), wh), wh)
    J.deck_recommend_pipeline(spark, wh, d.serving_cells(), args.snapshot)


def run_nightly(spark: SparkSession, args) -> None:
    d = DataDir(spark, args.input)
    wh = J.Warehouse(args.warehouse)
    stats = J.card_stats_pipeline(d.battle_log(), wh)
    recs = J.recommend_from_events(spark.table(wh.card_events))
    J.publish_cells(J.nightly_cells(d.serving_cells(), stats, recs), args.snapshot)


def run_incremental(spark: SparkSession, args) -> None:
    I.merge_window(spark, DataDir(spark, args.input).battle_log(), I.BattleTables(f"{args.warehouse}/incremental"))


def run_report(spark: SparkSession, args) -> None:
    REPORTS[args.name](DataDir(spark, args.input).battle_log()).write.mode("overwrite").parquet(args.out)


def _key_value(text: str) -> tuple[str, str]:
    key, sep, value = text.partition("=")
    if not sep or not key:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _messages(spark: SparkSession, args) -> DataFrame:
    options = dict(args.option)
    return read_messages(spark, MessageSource(args.source, args.source_path, options), args.topics)


def run_consume(spark: SparkSession, args) -> None:
    """Validate the stream, log accepted events, quarantine the rest; runs until stopped."""
    catalog = DataDir(spark, args.input).card_catalog()
    events, handle = MS.validation_plan(_messages(spark, args), catalog, MS.split_to_folders(args.out))
    MS.run_batches(events, handle, f"{args.out}/checkpoint", args.trigger).awaitTermination()


def run_live_stats(spark: SparkSession, args) -> None:
    """Keep the statistics current from the stream on top of the battle log's totals.

    The baseline is recomputed from the log at every start; snapshots always
    add the stream's running totals to the current baseline.
    """
    d = DataDir(spark, args.input)
    paths = L.LiveStatsPaths(args.out)
    L.write_baseline(B.battles_from_log(d.battle_log()), paths)
    known = M.catalog_id_set(d.card_catalog())
    events = M.accepted(MS.validated_events(_messages(spark, args), known))
    L.start_live_stats(events, paths, args.trigger).awaitTermination()


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="deckscope", description="Card-game battle analytics jobs.")
    jobs = top.add_subparsers(dest="job", required=True)

    def job(name: str, run, help_text: str, needs_warehouse: bool = True):
        p = jobs.add_parser(name, help=help_text)
        p.add_argument("--input", required=True, help="folder with one <table>.parquet per input table")
        if needs_warehouse:
            p.add_argument("--warehouse", required=True, help="folder the job's tables are stored below")
        p.add_argument("--input-bytes", type=int, default=None,
                       help="size of the battle log, to size shuffle and file partitions")
        p.set_defaults(run=run)
        return p

    job("stats", run_stats, "battles, card events and statistics tables, plus stats cells")
    job("recommend", run_recommend, "recommended decks upserted into a serving snapshot").add_argument(
        "--snapshot", required=True, help="folder of the new serving snapshot")
    job("nightly", run_nightly, "statistics and decks upserted into a new serving snapshot").add_argument(
        "--snapshot", required=True, help="folder of the new serving snapshot")
    job("incremental", run_incremental, "merge battles fetched since the last run and refresh the statistics")
    report = job("report", run_report, "write one battle-log report as Parquet", needs_warehouse=False)
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--out", required=True, help="folder of the report")

    def stream_job(name: str, run, help_text: str):
        p = job(name, run, help_text, needs_warehouse=False)
        p.add_argument("--out", required=True, help="folder of the outputs and the stream checkpoint")
        p.add_argument("--source", default="kafka", help="'kafka' or a file format such as 'parquet'")
        p.add_argument("--source-path", default=None, help="folder of message files for a file source")
        p.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", type=_key_value,
                       help="source option, e.g. kafka.bootstrap.servers=host:9092 (repeatable)")
        p.add_argument("--topics", default=None, help="comma-separated topics (all when omitted)")
        p.add_argument("--trigger", default=MS.LIVE_INTERVAL,
                       help=f"micro-batch interval, or '{MS.RUN_ONCE}' to stop at the end of the input")

    stream_job("consume", run_consume, "validate and log the match stream, quarantining rejects")
    stream_job("live-stats", run_live_stats, "keep card statistics current from the match stream")
    return top


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"deckscope-{args.job}").getOrCreate()
    if args.input_bytes is not None:
        apply_scale_settings(spark, args.input_bytes)
    args.run(spark, args)


if __name__ == "__main__":
    main()
