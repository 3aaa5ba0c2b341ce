"""Questions about cards and decks that need more than counting, each of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.operators import archetypes as A
from deckscope.operators import reach
from deckscope.operators.backtest import recommendation_backtest
from deckscope.operators.battles import battles_from_log
from deckscope.operators.cores import deck_cores
from deckscope.operators.decks import played_decks
from deckscope.operators.matchups import card_matchups
from deckscope.operators.shifts import win_rate_shifts
from deckscope.operators.strength import card_strength
from deckscope.operators.swaps import card_swaps
from deckscope.operators.versions import card_version_stats as version_stats
from deckscope.sources.inputs import DataDir
from deckscope.workspace import new_run_dir, written


def _battles(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return battles_from_log(DataDir(spark, data_dir).battle_log(), extra)


def card_strength_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's own effect on the odds of winning, apart from the cards it is played with and against."""
    return card_strength(_battles(spark, data_dir))


def deck_core_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every set of three or more cards that one deck in a hundred holds, with its win rate."""
    return deck_cores(played_decks(_battles(spark, data_dir)))


def deck_recommend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended decks against merely popular cards, judged by the last week's winning decks."""
    battles = _battles(spark, data_dir).select("battle_id", "battle_time", "winner_cards")
    return recommendation_backtest(written(battles, "winning-sides"))


def card_version_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage and win rate of each card while each version of its catalog entry was in force."""
    return version_stats(_battles(spark, data_dir), DataDir(spark, data_dir).card_catalog())


def card_swap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How decks fare that differ in one card only, for every pair of cards."""
    return card_swaps(played_decks(_battles(spark, data_dir)))


def deck_archetype_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deck with its archetype's core; a table beside it tells which archetype beats which."""
    out = new_run_dir(spark, "archetypes")
    battles = written(_battles(spark, data_dir).select("winner_cards", "loser_cards"), "battle-decks")
    played = written(played_decks(battles), "played-decks")
    cores = A.find_cores(played)
    A.archetype_matchups(battles, cores).write.parquet(f"{out}/matchups")
    A.deck_archetypes(played, cores).write.parquet(f"{out}/decks")
    return spark.read.parquet(f"{out}/decks")


def card_matchup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each card beats each other one, rare matchups drawn towards even."""
    return card_matchups(_battles(spark, data_dir))


def balance_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date on which each card's win rate shifted most, with the odds that chance did it."""
    return win_rate_shifts(_battles(spark, data_dir))


def card_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different players of each card per day, week and four weeks, from a stored daily summary."""
    out = new_run_dir(spark, "card-reach")
    log = DataDir(spark, data_dir).battle_log()
    reach.daily_players(battles_from_log(log, ("winner_tag", "loser_tag"))).write.parquet(f"{out}/daily_players")
    last_date = log.agg(F.to_date(F.max("battle_time"))).first()[0]
    return reach.players_over_spans(spark.read.parquet(f"{out}/daily_players"), last_date)
