"""Batch queries over the battle log, each a function of (spark, data_dir).

``data_dir`` is a folder with one ``<table>.parquet`` per input table. Every
function returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckscope.operators import battles as B
from deckscope.operators import decks as D
from deckscope.operators import events as E
from deckscope.operators import players as P
from deckscope.operators import relations as R
from deckscope.operators import stats as S
from deckscope.operators import trends as T
from deckscope.sources.inputs import DataDir


def _battles(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.battles_from_log(DataDir(spark, data_dir).battle_log())


def battle_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one battle in thirty, chosen by battle id alone."""
    return B.battle_subset(DataDir(spark, data_dir).battle_log())


def card_event_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each battle as 8 winning and 8 losing card events (null slots skipped)."""
    return E.card_events(_battles(spark, data_dir))


def winning_card_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning-side card events as (battle_id, card_id)."""
    return E.winning_card_events(card_event_expand(spark, data_dir))


def winning_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each battle's winning deck as a sorted set of card ids."""
    return D.winning_decks(_battles(spark, data_dir))


def complete_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning decks of exactly 8 distinct cards."""
    return D.complete_winning_decks(_battles(spark, data_dir))


def deck_card_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 56 ordered pairs of different cards in every complete winning deck."""
    return D.deck_card_pairs(complete_decks(spark, data_dir))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete winning decks holding both cards, per ordered card pair."""
    return R.pair_counts(deck_card_pairs(spark, data_dir))


def partner_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every partner of a card numbered by pair count, ties to the lower id."""
    return R.rank_by_count(pair_counts(spark, data_dir), "partner_id").select(
        "card_id", "partner_id", "cnt", "rank"
    )


def top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most the 8 best-ranked partners of each card."""
    return R.top_k(pair_counts(spark, data_dir), "partner_id", R.RECOMMENDED_DECK_SIZE)


def top_synergies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3 partners most often in complete winning decks with each card."""
    return R.top_k(pair_counts(spark, data_dir), "partner_id", R.TOP_RELATIONS)


def recommended_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's 8 most frequent winning partners, best first."""
    return R.recommended_decks(deck_card_pairs(spark, data_dir))


def recommendations_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended decks in ascending card id order."""
    return recommended_decks(spark, data_dir).orderBy("card_id")


def opposing_card_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each losing card with each different winning card, over complete decks."""
    return D.opposing_card_pairs(_battles(spark, data_dir))


def counter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battles in which a card lost to a complete deck holding another card."""
    return R.counter_counts(opposing_card_pairs(spark, data_dir))


def top_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3 cards that most often beat each card."""
    return R.top_k(counter_counts(spark, data_dir), "counter_id", R.TOP_RELATIONS)


def _core(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.card_core_stats(card_event_expand(spark, data_dir))


def card_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card events per card over all battles."""
    return _core(spark, data_dir).select("card_id", "total_appearances")


def card_wins_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning and losing events per card."""
    return _core(spark, data_dir).select("card_id", "wins", "losses")


def card_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins as a fraction of appearances per card."""
    return _core(spark, data_dir).select("card_id", "win_rate")


def card_win_rate_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The displayed two-decimal win percentage, rounded half up from the counts."""
    return S.win_rate_pct(_core(spark, data_dir))


def avg_elixir_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean deck elixir of each card's winning events."""
    return _core(spark, data_dir).select("card_id", "avg_elixir_win")


def avg_elixir_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean deck elixir of each card's losing events."""
    return _core(spark, data_dir).select("card_id", "avg_elixir_loss")


def avg_elixir_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean deck elixir over all of each card's events."""
    return _core(spark, data_dir).select("card_id", "avg_elixir")


def card_stats_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core statistics plus top 3 synergies and counters, one row per card."""
    return S.card_stats(_battles(spark, data_dir))


def card_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's appearances, wins and win rate per battle date (UTC in a UTC session)."""
    return T.card_daily_trend(_battles(spark, data_dir))


def mode_card_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's appearances, wins and win rate per game mode."""
    battles = B.battles_from_log(DataDir(spark, data_dir).battle_log(), extra=("game_mode",))
    return T.mode_card_stats(battles)


def arena_card_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's appearances, wins and win rate per arena."""
    battles = B.battles_from_log(DataDir(spark, data_dir).battle_log(), extra=("arena_id",))
    return T.arena_card_stats(battles)


def _tagged_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.battles_from_log(DataDir(spark, data_dir).battle_log(), extra=("winner_tag", "loser_tag"))


def player_deck_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battles and wins of every deck each player used."""
    return P.player_deck_usage(_tagged_battles(spark, data_dir))


def player_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's battles, wins, win rate, decks used and favourite deck."""
    return P.player_summary(_tagged_battles(spark, data_dir))


def deck_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances, wins, win rate and mean elixir of every complete deck."""
    return D.deck_stats(_battles(spark, data_dir))


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per battle date: battles, log rows, late battles and the largest fetch lag."""
    return B.ingest_lag_report(DataDir(spark, data_dir).battle_log())


def new_card_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each newly released card is played, and how often it wins, by days since release."""
    return T.new_card_adoption(_battles(spark, data_dir), DataDir(spark, data_dir).card_catalog())
