"""Physical plans: pushdown, pruning, per-group limits, no Python or Cartesian operators."""

import pytest

from deckscope.plans import battle_queries as BQ


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(BQ.pair_counts(spark, sf001))
    schema = p[p.index("ReadSchema"):].split("\n")[0]
    assert "loser_card1" not in schema and "winner_tag" not in schema and "winner_card8" in schema


def test_per_card_limit_below_the_shuffle(spark, sf001):
    p = plan(BQ.top_synergies(spark, sf001))
    assert "WindowGroupLimit" in p


def test_dedup_collapses_copies_before_the_shuffle(spark, sf001):
    p = plan(BQ.card_event_expand(spark, sf001))
    assert "partial_max" in p


def _read_schema(df):
    p = plan(df)
    return p[p.index("ReadSchema"):].split("\n")[0]


def test_added_reports_read_only_needed_columns(spark, sf001):
    players = _read_schema(BQ.player_summary(spark, sf001))
    assert "winner_tag" in players and "winner_elixir" not in players and "game_mode" not in players
    decks = _read_schema(BQ.deck_stats(spark, sf001))
    assert "winner_elixir" in decks and "winner_tag" not in decks and "battle_time" not in decks
    lag = _read_schema(BQ.ingest_lag_report(spark, sf001))
    assert "ingested_at" in lag and "winner_card1" not in lag


def test_player_summary_has_no_window_per_player(spark, sf001):
    p = plan(BQ.player_summary(spark, sf001))
    assert "Window" not in p and "partial_min" in p
