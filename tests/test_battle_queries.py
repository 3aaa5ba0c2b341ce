import pytest

from deckscope.operators import battles as B
from deckscope.operators import decks as D
from deckscope.operators import events as E
from deckscope.operators import players as P
from deckscope.operators import relations as R
from deckscope.operators import stats as S
from deckscope.operators import trends as TR
from deckscope.plans import battle_queries as Q
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck

CASES = [
    (Q.battle_subset, B.BATTLE_SUBSET_SQL),
    (Q.card_event_expand, E.CARD_EVENTS_SQL),
    (Q.winning_card_events, E.WINNING_CARD_EVENTS_SQL),
    (Q.winning_decks, D.WINNING_DECKS_SQL),
    (Q.complete_decks, D.COMPLETE_DECKS_SQL),
    (Q.deck_card_pairs, D.DECK_CARD_PAIRS_SQL),
    (Q.opposing_card_pairs, D.OPPOSING_CARD_PAIRS_SQL),
    (Q.pair_counts, R.PAIR_COUNTS_SQL),
    (Q.partner_rank, R.PARTNER_RANK_SQL),
    (Q.top_partners, R.TOP_PARTNERS_SQL),
    (Q.top_synergies, R.TOP_SYNERGIES_SQL),
    (Q.counter_counts, R.COUNTER_COUNTS_SQL),
    (Q.top_counters, R.TOP_COUNTERS_SQL),
    (Q.recommended_decks, R.RECOMMENDED_DECKS_SQL),
    (Q.card_appearances, S.CARD_APPEARANCES_SQL),
    (Q.card_wins_losses, S.CARD_WINS_LOSSES_SQL),
    (Q.card_win_rate, S.CARD_WIN_RATE_SQL),
    (Q.card_win_rate_pct, S.CARD_WIN_RATE_PCT_SQL),
    (Q.avg_elixir_win, S.AVG_ELIXIR_WIN_SQL),
    (Q.avg_elixir_loss, S.AVG_ELIXIR_LOSS_SQL),
    (Q.avg_elixir_overall, S.AVG_ELIXIR_OVERALL_SQL),
    (Q.card_stats_assemble, S.CARD_STATS_SQL),
    (Q.card_daily_trend, TR.CARD_DAILY_TREND_SQL),
    (Q.mode_card_stats, TR.MODE_CARD_STATS_SQL),
    (Q.arena_card_stats, TR.ARENA_CARD_STATS_SQL),
    (Q.player_deck_usage, P.PLAYER_DECK_USAGE_SQL),
    (Q.player_summary, P.PLAYER_SUMMARY_SQL),
    (Q.deck_stats, D.DECK_STATS_SQL),
    (Q.ingest_lag_report, B.INGEST_LAG_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(query(spark, data_dir)), duck_rows(duck(data_dir), sql))


def test_recommendations_sorted_order(spark, sf001):
    ids = [r.card_id for r in Q.recommendations_sorted(spark, sf001).collect()]
    assert ids == sorted(ids)


def test_ingest_lag_report_by_hand(spark):
    import datetime as dt

    from tests.builders import T0, battle_log, battle_row
    deck = [1, 2, 3, 4, 5, 6, 7, 8]
    rows = [
        battle_row(1, deck, 3.0, deck, 3.0, ingested=T0 + dt.timedelta(minutes=6), time=T0),
        # A re-fetch two days later does not make battle 1 late: its first fetch counts.
        battle_row(1, deck, 3.0, deck, 3.0, ingested=T0 + dt.timedelta(days=2), time=T0),
        battle_row(2, deck, 3.0, deck, 3.0, ingested=T0 + dt.timedelta(days=3), time=T0),
        battle_row(3, deck, 3.0, deck, 3.0, ingested=T0 + dt.timedelta(days=1, minutes=1),
                   time=T0 + dt.timedelta(days=1)),
    ]
    got = {r.battle_date: r for r in B.ingest_lag_report(battle_log(spark, rows)).collect()}
    first = got[T0.date()]
    assert (first.battles, first.log_rows, first.late_battles) == (2, 3, 1)
    assert first.max_lag_seconds == 3 * 86400
    second = got[(T0 + dt.timedelta(days=1)).date()]
    assert (second.battles, second.log_rows, second.late_battles, second.max_lag_seconds) == (1, 1, 0, 60)
