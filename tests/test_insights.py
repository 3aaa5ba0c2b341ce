"""Card strength, deck cores and the recommendation backtest against plain Python."""

import datetime as dt
import os
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from deckscope.operators import backtest, cores, strength
from deckscope.operators.battles import battles_from_log
from deckscope.operators.decks import played_decks
from deckscope.plans import insight_queries as iq
from tests.builders import GOLDEN, T0, battle_log, battle_row
from tests.plain_battles import deck, plain_battles


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd_battles(odd):
    return plain_battles(odd)


def gradient_descent(pairs):
    """Strengths by accelerated gradient descent, which shares nothing with Newton's method but the objective."""
    cards = sorted({c for w, l in pairs for c in w + l})
    x = np.array([[(c in w) - (c in l) for c in cards] for w, l in pairs], float)
    rate = 1 / (np.linalg.eigvalsh(x.T @ x)[-1] / 4 + 1)
    now = ahead = np.zeros(len(cards))
    for k in range(20_000):
        slope = -x.T @ (1 / (1 + np.exp(x @ ahead))) + ahead
        if np.linalg.norm(slope) < 1e-4:  # the objective curves by at least 1, so this bounds the error
            break
        new = ahead - rate * slope
        now, ahead = new, new + k / (k + 3) * (new - now)
    return dict(zip(cards, np.exp(ahead), strict=True))


def test_strength_equals_another_solver(spark, odd, odd_battles):
    pairs = [(deck(b.winner), deck(b.loser)) for b in odd_battles]
    pairs = [(w, l) for w, l in pairs if w and l]
    expected, held = gradient_descent(pairs), Counter(c for w, l in pairs for c in w + l)
    got = {r.card_id: r for r in iq.card_strength_job(spark, odd).collect()}
    assert {c: r.decks for c, r in got.items()} == held
    for card, odds in expected.items():
        assert got[card].odds == pytest.approx(odds, rel=1e-3)
    assert np.prod([r.odds for r in got.values()]) == pytest.approx(1, rel=1e-3)


def test_strength_of_a_card_that_always_wins_stays_finite(spark):
    rows = [battle_row(i, [1, 2, 3, 4, 5, 6, 7, 8], 3.0, [1, 2, 3, 4, 5, 6, 7, 9], 3.0) for i in range(2000)]
    got = {r.card_id: r.odds for r in strength.card_strength(battles_from_log(battle_log(spark, rows))).collect()}
    assert got[1] == pytest.approx(1) and got[8] == pytest.approx(1 / got[9]) and 5 < got[8] < 100
    assert strength.card_strength(battles_from_log(battle_log(spark, []))).count() == 0


def test_cores_equal_brute_force(spark, odd, odd_battles):
    decks, wins, total = Counter(), Counter(), 0
    for b in odd_battles:
        for cards, won in ((deck(b.winner), 1), (deck(b.loser), 0)):
            if cards:
                total += 1
                for size in range(3, 9):
                    for s in combinations(cards, size):
                        decks[s] += 1
                        wins[s] += won
    expected = {s: (n, wins[s], wins[s] / n) for s, n in decks.items() if 100 * n >= total}
    got = {tuple(r.cards): (r.decks, r.wins, r.win_rate) for r in iq.deck_core_job(spark, odd).collect()}
    assert got == expected and len(expected) > 100


def test_a_deck_played_often_is_a_core_with_all_its_subsets(spark):
    played = played_decks(battles_from_log(battle_log(spark, GOLDEN[:1])))
    sides = [deck(GOLDEN[0][k:k + 8]) for k in (8, 20)]
    assert {tuple(r.cards) for r in cores.deck_cores(played).collect()} == {
        s for d in sides for size in range(3, 9) for s in combinations(d, size)}
    assert cores.deck_cores(played.limit(0)).count() == 0


def plain_backtest(battles, held_out):
    since = max(b.time for b in battles) - held_out
    past = [d for b in battles if b.time < since and (d := deck(b.winner))]
    later = [d for b in battles if b.time >= since and (d := deck(b.winner))]
    pairs = Counter(p for d in past for a in d for p in [(a, b) for b in d if a != b])
    held = Counter(c for d in past for c in d)
    out = {}
    for card in {c for d in later for c in d}:
        partners = sorted((-n, b) for (a, b), n in pairs.items() if a == card)[:8]
        popular = sorted((-n, b) for b, n in held.items() if b != card)[:8]
        mine = [set(d) - {card} for d in later if card in d]
        hits = [sum(len(d & {b for _, b in names}) for d in mine) for names in (partners, popular)]
        out[card] = (len(mine), *hits, *[h / (7 * len(mine)) for h in hits])
    return out


def test_backtest_equals_plain_python(spark, odd, odd_battles):
    got = {r.card_id: tuple(r)[1:] for r in iq.deck_recommend_backtest(spark, odd).collect()}
    assert got == plain_backtest(odd_battles, dt.timedelta(days=7))


def test_backtest_learns_from_earlier_decks_only(spark):
    day = dt.timedelta(days=1)
    rows = [battle_row(1, range(1, 9), 3.0, range(1, 9), 3.0, time=T0),
            battle_row(2, range(11, 19), 3.0, range(1, 9), 3.0, time=T0 + 3 * day),
            battle_row(3, [*range(1, 8), 11], 3.0, range(1, 9), 3.0, time=T0 + 10 * day)]
    got = {r.card_id: r for r in backtest.recommendation_backtest(battles_from_log(battle_log(spark, rows))).collect()}
    assert set(got) == {*range(1, 8), *range(11, 19)}  # the second battle lies exactly at the split
    assert (got[1].later_decks, got[1].recommended_hits, got[1].popular_hits) == (1, 6, 6)
    assert (got[11].later_decks, got[11].recommended_hits, got[11].popular_hits) == (2, 0, 7)
    assert backtest.recommendation_backtest(battles_from_log(battle_log(spark, []))).count() == 0
