"""Versions, swaps, archetypes, matchups, shifts and reach of cards against plain Python."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from itertools import combinations, permutations

import duckdb
import numpy as np
import pytest

from deckscope.operators import archetypes, matchups, reach, shifts, swaps, versions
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


@pytest.fixture(scope="module")
def odd_decks(odd_battles):
    """Plays and wins of every complete deck."""
    plays, wins = Counter(), Counter()
    for b in odd_battles:
        for cards, won in ((deck(b.winner), 1), (deck(b.loser), 0)):
            if cards:
                plays[cards] += 1
                wins[cards] += won
    return plays, wins


@pytest.fixture(scope="module")
def nothing(spark):
    return battles_from_log(battle_log(spark, []), ("winner_tag", "loser_tag"))


def plain_versions(battles, catalog):
    out = {}
    for card in {c for c, _, _ in catalog}:
        rows = sorted((at, cost) for c, at, cost in catalog if c == card)
        for i, (at, cost) in enumerate(rows):
            low = dt.datetime.min if i == 0 else at
            high = rows[i + 1][0] if i + 1 < len(rows) else dt.datetime.max
            during = [b for b in battles if low <= b.time < high]
            wins = sum(card in b.winner for b in during)
            decks = wins + sum(card in b.loser for b in during)
            out[card, at] = (cost, len(during), decks, wins, decks / (2 * len(during)) if during else None,
                             wins / decks if decks else None)
    return out


def test_versions_equal_plain_python(spark, odd, odd_battles):
    catalog = set(duckdb.connect().execute(
        f"SELECT card_id, timezone('UTC', updated_at), elixir_cost FROM '{odd}/card_catalog.parquet'").fetchall())
    got = {(r[0], r[1]): tuple(r)[2:] for r in iq.card_version_stats(spark, odd).collect()}
    assert got == plain_versions(odd_battles, catalog)


def test_versions_that_change_within_a_day(spark, nothing):
    hours = [T0 + dt.timedelta(hours=h) for h in range(30)]
    log = battle_log(spark, [battle_row(i, [i % 2, 5, None], 3.0, [1, 1], 3.0, time=t) for i, t in enumerate(hours)])
    rows = [(card, hours[h], None) for card, h in ((1, 3), (1, 4), (1, 20), (5, 9), (7, 29), (1, 3))]
    catalog = spark.createDataFrame(rows, "card_id int, updated_at timestamp, elixir_cost int")
    battles = plain(log)
    got = {(r[0], r[1]): tuple(r)[2:] for r in versions.card_version_stats(battles_from_log(log), catalog).collect()}
    assert got == plain_versions(battles, set(rows))
    assert {tuple(r)[3:] for r in versions.card_version_stats(nothing, catalog).collect()} == {(0, 0, 0, None, None)}


def plain(log):
    """Rows of a small battle log without copies as plain battles."""
    from tests.plain_battles import Battle
    return [Battle(r.battle_id, r.battle_time, r.winner_tag, r.loser_tag, [r[f"winner_card{i}"] for i in range(1, 9)],
                   [r[f"loser_card{i}"] for i in range(1, 9)]) for r in log.collect()]


def test_swaps_equal_plain_python(spark, odd, odd_decks, nothing):
    plays, wins = odd_decks
    rests = defaultdict(list)
    for cards in plays:
        for card in cards:
            rests[tuple(c for c in cards if c != card)].append((card, plays[cards], wins[cards]))
    sums = defaultdict(lambda: np.zeros(4))
    for found in rests.values():
        for (x, a, wa), (y, b, wb) in permutations(found, 2):
            weight = a * b / (a + b)
            sums[x, y] += (1, weight, weight * wa / a, weight * wb / b)
    got = {(r.card_out, r.card_in): r for r in iq.card_swap_job(spark, odd).collect()}
    assert set(got) == set(sums)
    for pair, (n, weight, out, into) in sums.items():
        assert got[pair].rests == n
        assert (got[pair].win_rate_out, got[pair].win_rate_in) == pytest.approx((out / weight, into / weight))
        assert got[pair].win_rate_out == got[pair[::-1]].win_rate_in
    assert swaps.card_swaps(played_decks(nothing)).count() == 0


def test_similar_decks_are_all_pairs_that_share_seven_cards(spark):
    rng = np.random.default_rng(3)
    rows = [battle_row(i, rng.choice(11, 8, False).tolist(), 3.0, rng.choice(11, 8, False).tolist(), 3.0) for i in range(60)]
    played = played_decks(battles_from_log(battle_log(spark, rows)))
    decks = sorted(tuple(r.cards) for r in played.collect())
    got = sorted(tuple(sorted((tuple(r.cards), tuple(r.similar)))) for r in swaps.similar_decks(played).collect())
    assert got == [p for p in combinations(decks, 2) if len(set(p[0]) & set(p[1])) == 7] and got


def test_archetypes_are_settled_and_better_than_the_top_decks(spark, odd, odd_decks):
    plays, wins = odd_decks
    rows = iq.deck_archetype_job(spark, odd).collect()
    assert {tuple(r.cards): (r.decks, r.wins) for r in rows} == {d: (n, wins[d]) for d, n in plays.items()}
    cores = {tuple(r.core) for r in rows}
    assert len(cores) <= 24 and all(deck(c) == c for c in cores)
    held = defaultdict(Counter)
    for r in rows:
        shared = len(set(r.cards) & set(r.core))
        assert shared == max(len(set(r.cards) & set(c)) for c in cores)
        held[tuple(r.core)].update({c: r.decks for c in r.cards})
    for core, count in held.items():
        assert min(count[c] for c in core) >= max((n for c, n in count.items() if c not in core), default=0)
    total = sum(r.decks * len(set(r.cards) & set(r.core)) for r in rows)
    top = sorted(plays, key=lambda d: (-plays[d], d))[:24]
    assert total >= sum(n * max(len(set(d) & set(c)) for c in top) for d, n in plays.items())
    # decks dealt to 24 groups at random share far fewer cards with the best core of their group
    groups = defaultdict(Counter)
    for i, d in enumerate(sorted(plays, key=hash)):
        groups[i % 24].update({c: plays[d] for c in d})
    assert total > 1.2 * sum(n for g in groups.values() for _, n in g.most_common(8))


def test_archetype_matchups_count_both_sides(spark, nothing):
    battles = battles_from_log(battle_log(spark, GOLDEN))
    cores = archetypes.find_cores(played_decks(battles), 2)
    got = {(tuple(r.core), tuple(r.opponent)): (r.battles, r.wins) for r in archetypes.archetype_matchups(battles, cores).collect()}
    assert sum(n for n, _ in got.values()) == 6 and sum(w for _, w in got.values()) == 3
    assert all(got[a, b][1] + got[b, a][1] == got[a, b][0] for a, b in got if a != b)
    assert archetypes.find_cores(played_decks(nothing)) == []
    assert archetypes.deck_archetypes(played_decks(nothing), []).count() == archetypes.archetype_matchups(nothing, []).count() == 0


def test_matchups_equal_plain_python(spark, odd, odd_battles, nothing):
    wins = Counter((w, l) for b in odd_battles for w in set(b.winner) - {None} for l in set(b.loser) - {None} if w != l)
    met = {tuple(sorted(p)) for p in wins}

    def likelihood(k):
        return sum(math.lgamma(wins[a, b] + k) + math.lgamma(wins[b, a] + k) - math.lgamma(wins[a, b] + wins[b, a] + 2 * k)
                   + math.lgamma(2 * k) - 2 * math.lgamma(k) for a, b in met)

    k = 1.0
    for step in (0.2, 0.01, 0.0005):
        k = max((k * math.exp(step * x) for x in range(-25, 70)), key=lambda k: likelihood(k) if k >= 1 else -math.inf)
    got = {(r.card_id, r.opponent_id): r for r in iq.card_matchup_job(spark, odd).collect()}
    assert set(got) == {p for a, b in met for p in ((a, b), (b, a))}
    for (a, b), r in got.items():
        assert (r.wins, r.losses) == (wins[a, b], wins[b, a]) and r.low < r.win_rate < r.high
        assert r.win_rate == pytest.approx((r.wins + k) / (r.wins + r.losses + 2 * k), rel=1e-3)
        assert r.win_rate + got[b, a].win_rate == pytest.approx(1)
    assert matchups.card_matchups(nothing).count() == 0


def test_beta_ranges_equal_known_distributions():
    low, high = matchups.beta_range(np.array([1.0, 3, 1]), np.array([1.0, 1, 500])).T
    assert low == pytest.approx([0.025, 0.025 ** (1 / 3), 1 - 0.975 ** (1 / 500)], rel=1e-4)
    assert high == pytest.approx([0.975, 0.975 ** (1 / 3), 1 - 0.025 ** (1 / 500)], rel=1e-4)
    rng = np.random.default_rng(1)
    expected = np.quantile(rng.beta(70, 45, 2_000_000), [0.025, 0.975])
    assert matchups.beta_range(np.array([70.0]), np.array([45.0]))[0] == pytest.approx(expected, rel=1e-3)
    x = np.array([1.0, 1.5, 30, 1e6])
    assert matchups.log_gamma(x) == pytest.approx([math.lgamma(v) for v in x], abs=1e-9)


def test_shift_search_equals_every_order():
    decks, wins = np.array([5, 9, 4, 7, 6, 5]), np.array([1, 3, 1, 6, 4, 3])

    def best(order):
        scores = [(sum(decks[list(a)]) * sum(decks[list(b)])
                   * (sum(wins[list(a)]) / sum(decks[list(a)]) - sum(wins[list(b)]) / sum(decks[list(b)])) ** 2, -len(a))
                  for a, b in ((order[:i], order[i:]) for i in range(1, 6))]
        return max(scores)
    score, at = best(range(6))
    expected = np.mean([best(p)[0] >= score - 1e-9 for p in permutations(range(6))])
    split, p = shifts.strongest_shift(decks, wins)
    assert split == -at and p == pytest.approx(expected, abs=0.015)


def test_planted_shifts_are_found_and_chance_is_not(spark, odd, odd_battles, nothing):
    rng = np.random.default_rng(4)
    decks = np.full(35, 400)
    found = [shifts.strongest_shift(decks, rng.binomial(decks, np.where(np.arange(35) < 20, 0.5, 0.56)), 2000) for _ in range(20)]
    assert all(abs(at - 20) <= 3 and p < 0.01 for at, p in found)
    still = [shifts.strongest_shift(decks, rng.binomial(decks, 0.5), 500)[1] for _ in range(300)]
    assert 0.02 < np.mean(np.array(still) <= 0.05) < 0.09  # the false-alarm rate is the level asked for
    days = defaultdict(lambda: [0, 0])
    for b in odd_battles:
        for side, won in ((b.winner, 1), (b.loser, 0)):
            for card in set(side) - {None}:
                days[card, b.time.date()][0] += 1
                days[card, b.time.date()][1] += won
    got = {r.card_id: r for r in iq.balance_shift_job(spark, odd).collect()}
    cards = Counter(c for c, _ in days)
    assert set(got) == {c for c, n in cards.items() if n > 1}
    for card, r in got.items():
        parts = [[v for (c, d), v in days.items() if c == card and (d < r.split_date) == early] for early in (True, False)]
        assert [r.win_rate_before, r.win_rate_after] == [pytest.approx(sum(w for _, w in p) / sum(n for n, _ in p)) for p in parts]
    assert shifts.win_rate_shifts(nothing).count() == 0


def test_reach_is_close_to_exact_counts(spark, odd, odd_battles):
    players = defaultdict(set)
    for b in odd_battles:
        for tag, side in ((b.winner_tag, b.winner), (b.loser_tag, b.loser)):
            if tag is not None:
                for card in set(side) - {None}:
                    players[card, b.time.date()].add(tag)
    last = max(b.time for b in odd_battles).date()
    first = {}
    for card, day in players:
        first[card] = min(day, first.get(card, day))
    got = {(r.card_id, r.date): tuple(r)[2:] for r in iq.card_reach_job(spark, odd).collect()}
    assert set(got) == {(c, d + dt.timedelta(i)) for c, d in first.items() for i in range((last - d).days + 1)}
    for (card, day), estimates in got.items():
        for span, estimate in zip(reach.SPANS, estimates, strict=True):
            exact = len(set().union(*[players.get((card, day - dt.timedelta(i)), set()) for i in range(span)]))
            assert estimate == pytest.approx(exact, rel=0.05) and (estimate == 0) == (exact == 0)


def test_a_new_day_adds_to_the_stored_summary(spark):
    days = [[battle_row(10 * d + i, [1, 2], 3.0, [3], 3.0, time=T0 + dt.timedelta(days=d)) for i in range(3)] for d in (0, 1)]
    tagged = [battles_from_log(battle_log(spark, rows), ("winner_tag", "loser_tag")) for rows in days]
    summary = reach.daily_players(tagged[0])
    for more in (tagged[1], tagged[1], tagged[0]):  # repeated battles change nothing
        summary = summary.unionByName(reach.daily_players(more))
    got = {(r.card_id, r.date.day): tuple(r)[2:] for r in reach.players_over_spans(summary, T0.date() + dt.timedelta(days=2)).collect()}
    assert got == {(c, T0.day + d): (float(d < 2), 1.0, 1.0) for c in (1, 2, 3) for d in range(3)}
