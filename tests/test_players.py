"""Per-player deck usage and summary on small hand-checked battle logs."""

from deckscope.operators import battles as B
from deckscope.operators import players as P
from tests.builders import battle_log, battle_row


def tagged(row, winner_tag, loser_tag):
    row = list(row)
    row[5], row[17] = winner_tag, loser_tag
    return tuple(row)


def summary(spark, rows):
    battles = B.battles_from_log(battle_log(spark, rows), extra=("winner_tag", "loser_tag"))
    return {r.player_tag: r for r in P.player_summary(battles).collect()}


def test_deck_is_a_card_set_and_copies_count_once(spark):
    deck = [1, 2, 3, 4, 5, 6, 7, 8]
    rows = [
        tagged(battle_row(1, deck, 3.0, [9, 10, 11, 12, 13, 14, 15, 16], 4.0), "#A", "#B"),
        # The same battle fetched again: counts once.
        tagged(battle_row(1, deck, 3.0, [9, 10, 11, 12, 13, 14, 15, 16], 4.0), "#A", "#B"),
        # Slot order, a repeated card and a missing slot do not make a new deck.
        tagged(battle_row(2, list(reversed(deck)), 3.0, [9, 10, 11, 12, 13, 14, 15, 16], 4.0), "#A", "#B"),
        tagged(battle_row(3, [9, 10, 11, 12, 13, 14, 15, 16], 4.0, deck + [], 3.0), "#B", "#A"),
        # An unknown player: the side is skipped, the other side counts.
        tagged(battle_row(4, [1, 1, 2, 3, 4, 5, 6], 3.0, [20, 21], 2.0), None, "#A"),
    ]
    got = summary(spark, rows)
    a = got["#A"]
    assert (a.battles, a.wins, a.decks_used) == (4, 2, 2)
    assert a.favourite_deck == [1, 2, 3, 4, 5, 6, 7, 8]
    assert (a.favourite_deck_battles, a.favourite_deck_wins) == (3, 2)
    assert abs(a.win_rate - 0.5) < 1e-12
    b = got["#B"]
    assert (b.battles, b.wins, b.decks_used, b.favourite_deck) == (3, 1, 1, [9, 10, 11, 12, 13, 14, 15, 16])
    assert set(got) == {"#A", "#B"}


def test_favourite_ties_go_to_more_wins_then_smaller_deck(spark):
    low, high = [1, 2, 3, 4, 5, 6, 7, 8], [2, 3, 4, 5, 6, 7, 8, 9]
    other = [30, 31, 32, 33, 34, 35, 36, 37]
    rows = [
        # #A plays each deck twice; the high deck won once more.
        tagged(battle_row(1, high, 3.0, other, 3.0), "#A", "#Z"),
        tagged(battle_row(2, other, 3.0, high, 3.0), "#Z", "#A"),
        tagged(battle_row(3, other, 3.0, low, 3.0), "#Z", "#A"),
        tagged(battle_row(4, other, 3.0, low, 3.0), "#Z", "#A"),
        # #C plays each deck once with one win each: the smaller deck wins the tie.
        tagged(battle_row(5, high, 3.0, other, 3.0), "#C", "#Y"),
        tagged(battle_row(6, low, 3.0, other, 3.0), "#C", "#Y"),
    ]
    got = summary(spark, rows)
    assert got["#A"].favourite_deck == high
    assert (got["#A"].favourite_deck_battles, got["#A"].favourite_deck_wins) == (2, 1)
    assert got["#C"].favourite_deck == low
    assert got["#Z"].decks_used == 1 and got["#Z"].battles == 4 and got["#Z"].wins == 3


def test_hot_player_matches_plain_python(spark):
    # One tag in every battle, many distinct decks: the aggregate must not depend on grouping it in one task.
    rows = []
    expected = {}
    for i in range(1, 301):
        deck = [(i * k) % 97 + 1 for k in range(1, 9)]
        won = i % 3 != 0
        opp = [100 + (i % 5) * 8 + k for k in range(8)]
        w, l = (deck, opp) if won else (opp, deck)
        rows.append(tagged(battle_row(i, w, 3.0, l, 3.0), "#HOT" if won else f"#P{i % 7}",
                           f"#P{i % 7}" if won else "#HOT"))
        key = tuple(sorted(set(deck)))
        n, wins = expected.get(key, (0, 0))
        expected[key] = (n + 1, wins + int(won))
    usage = P.player_deck_usage(B.battles_from_log(battle_log(spark, rows), extra=("winner_tag", "loser_tag")))
    got = {tuple(r.deck): (r.battles, r.wins) for r in usage.where("player_tag = '#HOT'").collect()}
    assert got == expected
    hot = summary(spark, rows)["#HOT"]
    best = min(expected.items(), key=lambda kv: (-kv[1][0], -kv[1][1], list(kv[0])))
    assert (hot.battles, hot.wins, hot.decks_used) == (300, 200, len(expected))
    assert tuple(hot.favourite_deck) == best[0]
