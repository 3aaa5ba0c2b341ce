"""Statistics of random dirty battles against a plain-Python computation."""

import random
from collections import defaultdict

import pytest

from deckscope.operators import battles as B
from deckscope.operators import stats as S
from tests.builders import battle_log, battle_row
from tests.compare import assert_same_rows, spark_rows


def random_battles(seed, n=300):
    rng = random.Random(seed)
    rows = []
    for bid in range(1, n + 1):
        def deck():
            cards = rng.sample(range(1, 14), 8) if rng.random() < 0.7 else [rng.randint(0, 13) for _ in range(8)]
            return [None if rng.random() < 0.05 else c for c in cards]
        w, lo = deck(), deck()
        we = None if rng.random() < 0.1 else rng.randint(8, 64) / 8
        le = None if rng.random() < 0.1 else rng.randint(8, 64) / 8
        rows.append(battle_row(bid, w, we, lo, le))
        if rng.random() < 0.2:
            # A later copy of the same battle that misses a value the first copy holds.
            rows.append(battle_row(bid, w, None, lo, le))
    return rows


def brute_stats(rows):
    merged = {}
    for r in rows:
        bid, fields = r[0], list(r)
        if bid in merged:
            merged[bid] = [a if b is None else (b if a is None else max(a, b)) for a, b in zip(merged[bid], fields)]
        else:
            merged[bid] = fields
    core = defaultdict(lambda: [0, 0, 0.0, 0, 0.0, 0])
    pairs, counters = defaultdict(int), defaultdict(int)
    for f in merged.values():
        winner, we, loser, le = f[8:16], f[16], f[20:28], f[28]
        for cards, won, ex in ((winner, 1, we), (loser, 0, le)):
            for c in cards:
                if c is None:
                    continue
                s = core[c]
                s[0] += 1
                s[1] += won
                if ex is not None:
                    if won:
                        s[2] += ex
                        s[3] += 1
                    else:
                        s[4] += ex
                        s[5] += 1
        ws = {c for c in winner if c is not None}
        ls = {c for c in loser if c is not None}
        if len(ws) == 8:
            for a in ws:
                for b in ws:
                    if a != b:
                        pairs[(a, b)] += 1
            if len(ls) == 8:
                for a in ls:
                    for b in ws:
                        if a != b:
                            counters[(a, b)] += 1

    def top(counts, card):
        ranked = sorted(((-n, o) for (c, o), n in counts.items() if c == card))[:3]
        return [o for _, o in ranked] + [None] * (3 - len(ranked))

    out = []
    for c, (n, w, sw, cw, sl, cl) in core.items():
        out.append((c, n, w, n - w, w / n, sw / cw if cw else None, sl / cl if cl else None,
                    (sw + sl) / (cw + cl) if cw + cl else None, *top(pairs, c), *top(counters, c)))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_card_stats_match_brute_force(spark, seed):
    rows = random_battles(seed)
    got = S.card_stats(B.battles_from_log(battle_log(spark, rows).repartition(5)))
    assert_same_rows(spark_rows(got), brute_stats(rows))
