"""Per-card statistics: usage, wins, losses, win rate, deck elixir and relations.

The core figures come from one ``groupBy("card_id")`` over the card events.
The full statistics table is computed in a single pass over the battles: one
generator emits card events and relation pairs together and one aggregate
sums them, so the battle data is read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckscope.operators.battles import BATTLES_CTE
from deckscope.operators.decks import DECKS_CTE, deck_set
from deckscope.operators.events import EVENTS_CTE
from deckscope.operators.relations import RELATIONS_CTE, TOP_RELATIONS, relation_slots
from deckscope.schemas import CARD_STATS_COLUMNS, DECK_SIZE


def card_core_stats(events: DataFrame) -> DataFrame:
    """(card_id, total_appearances, wins, losses, win_rate, three elixir means).

    The elixir of an event is the average cost of the deck holding the card;
    a mean skips null elixir and is null when nothing is left.
    """
    won = F.col("won") == 1
    lost = F.col("won") == 0
    return (
        events.groupBy("card_id")
        .agg(
            F.count("*").alias("total_appearances"),
            F.count_if(won).alias("wins"),
            F.count_if(lost).alias("losses"),
            F.avg(F.when(won, F.col("elixir"))).alias("avg_elixir_win"),
            F.avg(F.when(lost, F.col("elixir"))).alias("avg_elixir_loss"),
            F.avg("elixir").alias("avg_elixir"),
        )
        .withColumn("win_rate", F.col("wins") / F.col("total_appearances"))
    )


def percent_half_up(wins: Column, total: Column) -> Column:
    """100 * wins / total as DECIMAL(5,2), rounded half up from the integers.

    The hundredths are (20000 * wins + total) div (2 * total), which is exact
    where rounding the binary double would not be (23 of 160 gives 14.38).
    """
    numerator = F.lit(20000).cast("decimal(38,0)") * wins + total
    hundredths = F.call_function("div", numerator, F.lit(2) * total)
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")


def win_rate_pct(core: DataFrame) -> DataFrame:
    """(card_id, win_rate_pct) from the exact win and appearance counts."""
    return core.select(
        "card_id",
        percent_half_up(F.col("wins"), F.col("total_appearances")).alias("win_rate_pct"),
    )


def assemble_card_stats(core: DataFrame, synergies_top: DataFrame, counters_top: DataFrame,
                        k: int = TOP_RELATIONS) -> DataFrame:
    """One statistics row per card: core figures plus 2 * k relation slots."""
    syn = relation_slots(synergies_top, "partner_id", "top_synergy", k)
    ctr = relation_slots(counters_top, "counter_id", "top_counter", k)
    return core.join(syn, "card_id", "left").join(ctr, "card_id", "left").select(*CARD_STATS_COLUMNS)


def card_contributions(battles: DataFrame, deck_size: int = DECK_SIZE,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Everything a battle adds to the statistics, as rows of one shape.

    kind 'card': one row per non-null slot (won, elixir); kind 'synergy': one
    row per ordered pair of a complete winning deck; kind 'counter': one row
    per (losing card, different winning card) when both decks are complete.

    One generator emits all of them, so the battles are read and shuffled
    once. It explodes a constant index range, cut to what the battle can
    produce, and computes each row with array lookups and arithmetic, which
    keeps the whole step in generated code:

    * i < 2n: card event of slot i mod n on the winning (i < n) or losing side,
    * 2n <= i < 2n + n^2: winning-deck pair (i - 2n) div n, (i - 2n) mod n,
    * 2n + n^2 <= i < 2n + 2n^2: losing card and winning card in the same way.

    Columns named in ``keep`` (such as a weight) are carried to every row.
    """
    n = deck_size
    events_end, synergy_end, counter_end = 2 * n, 2 * n + n * n, 2 * n + 2 * n * n
    winner = deck_set(F.col("winner_cards"))
    loser = deck_set(F.col("loser_cards"))
    complete_w = F.size("_w") == n
    complete_l = F.size("_l") == n
    limit = (
        F.when(complete_w & complete_l, F.lit(counter_end))
        .when(complete_w, F.lit(synergy_end))
        .otherwise(F.lit(events_end))
    )
    indexes = F.lit(list(range(counter_end)))
    sets = battles.select(*keep, "winner_cards", "winner_elixir", "loser_cards", "loser_elixir",
                          winner.alias("_w"), loser.alias("_l"))
    exploded = sets.select("*", F.explode(F.slice(indexes, 1, limit)).alias("_i"))
    i = F.col("_i")
    pair = i - F.lit(events_end)
    cross = i - F.lit(synergy_end)
    is_event = i < events_end
    is_synergy = (i >= events_end) & (i < synergy_end)
    on_winner = i < n
    kind = F.when(is_event, F.lit("card")).when(is_synergy, F.lit("synergy")).otherwise(F.lit("counter"))
    card = (
        F.when(is_event, F.when(on_winner, F.get(F.col("winner_cards"), i))
               .otherwise(F.get(F.col("loser_cards"), i - F.lit(n))))
        .when(is_synergy, F.get(F.col("_w"), F.floor(pair / n).cast("int")))
        .otherwise(F.get(F.col("_l"), F.floor(cross / n).cast("int")))
    )
    other = (
        F.when(is_event, F.lit(None).cast("int"))
        .when(is_synergy, F.get(F.col("_w"), pair % n))
        .otherwise(F.get(F.col("_w"), cross % n))
    )
    won = F.when(is_event, F.when(on_winner, F.lit(1)).otherwise(F.lit(0)))
    elixir = F.when(is_event, F.when(on_winner, F.col("winner_elixir")).otherwise(F.col("loser_elixir")))
    rows = exploded.select(*keep, kind.alias("kind"), card.alias("card_id"), other.alias("other_id"),
                           won.alias("won"), elixir.alias("elixir"))
    return rows.where(F.col("card_id").isNotNull() & ~F.col("card_id").eqNullSafe(F.col("other_id")))


SUM_KEYS = ["kind", "card_id", "other_id"]
SUM_VALUES = ["n", "w", "sw", "cw", "sl", "cl"]


def contribution_sums(contributions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Additive totals per (kind, card_id, other_id), and per the columns of ``by``.

    n counts rows (appearances, or pair and counter counts), w winning rows,
    sw/cw and sl/cl the sum and number of non-null elixir values of won and
    lost rows. The table has at most C + 2 * C * (C - 1) rows for C cards and
    totals of disjoint inputs simply add, which is what the incremental and
    streaming paths rely on.
    """
    won, lost = F.col("won") == 1, F.col("won") == 0
    return contributions.groupBy(*by, *SUM_KEYS).agg(
        F.count("*").alias("n"),
        F.count_if(won).alias("w"),
        F.sum(F.when(won, F.col("elixir"))).alias("sw"),
        F.count(F.when(won, F.col("elixir"))).alias("cw"),
        F.sum(F.when(lost, F.col("elixir"))).alias("sl"),
        F.count(F.when(lost, F.col("elixir"))).alias("cl"),
    )


def add_sums(*tables: DataFrame) -> DataFrame:
    """Add totals tables of disjoint inputs."""
    union = tables[0].select(*SUM_KEYS, *SUM_VALUES)
    for t in tables[1:]:
        union = union.unionByName(t.select(*SUM_KEYS, *SUM_VALUES))
    return union.groupBy(*SUM_KEYS).agg(
        F.sum("n").cast("long").alias("n"), F.sum("w").cast("long").alias("w"),
        F.sum("sw").alias("sw"), F.sum("cw").cast("long").alias("cw"),
        F.sum("sl").alias("sl"), F.sum("cl").cast("long").alias("cl"),
    )


def ranked_relations(sums: DataFrame, k: int = TOP_RELATIONS) -> DataFrame:
    """(card_id, kind, rank, other_id, cnt): top k synergies and counters per card."""
    order = Window.partitionBy("card_id", "kind").orderBy(F.col("n").desc(), F.col("other_id").asc())
    return (
        sums.where(F.col("kind") != "card")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= F.lit(k))
        .select("card_id", "kind", F.col("rank").cast("int").alias("rank"), "other_id",
                F.col("n").cast("long").alias("cnt"))
    )


def card_totals(sums: DataFrame) -> DataFrame:
    """(card_id, total_appearances, wins, losses, win_rate) from totals."""
    return sums.where(F.col("kind") == "card").select(
        "card_id",
        F.col("n").cast("long").alias("total_appearances"),
        F.col("w").cast("long").alias("wins"),
        (F.col("n") - F.col("w")).cast("long").alias("losses"),
        (F.col("w") / F.col("n")).alias("win_rate"),
    )


def stats_from_sums(sums: DataFrame, k: int = TOP_RELATIONS) -> DataFrame:
    """The statistics table from totals: core figures and k ranked relation slots."""
    relations = ranked_relations(sums, k).select(
        "card_id", "kind", "rank", "other_id", F.lit(None).cast("long").alias("n"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("w", "long"), ("sw", "double"), ("cw", "long"), ("sl", "double"), ("cl", "long"))])
    cards = sums.where(F.col("kind") == "card").select(
        "card_id", "kind", F.lit(None).cast("int").alias("rank"), "other_id", *SUM_VALUES)
    is_card = F.col("kind") == "card"

    def card_value(c: str) -> Column:
        return F.max(F.when(is_card, F.col(c)))

    def slot(kind: str, r: int) -> Column:
        return F.max(F.when((F.col("kind") == kind) & (F.col("rank") == r), F.col("other_id")))

    folded = cards.unionByName(relations).groupBy("card_id").agg(
        *[card_value(c).alias(c) for c in SUM_VALUES],
        *[slot("synergy", r).alias(f"top_synergy_{r}") for r in range(1, k + 1)],
        *[slot("counter", r).alias(f"top_counter_{r}") for r in range(1, k + 1)],
    ).where(F.col("n").isNotNull())
    return folded.select(
        "card_id",
        F.col("n").cast("long").alias("total_appearances"),
        F.col("w").cast("long").alias("wins"),
        (F.col("n") - F.col("w")).cast("long").alias("losses"),
        (F.col("w") / F.col("n")).alias("win_rate"),
        (F.col("sw") / F.nullif(F.col("cw"), F.lit(0))).alias("avg_elixir_win"),
        (F.col("sl") / F.nullif(F.col("cl"), F.lit(0))).alias("avg_elixir_loss"),
        ((F.coalesce(F.col("sw"), F.lit(0.0)) + F.coalesce(F.col("sl"), F.lit(0.0)))
         / F.nullif(F.col("cw") + F.col("cl"), F.lit(0))).alias("avg_elixir"),
        *[f"top_synergy_{r}" for r in range(1, k + 1)],
        *[f"top_counter_{r}" for r in range(1, k + 1)],
    )


def battle_sums(battles: DataFrame, deck_size: int = DECK_SIZE) -> DataFrame:
    """Totals of a set of de-duplicated battles, from one pass over them."""
    return contribution_sums(card_contributions(battles, deck_size))


def card_stats(battles: DataFrame, k: int = TOP_RELATIONS, deck_size: int = DECK_SIZE) -> DataFrame:
    """The full statistics table from de-duplicated battles in a single pass.

    One aggregate keyed by (kind, card_id, other_id) yields the core counts,
    elixir sums and both relation counts; everything after it is small.
    """
    return stats_from_sums(battle_sums(battles, deck_size), k)


CORE_CTE = """
core AS (
  SELECT card_id,
         CAST(count(*) AS BIGINT) AS total_appearances,
         CAST(count(*) FILTER (WHERE won = 1) AS BIGINT) AS wins,
         CAST(count(*) FILTER (WHERE won = 0) AS BIGINT) AS losses,
         avg(elixir) FILTER (WHERE won = 1) AS avg_elixir_win,
         avg(elixir) FILTER (WHERE won = 0) AS avg_elixir_loss,
         avg(elixir) AS avg_elixir
  FROM card_events GROUP BY card_id
)"""

_CORE = "WITH " + BATTLES_CTE + ", " + EVENTS_CTE + ", " + CORE_CTE
CARD_APPEARANCES_SQL = _CORE + " SELECT card_id, total_appearances FROM core"
CARD_WINS_LOSSES_SQL = _CORE + " SELECT card_id, wins, losses FROM core"
CARD_WIN_RATE_SQL = _CORE + " SELECT card_id, CAST(wins AS DOUBLE) / total_appearances AS win_rate FROM core"
CARD_WIN_RATE_PCT_SQL = (
    _CORE + " SELECT card_id, CAST(CAST((20000 * wins + total_appearances) // (2 * total_appearances)"
    " AS DECIMAL(10,0)) / 100 AS DECIMAL(5,2)) AS win_rate_pct FROM core"
)
AVG_ELIXIR_WIN_SQL = _CORE + " SELECT card_id, avg_elixir_win FROM core"
AVG_ELIXIR_LOSS_SQL = _CORE + " SELECT card_id, avg_elixir_loss FROM core"
AVG_ELIXIR_OVERALL_SQL = _CORE + " SELECT card_id, avg_elixir FROM core"

def card_stats_sql(battles_cte: str = BATTLES_CTE) -> str:
    """DuckDB statement of the statistics table over the battles of ``battles_cte``."""
    return (
        "WITH " + battles_cte + ", " + EVENTS_CTE + ", " + CORE_CTE + ", " + DECKS_CTE + ", "
        + RELATIONS_CTE + """
SELECT c.card_id, c.total_appearances, c.wins, c.losses,
       CAST(c.wins AS DOUBLE) / c.total_appearances AS win_rate,
       c.avg_elixir_win, c.avg_elixir_loss, c.avg_elixir,
       (SELECT max(partner_id) FROM partner_rank r WHERE r.card_id = c.card_id AND r.rank = 1) AS top_synergy_1,
       (SELECT max(partner_id) FROM partner_rank r WHERE r.card_id = c.card_id AND r.rank = 2) AS top_synergy_2,
       (SELECT max(partner_id) FROM partner_rank r WHERE r.card_id = c.card_id AND r.rank = 3) AS top_synergy_3,
       (SELECT max(counter_id) FROM counter_rank r WHERE r.card_id = c.card_id AND r.rank = 1) AS top_counter_1,
       (SELECT max(counter_id) FROM counter_rank r WHERE r.card_id = c.card_id AND r.rank = 2) AS top_counter_2,
       (SELECT max(counter_id) FROM counter_rank r WHERE r.card_id = c.card_id AND r.rank = 3) AS top_counter_3
FROM core c
"""
    )


CARD_STATS_SQL = card_stats_sql()
