"""Match results: typing submitted fields, validating events, JSON messages.

A match event is a tally: ``wins`` out of ``matches`` between a player deck
and an opponent deck. The same validation runs on form submissions before
publishing and on streamed messages after parsing, so both paths reject the
same events for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckscope.functions.text import strict_int
from deckscope.schemas import DECK_SIZE, MATCH_EVENT_JSON

# Validation rules in the order they are tested; an event carries the first it breaks.
REJECT_REASONS = [
    "invalid_count",
    "negative_count",
    "zero_matches",
    "wins_exceed_matches",
    "missing_slot",
    "duplicate_player_card",
    "duplicate_opponent_card",
    "unknown_card",
]

# Largest catalog whose ids are shipped to the tasks as one literal set.
MAX_LITERAL_CATALOG = 10000

EVENT_FIELDS = ["timestamp", "matches", "wins", "player_cards", "opponent_cards"]


def build_events(submissions: DataFrame) -> DataFrame:
    """Type the 18 submitted strings: counts and 16 card slots, plus the epoch-millisecond time."""
    player = [F.col(f"player{i}") for i in range(1, DECK_SIZE + 1)]
    opponent = [F.col(f"opp{i}") for i in range(1, DECK_SIZE + 1)]
    return submissions.select(
        "submission_id",
        F.unix_millis("submitted_at").alias("timestamp"),
        strict_int(F.col("matches")).alias("matches"),
        strict_int(F.col("wins")).alias("wins"),
        F.array(*[strict_int(c) for c in player]).alias("player_cards"),
        F.array(*[strict_int(c) for c in opponent]).alias("opponent_cards"),
    )


def small_catalog_ids(catalog: DataFrame, limit: int = MAX_LITERAL_CATALOG) -> Column | None:
    """The catalog's card ids as one literal array, or None when there are more than ``limit``.

    At most ``limit + 1`` ids reach the driver, so the check itself stays
    small whatever the catalog's size.
    """
    ids = catalog.select("card_id").where(F.col("card_id").isNotNull()).distinct()
    head = ids.limit(limit + 1).collect()
    if len(head) > limit:
        return None
    if not head:
        return F.array().cast("array<int>")
    return F.array(*[F.lit(r.card_id).cast("int") for r in sorted(head)])


def catalog_id_set(catalog: DataFrame, limit: int = MAX_LITERAL_CATALOG) -> Column:
    """The catalog's card ids as one literal array for per-row membership tests.

    The literal lets a stream validate without state. The catalog is a
    dimension that does not grow with the data; its size is checked before
    the ids are gathered. A larger catalog is checked with a join instead:
    ``validate_against`` in batch, ``validation_plan`` per micro-batch.
    """
    ids = small_catalog_ids(catalog, limit)
    if ids is None:
        raise ValueError(f"catalog holds more than {limit} ids; check cards with a join (validate_by_join)")
    return ids


def unknown_card_flags(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """``events`` plus ``unknown_card``: true when a deck holds an id outside the catalog.

    The join-based membership test for catalogs too large to ship as a
    literal. Each distinct set of cards is checked once: the sets are
    deduplicated (map-side first), unnested, anti-joined with the catalog
    ids, and the sets with a miss are joined back to the events. A set shared
    by many events is one row on the checked side, so a hot deck adds no
    work beyond the final join, which AQE splits when one key is skewed.
    """
    cards = F.array_sort(F.array_distinct(F.concat("player_cards", "opponent_cards")))
    keyed = events.withColumn("_cards", cards)
    ids = catalog.select("card_id").where(F.col("card_id").isNotNull()).distinct()
    unknown_sets = (
        keyed.select("_cards").where(F.col("_cards").isNotNull()).distinct()
        .select("_cards", F.explode("_cards").alias("card_id"))
        .join(ids, "card_id", "left_anti")
        .select("_cards").distinct()
        .withColumn("_miss", F.lit(True))
    )
    flagged = keyed.join(unknown_sets, "_cards", "left")
    return flagged.select(*events.columns, F.coalesce(F.col("_miss"), F.lit(False)).alias("unknown_card"))


def _has_gap(deck: Column) -> Column:
    """A deck with a missing slot: null, not 8 slots, or a null or 0 id."""
    bad_slot = F.exists(deck, lambda x: x.isNull() | (x == 0))
    return deck.isNull() | (F.size(deck) != DECK_SIZE) | F.coalesce(bad_slot, F.lit(True))


def _repeats(deck: Column) -> Column:
    return F.size(F.array_distinct(deck)) != F.size(deck)


def unknown_by_literal(known_ids: Column) -> Column:
    """True when either deck holds an id missing from the literal id array."""
    return F.exists(
        F.concat(F.col("player_cards"), F.col("opponent_cards")), lambda x: ~F.array_contains(known_ids, x)
    )


def reject_reason(unknown: Column) -> Column:
    """The first validation rule an event breaks, or null when it is accepted.

    ``unknown`` tells whether a deck holds a card outside the catalog.
    """
    m, w = F.col("matches"), F.col("wins")
    p, o = F.col("player_cards"), F.col("opponent_cards")
    return (
        F.when(m.isNull() | w.isNull(), F.lit("invalid_count"))
        .when((m < 0) | (w < 0), F.lit("negative_count"))
        .when(m == 0, F.lit("zero_matches"))
        .when(w > m, F.lit("wins_exceed_matches"))
        .when(_has_gap(p) | _has_gap(o), F.lit("missing_slot"))
        .when(_repeats(p), F.lit("duplicate_player_card"))
        .when(_repeats(o), F.lit("duplicate_opponent_card"))
        .when(unknown, F.lit("unknown_card"))
    )


def validate(events: DataFrame, known_ids: Column) -> DataFrame:
    """Add ``reject_reason``; the expression is stateless, so it serves batch and stream alike."""
    return events.withColumn("reject_reason", reject_reason(unknown_by_literal(known_ids)))


def validate_against(events: DataFrame, catalog: DataFrame, limit: int = MAX_LITERAL_CATALOG) -> DataFrame:
    """Add ``reject_reason`` to batch events, checking cards against the catalog.

    A catalog of at most ``limit`` ids is shipped to the tasks as a literal;
    a larger one is checked with ``unknown_card_flags``. Both give the same
    reasons.
    """
    ids = small_catalog_ids(catalog, limit)
    if ids is not None:
        return validate(events, ids)
    return validate_by_join(events, catalog)


def validate_by_join(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``reject_reason`` with the catalog check done by ``unknown_card_flags``."""
    flagged = unknown_card_flags(events, catalog)
    return flagged.select(*events.columns, reject_reason(F.col("unknown_card")).alias("reject_reason"))


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNotNull())


def reject_report(validated: DataFrame) -> DataFrame:
    """Submissions, matches and wins per outcome ('accepted' or the reject reason).

    Sums are null for invalid_count, whose counts are not numbers.
    """
    reason = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    counted = F.col("reason") != "invalid_count"
    return (
        validated.groupBy(reason.alias("reason"))
        .agg(
            F.count("*").alias("submissions"),
            F.sum(F.col("matches").cast("long")).alias("sum_matches"),
            F.sum(F.col("wins").cast("long")).alias("sum_wins"),
        )
        .select(
            "reason",
            "submissions",
            F.when(counted, F.col("sum_matches")).alias("sum_matches"),
            F.when(counted, F.col("sum_wins")).alias("sum_wins"),
        )
    )


def event_json(events: DataFrame) -> Column:
    """An event as compact JSON with every field, nulls included, in wire order."""
    return F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})


def parse_messages(messages: DataFrame) -> DataFrame:
    """Type JSON match messages; silently drop those that do not fit the event schema.

    Kept: JSON objects whose matches and wins are JSON integers. Decks are
    read in snake case or, from older clients, camel case; a missing deck is
    empty; a deck that is null or not an array of integers drops the message, as
    does any text after the object. Counts and cards are not validated here.
    """
    # as the only element of an array, an object cannot be followed by anything
    alone = F.size(F.from_json(F.concat(F.lit("["), F.col("value"), F.lit("]")), "array<string>")) == 1
    names = F.json_object_keys("value")

    def null_deck(name: str) -> Column:
        return F.array_contains(names, name) & F.col(f"j.{name}").isNull()

    parsed = messages.select(
        "msg_offset",
        F.from_json(
            "value",
            MATCH_EVENT_JSON,
            {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
        ).alias("j"),
        F.coalesce(alone, F.lit(False)).alias("alone"),
        names.alias("names"),
    )
    names = F.col("names")
    empty = F.array().cast("array<int>")
    player = F.coalesce(F.col("j.player_cards"), F.col("j.playerCards"), empty)
    opponent = F.coalesce(F.col("j.opponent_cards"), F.col("j.opponentCards"), empty)
    kept = (
        F.col("j").isNotNull()
        & F.col("alone")
        & ~F.coalesce(null_deck("player_cards") | null_deck("playerCards")
                      | null_deck("opponent_cards") | null_deck("opponentCards"), F.lit(False))
        & F.col("j._corrupt_record").isNull()
        & F.col("j.matches").isNotNull()
        & F.col("j.wins").isNotNull()
        & ~F.exists(player, lambda x: x.isNull())
        & ~F.exists(opponent, lambda x: x.isNull())
    )
    return parsed.where(kept).select(
        "msg_offset",
        F.col("j.timestamp").alias("timestamp"),
        F.col("j.matches").alias("matches"),
        F.col("j.wins").alias("wins"),
        player.alias("player_cards"),
        opponent.alias("opponent_cards"),
    )


def log_line(events: DataFrame) -> Column:
    """'matches=M, wins=W, playerCards=a,b,..., opponentCards=c,d,...'."""
    return F.format_string(
        "matches=%d, wins=%d, playerCards=%s, opponentCards=%s",
        F.col("matches"),
        F.col("wins"),
        F.array_join(F.col("player_cards").cast("array<string>"), ","),
        F.array_join(F.col("opponent_cards").cast("array<string>"), ","),
    )


def weighted_battles(accepted_events: DataFrame, key: str = "msg_offset") -> DataFrame:
    """Restate tallies as battles with weights, so event and battle counts add up.

    The player deck beats the opponent deck ``wins`` times and loses to it
    ``matches - wins`` times; a recorded battle is the same with weight 1.
    Rows of weight 0 are dropped.
    """
    sides = F.array(
        F.struct(
            F.lit("player").alias("won_by"),
            F.col("player_cards").alias("winner_cards"),
            F.col("opponent_cards").alias("loser_cards"),
            F.col("wins").cast("long").alias("weight"),
        ),
        F.struct(
            F.lit("opponent").alias("won_by"),
            F.col("opponent_cards").alias("winner_cards"),
            F.col("player_cards").alias("loser_cards"),
            (F.col("matches") - F.col("wins")).cast("long").alias("weight"),
        ),
    )
    return accepted_events.select(key, F.inline(sides)).where(F.col("weight") > 0)


# DuckDB statements of the same rules, used by the tests as an independent check.
_INT = ("CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$') "
        "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS INTEGER) END")

MATCH_EVENTS_CTE = (
    "events AS (SELECT submission_id, epoch_us(submitted_at) // 1000 AS timestamp, "
    + _INT.format(c="matches") + " AS matches, " + _INT.format(c="wins") + " AS wins, ["
    + ", ".join(_INT.format(c=f"player{i}") for i in range(1, 9)) + "] AS player_cards, ["
    + ", ".join(_INT.format(c=f"opp{i}") for i in range(1, 9)) + "] AS opponent_cards "
    "FROM match_submissions)"
)

VALIDATED_CTE = MATCH_EVENTS_CTE + """,
ids AS (SELECT list(DISTINCT card_id) AS ids FROM card_catalog WHERE card_id IS NOT NULL),
validated AS (
  SELECT e.*, CASE
    WHEN matches IS NULL OR wins IS NULL THEN 'invalid_count'
    WHEN matches < 0 OR wins < 0 THEN 'negative_count'
    WHEN matches = 0 THEN 'zero_matches'
    WHEN wins > matches THEN 'wins_exceed_matches'
    WHEN len(list_filter(player_cards, lambda x: x IS NULL OR x = 0)) > 0
      OR len(list_filter(opponent_cards, lambda x: x IS NULL OR x = 0)) > 0 THEN 'missing_slot'
    WHEN len(list_distinct(player_cards)) <> 8 THEN 'duplicate_player_card'
    WHEN len(list_distinct(opponent_cards)) <> 8 THEN 'duplicate_opponent_card'
    WHEN NOT list_has_all(ids.ids, list_concat(player_cards, opponent_cards)) THEN 'unknown_card'
  END AS reject_reason
  FROM events e, ids
)"""

MATCH_EVENT_BUILD_SQL = "WITH " + MATCH_EVENTS_CTE + " SELECT * FROM events"
MATCH_VALIDATE_SQL = (
    "WITH " + VALIDATED_CTE
    + " SELECT submission_id, matches, wins, player_cards, opponent_cards, reject_reason FROM validated"
)
MATCH_SUBMIT_JOB_SQL = "WITH " + VALIDATED_CTE + " SELECT * FROM validated"
SUBMISSION_REJECT_REPORT_SQL = (
    "WITH " + VALIDATED_CTE + """
SELECT reason, count(*) AS submissions,
       CASE WHEN reason <> 'invalid_count' THEN CAST(sum(matches) AS BIGINT) END AS sum_matches,
       CASE WHEN reason <> 'invalid_count' THEN CAST(sum(wins) AS BIGINT) END AS sum_wins
FROM (SELECT coalesce(reject_reason, 'accepted') AS reason, matches, wins FROM validated) GROUP BY reason"""
)


RESULT_COLUMNS = ["timestamp", "matches", "wins", "player_cards", "opponent_cards"]


def distinct_results(events: DataFrame) -> DataFrame:
    """Accepted events with repeated deliveries of one result folded into a row.

    ``msg_offset`` is the first delivery's and ``deliveries`` their number. Events
    without a timestamp can't be told apart, so each of them stands alone.
    """
    alone = F.when(F.col("timestamp").isNull(), F.col("msg_offset"))
    return (events.groupBy(*RESULT_COLUMNS, alone.alias("_alone"))
            .agg(F.min("msg_offset").alias("msg_offset"), F.count("*").alias("deliveries"))
            .select("msg_offset", *RESULT_COLUMNS, "deliveries"))
