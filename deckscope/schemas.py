"""Explicit schemas of the raw inputs and of the tables the jobs write.

Reading with a fixed schema avoids schema inference passes over large inputs
and makes a drifted input fail loudly instead of silently changing types.
"""

from pyspark.sql import types as T

DECK_SIZE = 8

WINNER_SLOTS = [f"winner_card{i}" for i in range(1, DECK_SIZE + 1)]
LOSER_SLOTS = [f"loser_card{i}" for i in range(1, DECK_SIZE + 1)]

BATTLE_LOG = T.StructType(
    [
        T.StructField("battle_id", T.LongType()),
        T.StructField("battle_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("game_mode", T.StringType()),
        T.StructField("arena_id", T.IntegerType()),
        T.StructField("winner_tag", T.StringType()),
        T.StructField("winner_trophies", T.IntegerType()),
        T.StructField("winner_crowns", T.IntegerType()),
        *[T.StructField(c, T.IntegerType()) for c in WINNER_SLOTS],
        T.StructField("winner_elixir", T.DoubleType()),
        T.StructField("loser_tag", T.StringType()),
        T.StructField("loser_trophies", T.IntegerType()),
        T.StructField("loser_crowns", T.IntegerType()),
        *[T.StructField(c, T.IntegerType()) for c in LOSER_SLOTS],
        T.StructField("loser_elixir", T.DoubleType()),
    ]
)

BATTLES = T.StructType(
    [
        T.StructField("battle_id", T.LongType()),
        T.StructField("battle_time", T.TimestampType()),
        T.StructField("winner_cards", T.ArrayType(T.IntegerType())),
        T.StructField("winner_elixir", T.DoubleType()),
        T.StructField("loser_cards", T.ArrayType(T.IntegerType())),
        T.StructField("loser_elixir", T.DoubleType()),
    ]
)

CARD_CATALOG = T.StructType(
    [
        T.StructField("card_id", T.IntegerType()),
        T.StructField("card_name", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("rarity", T.StringType()),
        T.StructField("elixir_cost", T.IntegerType()),
        T.StructField("released_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# The catalog as a list of {"id": ..., "name": ...} objects in one JSON array.
CARD_CATALOG_JSON = T.StructType(
    [T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())]
)

MATCH_SUBMISSIONS = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("matches", T.StringType()),
        T.StructField("wins", T.StringType()),
        *[T.StructField(f"player{i}", T.StringType()) for i in range(1, DECK_SIZE + 1)],
        *[T.StructField(f"opp{i}", T.StringType()) for i in range(1, DECK_SIZE + 1)],
    ]
)

MATCH_MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

LOOKUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("page", T.StringType()),
        T.StructField("card_id", T.StringType()),
    ]
)

SERVING_CELLS = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# A match event on the wire. Producers write snake case; older clients wrote
# camel case, so both spellings are read. The corrupt-record column flags
# messages whose fields have the wrong JSON types.
MATCH_EVENT_JSON = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("matches", T.IntegerType()),
        T.StructField("wins", T.IntegerType()),
        T.StructField("player_cards", T.ArrayType(T.IntegerType())),
        T.StructField("opponent_cards", T.ArrayType(T.IntegerType())),
        T.StructField("playerCards", T.ArrayType(T.IntegerType())),
        T.StructField("opponentCards", T.ArrayType(T.IntegerType())),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

CARD_STATS_COLUMNS = [
    "card_id",
    "total_appearances",
    "wins",
    "losses",
    "win_rate",
    "avg_elixir_win",
    "avg_elixir_loss",
    "avg_elixir",
    "top_synergy_1",
    "top_synergy_2",
    "top_synergy_3",
    "top_counter_1",
    "top_counter_2",
    "top_counter_3",
]
