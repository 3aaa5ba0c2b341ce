"""Stream queries over the match-message table, each a function of (spark, data_dir).

Each call reads ``match_messages`` with the file stream source, runs the
stream to the end of the available input with a checkpoint in a fresh run
folder, restarts it once on the same checkpoint (which must add nothing),
and returns what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from deckscope.operators import matches as M
from deckscope.operators.battles import battles_from_log
from deckscope.sources.inputs import DataDir
from deckscope.streaming import live_stats as L
from deckscope.streaming import sessions as PS
from deckscope.workspace import new_run_dir

LIVE_TOPIC = "match-results"
BACKFILL_TOPIC = "match-results-backfill"

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("matches", T.IntegerType()),
        T.StructField("wins", T.IntegerType()),
        T.StructField("player_cards", T.ArrayType(T.IntegerType())),
        T.StructField("opponent_cards", T.ArrayType(T.IntegerType())),
    ]
)
VALIDATED_SCHEMA = T.StructType(PARSED_SCHEMA.fields + [T.StructField("reject_reason", T.StringType())])
LINES_SCHEMA = T.StructType([T.StructField("msg_offset", T.LongType()), T.StructField("line", T.StringType())])


def _run_twice(start) -> None:
    """Run a stream to the end of its input, then restart it on the same checkpoint."""
    for _ in range(2):
        q = start()
        q.awaitTermination()
