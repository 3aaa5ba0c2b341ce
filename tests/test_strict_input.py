"""Message tables in both layouts, and JSON that must not be accepted in part."""

from pyspark.sql import functions as F

from deckscope.operators.matches import parse_messages
from deckscope.operators.serving import parse_int_array
from deckscope.schemas import MATCH_MESSAGES


def test_only_whole_objects_and_decks_are_messages(spark):
    good = '{"timestamp": 1, "matches": 2, "wins": 1, "player_cards": [1], "opponent_cards": [2]}'
    values = [good, good + " x", good + "," + good, good.replace("[1]", "null"), good.replace('"player_cards": [1], ', "")]
    rows = spark.createDataFrame(list(enumerate(values)), "msg_offset long, value string")
    assert sorted(r.msg_offset for r in parse_messages(rows).collect()) == [0, 4]


def test_integer_arrays_match_as_a_whole(spark):
    texts = ["[1,2]", "[ 1 , -2 ]", "[]", "[1,2]]", "[1,2] [3]", "[1,null]", "[1.5]", "{}", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_int_array(F.col("t")).alias("a")).collect()
    assert [r.a for r in rows] == [[1, 2], [1, -2], [], None, None, None, None, None, None]
