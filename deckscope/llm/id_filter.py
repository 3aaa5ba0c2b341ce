"""Parts a table by a compact filter of ids, so that a join with few of its rows need not shuffle all texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ID = 16
MOST_BITS = 1 << 27
_PART = 32_768  # bits that Spark's bitmaps hold


def split_by_ids(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may be among ``ids`` (one column), and all others, which surely are not.

    About one of 16 other rows or fewer passes as well, so an exact join must follow. Beyond some
    eight million ids the filter grows no more and lets more rows pass.
    """
    bits = min(MOST_BITS, max(_PART, 1 << (BITS_PER_ID * ids.count()).bit_length()))

    def place(value: Column) -> Column:
        return F.pmod(F.xxhash64(value.cast("long")), F.lit(bits))

    at = place(F.col(ids.columns[0]))
    known = F.broadcast(ids.groupBy(F.floor(at / _PART).alias("_part")).agg(F.bitmap_construct_agg(at % _PART).alias("_bits")))
    at = place(rows[column])
    byte = F.conv(F.hex(F.substr(known["_bits"], (F.floor(at % _PART / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = (F.floor(at / _PART) == known["_part"]) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return rows.join(known, found, "left_semi"), rows.join(known, found, "left_anti")
