"""File sources and catalog tables: CSV battles, a JSON catalog, ORC tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckscope import schemas
from deckscope.operators.battles import BATTLE_COLUMNS
from deckscope.schemas import LOSER_SLOTS, WINNER_SLOTS


@dataclass(frozen=True)
class BattleColumns:
    """Which raw columns hold the battle id, time, the 16 card slots and elixir."""

    battle_id: str = "battle_id"
    battle_time: str = "battle_time"
    winner_cards: tuple[str, ...] = field(default_factory=lambda: tuple(WINNER_SLOTS))
    winner_elixir: str = "winner_elixir"
    loser_cards: tuple[str, ...] = field(default_factory=lambda: tuple(LOSER_SLOTS))
    loser_elixir: str = "loser_elixir"


CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_battles_csv(spark: SparkSession, path: str, mapping: BattleColumns = BattleColumns(),
                     schema: T.StructType = schemas.BATTLE_LOG,
                     timestamp_format: str = CSV_TIMESTAMP_FORMAT) -> DataFrame:
    """Typed battles from CSV files with a header, one row per CSV row.

    The schema is explicit (no inference pass) and checked against the header
    names; empty fields read as null. Times are read as UTC.
    """
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("timeZone", "UTC")
        .option("timestampFormat", timestamp_format)
        .csv(path)
    )
    return raw.select(
        F.col(mapping.battle_id).cast("long").alias("battle_id"),
        F.col(mapping.battle_time).cast("timestamp").alias("battle_time"),
        F.array(*[F.col(c).cast("int") for c in mapping.winner_cards]).alias("winner_cards"),
        F.col(mapping.winner_elixir).cast("double").alias("winner_elixir"),
        F.array(*[F.col(c).cast("int") for c in mapping.loser_cards]).alias("loser_cards"),
        F.col(mapping.loser_elixir).cast("double").alias("loser_elixir"),
    ).select(*BATTLE_COLUMNS)


def read_catalog_json_array(spark: SparkSession, path: str) -> DataFrame:
    """(card_id, card_name) from files each holding one JSON array of {id, name}.

    A JSON array is one document, so each file is read whole; the array is
    parsed with an explicit schema and exploded with its positions. Of
    repeated ids the object appearing last in the file wins. Extra fields are
    ignored and a missing name gives null.
    """
    docs = spark.read.option("wholetext", True).text(path)
    parsed = docs.select(
        F.input_file_name().alias("_file"),
        F.from_json("value", T.ArrayType(schemas.CARD_CATALOG_JSON)).alias("_cards"),
    )
    objects = parsed.select("_file", F.posexplode("_cards").alias("_pos", "_card")).select(
        "_file", "_pos", F.col("_card.id").alias("card_id"), F.col("_card.name").alias("card_name")
    )
    return (
        objects.where(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(F.max_by(F.col("card_name"), F.struct("_file", "_pos")).alias("card_name"))
    )


def default_buckets(spark: SparkSession) -> int:
    """One bucket for each shuffle partition, as far as a table may have that many."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")),
               int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets", "100000")))


BATTLES_PER_BUCKET = 250_000


def buckets_for(spark: SparkSession, battles: int) -> int:
    """Buckets for the events of so many battles: more battles make more buckets, not larger ones."""
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets", "100000"))
    return min(max(default_buckets(spark), -(-battles // BATTLES_PER_BUCKET)), most)


def save_table(df: DataFrame, name: str, path: str, fmt: str = "orc",
               partition_by: list[str] | None = None, bucket_by: str | None = None,
               buckets: int | None = None) -> DataFrame:
    """Write ``df`` as a catalog table stored at ``path`` and return it read by name.

    The table is external to the session catalog (no metastore needed) and a
    rerun replaces it. With ``bucket_by`` the rows are first hash partitioned
    into ``buckets`` partitions on that column, so every task writes exactly
    one bucket file and later joins or groupings on the column need no shuffle.
    """
    writer_df = df
    if bucket_by is not None:
        buckets = buckets or default_buckets(df.sparkSession)
        writer_df = df.repartition(buckets, bucket_by)
    writer = writer_df.write.format(fmt).mode("overwrite").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by is not None:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table read by name."""
    return spark.table(name)
