"""Readers of the raw input tables, each with its explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckscope import schemas


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_battle_log(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.BATTLE_LOG)


def read_card_catalog(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.CARD_CATALOG)


def read_match_submissions(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.MATCH_SUBMISSIONS)


def read_match_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.MATCH_MESSAGES)


def read_lookup_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.LOOKUP_REQUESTS)


def read_serving_cells(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.SERVING_CELLS)


class DataDir:
    """A folder holding one ``<table>.parquet`` per input table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def file(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def battle_log(self) -> DataFrame:
        return read_battle_log(self.spark, self.file("battle_log"))

    def card_catalog(self) -> DataFrame:
        return read_card_catalog(self.spark, self.file("card_catalog"))

    def match_submissions(self) -> DataFrame:
        return read_match_submissions(self.spark, self.file("match_submissions"))

    def match_messages(self) -> DataFrame:
        return read_match_messages(self.spark, self.file("match_messages"))

    def lookup_requests(self) -> DataFrame:
        return read_lookup_requests(self.spark, self.file("lookup_requests"))

    def serving_cells(self) -> DataFrame:
        return read_serving_cells(self.spark, self.file("serving_cells"))
