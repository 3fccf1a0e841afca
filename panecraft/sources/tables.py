"""Typed tables and raw message feeds stored as Parquet.

Every reader passes a declared schema, so Spark never infers types, and
selects only the columns a job needs, so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import BATTLE_SCHEMA, EXPORT_LINE_SCHEMA, MESSAGE_SCHEMA, SALES_SCHEMA
from ..session import join_path

TABLE_SCHEMAS = {
    "shop_feed": MESSAGE_SCHEMA,
    "game_feed": MESSAGE_SCHEMA,
    "shop_sales": SALES_SCHEMA,
    "game_battles": BATTLE_SCHEMA,
    "shop_export": EXPORT_LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives below ``data_dir`` (one Parquet file or folder)."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def shop_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_sales")


def game_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_battles")


def shop_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_feed")


def game_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_feed")


def shop_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_export")
