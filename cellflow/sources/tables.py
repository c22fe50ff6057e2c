"""Locating and reading the input tables by name under a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REFERENCE_TABLES = ("msisdns", "towers", "registers")
FACT_TABLES = ("pings", "cashless")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``<root>/<name>.parquet`` as delivered."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))
