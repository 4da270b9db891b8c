"""Reading the named Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table. Readers select only the
columns a job needs, so the scan reads just those column chunks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_lines_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table of raw text lines, as one ``line`` column."""
    return read_table(spark, base_dir, name).select("line")
