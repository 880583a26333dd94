"""Stored tables: one Parquet dataset per table name under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` from `tables_dir`; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_stream_path(tables_dir: str, name: str) -> str:
    """Path of table `name` for a file stream source.

    A file stream watches a folder or a glob pattern; the pattern `<name>.parque[t]`
    matches a table stored as one file or as a folder of part files.
    """
    return os.path.join(tables_dir, f"{name}.parque[t]")
