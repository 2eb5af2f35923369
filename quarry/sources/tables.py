"""Parquet tables stored one per ``<root>/<name>.parquet`` path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A glob that matches exactly one table's path.

    File-stream sources watch a directory or a glob; a brace pattern with one
    alternative lets a stream pick up a single-file table as well.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table.  With ``schema`` the files are read with that declared
    schema instead of the one stored in the footers."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
