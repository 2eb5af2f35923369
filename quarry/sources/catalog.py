"""Catalog tables and their edits: create, append, update, delete, drop.

Tables are ordinary Parquet catalog tables; there is no transaction log.
Parquet files cannot be updated in place, and Spark refuses to overwrite a
table while reading it, so an update or delete first writes the edited rows
to a staging table and then replaces the old rows with them.  The table keeps
its location, its partitioning and its properties.  In a partitioned table
only partitions with rows to edit are read and replaced; files of all others
stay as they are, unless a delete empties a partition of a table that also
has NULL partitions.  Replacing is not atomic and assumes a single writer per
table.  If it is cut off, the complete rows are still in the staging table,
``<name>__staging_<id>``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import qcol


#: How the catalog writes a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _quote_part(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


def _quote(name: str) -> str:
    return ".".join(map(_quote_part, name.split(".")))


def _literal(value: object) -> str:
    """A partition value as SQL text; Spark casts it to the column's type."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_query(spark: SparkSession, statement: str, args: Mapping | None = None) -> DataFrame:
    """Run SQL over catalog tables and temp views, with named parameters."""
    return spark.sql(statement, args=dict(args) if args else None)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}{loc}")
    return name


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """The catalog's tables as rows of (namespace, tableName, isTemporary)."""
    return spark.sql(f"SHOW TABLES IN {_quote(database)}" if database else "SHOW TABLES")


def create_table(spark: SparkSession, name: str, columns_ddl: str, location: str | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS name (columns) USING parquet``."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns_ddl}) USING parquet{loc}")


def insert_rows(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append ``rows`` to table ``name``, matching columns by name.

    Table columns that ``rows`` does not have are filled with NULL, like
    ``INSERT INTO t (a) VALUES ...``; unknown columns are an error.
    """
    target = spark.table(_quote(name)).schema
    extra = [c for c in rows.columns if c not in target.fieldNames()]
    if extra:
        raise ValueError(f"columns {extra} are not in table {name}")
    aligned = rows.select(
        *[
            (qcol(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    aligned.write.insertInto(_quote(name))


@contextmanager
def _overwriting(spark: SparkSession, mode: str) -> Iterator[None]:
    """Overwrite only partitions that get rows (``dynamic``), or all that are named (``static``)."""
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, mode)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _partitions(rows: DataFrame, by: Sequence[str]) -> set[Row]:
    """Different partition values in ``rows``: one entry per partition, as the catalog itself holds."""
    return set(rows.select(*map(qcol, by)).distinct().collect())


def _replace_rows(spark: SparkSession, name: str, hit: Column, edited: DataFrame, changed: DataFrame | None) -> None:
    """Put ``edited``, the whole table after an edit, in place of the present rows.

    ``hit`` marks the present rows to edit, and ``changed`` has them as they
    will be: an edited row may move to a partition that had no row to edit.
    """
    table = _quote(name)
    current = spark.table(table)
    by = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    emptied = set()
    if by:
        touched = _partitions(current.where(hit), by) | (_partitions(changed, by) if changed else set())
        if not touched:
            return
        types = [current.schema[c].dataType for c in by]
        values = [F.struct(*[F.lit(v).cast(t).alias(c) for c, v, t in zip(by, row, types)]) for row in touched]
        # Structs are equal where both have NULL, and the scan skips all other partitions.
        touched_rows = edited.where(F.struct(*map(qcol, by)).isin(values))
        emptied = touched - _partitions(touched_rows, by)
        if emptied and spark.sql(f"SHOW PARTITIONS {table}").where(F.col("partition").contains(NULL_PARTITION)).count():
            # Spark fails to name a partition where the table has one of NULL, so all partitions are replaced.
            by, emptied = [], set()
        else:
            edited = touched_rows
    staging = _quote(f"{name}__staging_{uuid.uuid4().hex[:12]}")
    edited.write.format("parquet").saveAsTable(staging)
    with _overwriting(spark, "dynamic" if by else "static"):
        spark.table(staging).write.insertInto(table, overwrite=True)
    with _overwriting(spark, "static"):
        for row in emptied:
            spec = ", ".join(f"{_quote_part(c)} = {_literal(v)}" for c, v in zip(by, row))
            rest = ", ".join(_quote_part(c) for c in current.columns if c not in by)
            spark.sql(f"INSERT OVERWRITE {table} PARTITION ({spec}) SELECT {rest} FROM {staging} WHERE false")
    spark.sql(f"DROP TABLE {staging}")


def update_where(spark: SparkSession, name: str, assignments: Mapping[str, Column | object], where: Column) -> None:
    """``UPDATE name SET c = v, ... WHERE where``.

    Rows whose predicate is NULL are left unchanged, as in SQL.  Setting a
    partition column moves rows to their new partition.
    """
    current = spark.table(_quote(name))
    hit = F.coalesce(where, F.lit(False))

    def assigned(only_hits: bool) -> list[Column]:
        cols = []
        for f in current.schema.fields:
            value = assignments.get(f.name, qcol(f.name))
            value = value if isinstance(value, Column) else F.lit(value)
            if f.name in assignments and not only_hits:
                value = F.when(hit, value).otherwise(qcol(f.name))
            cols.append(value.cast(f.dataType).alias(f.name))
        return cols

    _replace_rows(spark, name, hit, current.select(*assigned(False)), current.where(hit).select(*assigned(True)))


def delete_where(spark: SparkSession, name: str, where: Column) -> None:
    """``DELETE FROM name WHERE where``; a row whose predicate is NULL stays."""
    hit = F.coalesce(where, F.lit(False))
    _replace_rows(spark, name, hit, spark.table(_quote(name)).where(~hit), None)


def drop_table(spark: SparkSession, name: str) -> None:
    """``DROP TABLE IF EXISTS name``."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def drop_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP DATABASE IF EXISTS {_quote(name)} CASCADE")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def column_names(spark: SparkSession, name: str) -> Sequence[str]:
    return spark.table(_quote(name)).columns
