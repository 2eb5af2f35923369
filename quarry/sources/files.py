"""Delimited text files and small local tables.

CSV is written with a header and no index column, with options chosen so a
round trip is lossless: NULL is an empty unquoted field while an empty string
is a quoted ``""``, leading and trailing spaces are kept, and quotes inside a
value are doubled.  Reading takes a declared schema (no inference pass) and
can quarantine lines that do not parse instead of failing or guessing.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

# Options shared by the writer and the reader so that text round-trips.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# The writer leaves NULL as an empty unquoted field and quotes empty text.
_WRITE_OPTIONS = {"nullValue": ""}
# The parser substitutes ``nullValue`` only for unquoted empty fields, so a
# marker that never occurs in data keeps NULL apart from quoted empty text.
READ_OPTIONS = {"nullValue": "\u0000"}
# A file whose values may hold line breaks is read by one task, so none gets more rows than this.
ROWS_PER_FILE = 200_000


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> str:
    """Write ``df`` as header CSV part files of up to ``ROWS_PER_FILE`` rows under ``path`` (no index column)."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS, **_WRITE_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.option("header", "true").option("sep", sep).csv(path)
    return path


def write_csv_files(df: DataFrame, path: str, by: str, sep: str = ",") -> str:
    """Write one CSV file per distinct value of ``by`` under ``path/<by>=<v>/``.

    The rows of each value are sent to one task, so use this for bounded
    groups (for example a few sampled batches), not for whole tables.
    """
    (
        df.repartition(by)
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS, **_WRITE_OPTIONS)
        .option("header", "true")
        .option("sep", sep)
        .partitionBy(by)
        .csv(path)
    )
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    infer: bool = False,
    multiline: bool = True,
    quarantine: bool = False,
) -> DataFrame:
    """Read header CSV.

    With ``schema`` nothing is inferred.  ``infer=True`` samples the files to
    pick the narrowest type per column (an extra pass).  ``quarantine=True``
    adds a ``_corrupt_record`` column holding every line that does not fit the
    schema; use :func:`split_quarantine` to separate those lines.  With
    ``multiline`` a quoted value may hold line breaks; each file is then read
    by one task, so write many files rather than one huge one.
    """
    reader = spark.read.options(**CSV_OPTIONS, **READ_OPTIONS).option("header", "true").option("sep", sep)
    reader = reader.option("multiLine", "true" if multiline else "false")
    if schema is not None:
        if quarantine:
            schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
            reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        else:
            reader = reader.option("mode", "FAILFAST")
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a quarantining read into (good rows, rejected raw lines)."""
    if CORRUPT_COLUMN not in df.columns:
        return df, df.limit(0)
    # Spark refuses queries that touch only the corrupt column of a raw file
    # scan, so the read is cached once and both halves come from the cache.
    cached = df.cache()
    good = cached.filter(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    bad = cached.filter(F.col(CORRUPT_COLUMN).isNotNull()).select(CORRUPT_COLUMN)
    return good, bad


def from_pandas(spark: SparkSession, pdf: pd.DataFrame, schema: T.StructType | str | None = None) -> DataFrame:
    """Bring a small local pandas table into Spark, turning NaN into NULL.

    This is for bounded local inputs (parameters, lookup tables, test rows);
    large data should be read by executors from storage instead.
    """
    clean = pdf.astype(object).where(pdf.notna(), None)
    rows = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in clean.itertuples(index=False)]
    if schema is None:
        return spark.createDataFrame(rows, list(pdf.columns)) if rows else spark.createDataFrame(pdf)
    return spark.createDataFrame(rows, schema)
