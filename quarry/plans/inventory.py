"""Row and distinct-row counts of the project's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.summaries import row_and_distinct_counts
from quarry.sources.tables import read_table

PROJECT_TABLES = [
    "air_readings", "player_weeks", "games", "managers", "hall_of_fame", "pitching", "batting",
    "power_readings", "bike_listings", "wine_red", "wine_white", "concrete_mixes",
]


def table_row_counts(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """``rows`` and ``distinct_rows`` per table; each table costs one scan and
    one shuffle (grouping by every column), and all tables run as one job."""
    parts = [
        row_and_distinct_counts(read_table(spark, root, t)).select(F.lit(t).alias("table"), "rows", "distinct_rows")
        for t in (tables or PROJECT_TABLES)
    ]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts_sql(tables: list[str] | None = None) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
        for t in (tables or PROJECT_TABLES)
    )


TABLE_ROW_COUNTS_SQL = table_row_counts_sql()
