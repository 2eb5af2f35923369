"""Reading and writing tables, delimited text and the session catalog."""

from quarry.sources.catalog import (
    create_table,
    delete_where,
    drop_table,
    insert_rows,
    list_tables,
    sql_query,
    update_where,
)
from quarry.sources.files import from_pandas, read_csv, write_csv, write_csv_files
from quarry.sources.tables import read_table, table_path

__all__ = [
    "create_table",
    "delete_where",
    "drop_table",
    "from_pandas",
    "insert_rows",
    "list_tables",
    "read_csv",
    "read_table",
    "sql_query",
    "table_path",
    "update_where",
    "write_csv",
    "write_csv_files",
]
