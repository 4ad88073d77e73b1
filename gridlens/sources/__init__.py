"""Reading and writing the tables the jobs consume and produce."""

from gridlens.sources.csv_files import read_csv, write_csv
from gridlens.sources.tables import (add_missing_columns, has_rows, read_table, truncate_table, write_single_json,
                                     write_table)
from gridlens.sources.wide import read_wide, read_wide_csv, require_day_columns

__all__ = [
    "add_missing_columns", "has_rows", "read_csv", "read_table", "read_wide", "read_wide_csv",
    "require_day_columns", "truncate_table", "write_csv", "write_single_json", "write_table",
]
