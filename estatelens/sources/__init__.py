"""Readers, the typing/cleaning step, and table sinks."""

from estatelens.sources.readers import (
    SchemaMismatch,
    Tables,
    clean_buyers,
    conform,
    open_tables,
    read_csv,
    read_json,
    read_parquet,
    read_raw,
)
from estatelens.sources.tables import (
    create_table,
    current_table,
    describe_table,
    drop_table,
    export_csv,
    preview,
    read_csv_export,
    register_views,
    replace_table,
    run_sql,
)

__all__ = [
    "SchemaMismatch",
    "Tables",
    "clean_buyers",
    "conform",
    "create_table",
    "current_table",
    "describe_table",
    "drop_table",
    "export_csv",
    "open_tables",
    "preview",
    "read_csv",
    "read_csv_export",
    "read_json",
    "read_parquet",
    "read_raw",
    "register_views",
    "replace_table",
    "run_sql",
]
