"""Sources and sinks: files, JDBC, the session catalog, path-based layers and generated series."""

from .catalog import like_to_regex, publish_view, tables_like, union_by_pattern, union_by_prefix
from .files import (csv_export, csv_scan, csv_typed_load, json_export, json_scan,
                    with_landing_metadata)
from .jdbc import jdbc_append, jdbc_overwrite, jdbc_scan
from .series import date_spine, number_series, periods_between
from .tables import LAB_TABLES, Layers, read_table, register_tables, table_path
from .versions import VersionedTable


def publish_table(df, layers: Layers, layer: str, name: str):
    """Fully rebuild table ``name`` in ``layer`` and return it as read back."""
    return layers.overwrite(df, layer, name)


__all__ = [
    "LAB_TABLES", "Layers", "VersionedTable", "csv_export", "csv_scan", "csv_typed_load",
    "date_spine",
    "jdbc_append", "jdbc_overwrite", "jdbc_scan", "json_export", "json_scan", "like_to_regex",
    "number_series", "periods_between", "publish_table", "publish_view", "read_table",
    "register_tables", "table_path", "tables_like", "union_by_pattern", "union_by_prefix",
    "with_landing_metadata",
]
