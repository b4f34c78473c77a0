"""Sinks: full-refresh, append, clustered and versioned table writes, and views."""

from carbonfold.sinks.writers import (
    align,
    append_table,
    clustered_table,
    current_version,
    write_table,
    publish_version,
    publish_view,
    read_current,
    schema_name,
)

__all__ = [
    "align",
    "append_table",
    "clustered_table",
    "current_version",
    "write_table",
    "publish_version",
    "publish_view",
    "read_current",
    "schema_name",
]
