"""Readers for the raw exports and the area layer, and the table sinks."""

from crashgrid.sources.readers import (
    VIOLATION_FIELDS,
    read_crash_export,
    read_csv_text,
    read_violation_pages,
    read_positional_json,
    read_json_records,
    unwrap_pages,
    name_positions,
    read_areas,
)
from crashgrid.sources.sinks import (
    append_rows,
    insert_new,
    rejected_duplicates,
    replace_table,
    write_by_month,
    merge_latest,
    read_merged,
    first_per_key,
    last_per_key,
)
from crashgrid.sources.versions import read_table

__all__ = [
    "VIOLATION_FIELDS",
    "read_crash_export",
    "read_csv_text",
    "read_violation_pages",
    "read_positional_json",
    "read_json_records",
    "unwrap_pages",
    "name_positions",
    "read_areas",
    "append_rows",
    "insert_new",
    "rejected_duplicates",
    "replace_table",
    "write_by_month",
    "merge_latest",
    "read_merged",
    "read_table",
    "first_per_key",
    "last_per_key",
]
