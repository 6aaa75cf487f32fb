"""Sinks: CSV, tab-separated key/value text, JSON lines, text and keyed tables."""

from hiresight.sinks.files import (
    sink_console,
    sink_csv,
    sink_json_lines,
    sink_kv_text,
    sink_text,
)
from hiresight.sinks.keyed import CountTable, KeyedTable

__all__ = [
    "CountTable", "KeyedTable", "sink_console", "sink_csv", "sink_json_lines", "sink_kv_text",
    "sink_text",
]
