"""Readers for posting tables, CSV exports, JSON dumps and record streams."""

from hiresight.sources.files import (
    scan_csv,
    scan_csv_folder,
    scan_csv_inferred,
    scan_csv_layouts,
    scan_json_dump,
    scan_result_dir,
    scan_text_lines,
)
from hiresight.sources.json_arrays import scan_json_arrays, scan_large_dump
from hiresight.sources.streams import (
    stream_json_files,
    stream_records,
    stream_text_lines,
)
from hiresight.sources.tables import read_table

__all__ = [
    "read_table", "scan_csv", "scan_csv_folder", "scan_csv_inferred", "scan_csv_layouts",
    "scan_json_arrays", "scan_json_dump", "scan_large_dump", "scan_result_dir", "scan_text_lines", "stream_json_files",
    "stream_records", "stream_text_lines",
]
