"""Sources and sinks: Parquet tables, CSV scans, schema reports, writers."""

from blockwise.sources.sinks import csv_sink, quarantine_sink, read_csv_output, replace_files, summary_export
from blockwise.sources.split_csv import csv_scan_split
from blockwise.sources.tables import (
    boundary_scan,
    csv_scan_dates,
    csv_scan_headerless,
    csv_scan_infer,
    csv_scan_multiline,
    csv_scan_quoted,
    read_complaints,
    read_listings,
    read_precinct_areas,
    read_table,
    read_zones,
    schema_report,
    with_bounds,
)

__all__ = [
    "boundary_scan",
    "csv_scan_dates",
    "csv_scan_headerless",
    "csv_scan_infer",
    "csv_scan_multiline",
    "csv_scan_quoted",
    "csv_scan_split",
    "csv_sink",
    "quarantine_sink",
    "read_complaints",
    "read_csv_output",
    "read_listings",
    "read_precinct_areas",
    "read_table",
    "read_zones",
    "replace_files",
    "schema_report",
    "summary_export",
    "with_bounds",
]
