"""Readers and writers: landed Parquet tables, CSV exports, spreadsheet workbooks and result sinks."""

from patronage.sources.tables import (
    CAMPAIGN_SCHEMA,
    INVOICE_LINES_SCHEMA,
    PROJECTS_SCHEMA,
    SUBSCRIBER_SCHEMA,
    read_table,
)

__all__ = [
    "CAMPAIGN_SCHEMA",
    "INVOICE_LINES_SCHEMA",
    "PROJECTS_SCHEMA",
    "SUBSCRIBER_SCHEMA",
    "read_table",
]
