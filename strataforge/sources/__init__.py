"""Reading source tables with declared schemas, and writing results."""

from strataforge.sources.tables import (
    SCHEMAS,
    read_table,
    scan_since,
    scan_snapshot,
)
from strataforge.sources.sinks import read_back, replace_table

__all__ = ["SCHEMAS", "read_table", "read_back", "replace_table", "scan_since", "scan_snapshot"]
