"""Reading tables and workbooks, writing reports."""

from tablecheck.sources.tables import (header_mapping, normalise_headers, normalised_name,
                                       read_report, read_table, write_report)

__all__ = ["header_mapping", "normalise_headers", "normalised_name", "read_report",
           "read_table", "write_report"]
