"""Sources and sinks: feed readers, Parquet and CSV writers, event-log reader
and the generator of synthetic feeds."""

from salescope.sources.feeds import (CUSTOMER_COLUMNS, PURCHASE_COLUMNS, load_table,
                                     read_csv, read_parquet)
from salescope.sources.sinks import write_csv, write_output, write_parquet, write_reports

__all__ = [
    "CUSTOMER_COLUMNS", "PURCHASE_COLUMNS", "load_table", "read_csv", "read_parquet",
    "write_csv", "write_output", "write_parquet", "write_reports",
]
