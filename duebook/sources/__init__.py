"""Table readers, column contracts, CSV I/O and job folders."""

from duebook.sources.contracts import (
    ContractError,
    check_schema,
    schema_report,
    type_fits,
    validate_schema,
)
from duebook.sources.csv_io import csv_scan, csv_sink, read_delivered_csv, write_table
from duebook.sources.tables import conform, load_validated, read_declared, read_table, table_path
from duebook.sources.workspace import checkpoint_root, job_folder

__all__ = [
    "ContractError",
    "check_schema",
    "checkpoint_root",
    "conform",
    "csv_scan",
    "csv_sink",
    "job_folder",
    "load_validated",
    "read_declared",
    "read_delivered_csv",
    "read_table",
    "schema_report",
    "table_path",
    "type_fits",
    "validate_schema",
    "write_table",
]
