"""Jobs that load, inspect and union incoming CSV files."""

from tallyloom.plans.csv_tools.large_files import csv_multiline_load
from tallyloom.plans.csv_tools.stacking import csv_folder_stack

__all__ = [
    "csv_multiline_load",
]
