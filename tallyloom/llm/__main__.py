"""Run one of the training-data queries: ``python -m tallyloom.llm --help``."""

from tallyloom.cli import main
from tallyloom.llm import queries

if __name__ == "__main__":
    main(jobs={name: getattr(queries, name) for name in queries.__all__})
