"""Command-line entry point for the corpus queries. Results are saved as Parquet."""

import sys

from shelfscope.cli import discover_jobs, main
from shelfscope.llm import queries
from shelfscope.storage.scratch import store

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(queries), write=store))
