"""Run a job with `python -m shelfscope`, or by passing this file to `spark-submit`."""

import sys

from shelfscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
