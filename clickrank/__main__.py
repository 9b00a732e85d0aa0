"""CLI entry point for `python -m clickrank` and `spark-submit`."""

import sys

from clickrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
