"""CLI entry point for `python -m bookmart` and `spark-submit`."""

import sys

from bookmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
