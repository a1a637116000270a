"""CLI entry point for `python -m logtally` and `spark-submit`."""

import sys

from logtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
