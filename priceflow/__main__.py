"""CLI entry point for `python -m priceflow` and `spark-submit`."""

import sys

from priceflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
