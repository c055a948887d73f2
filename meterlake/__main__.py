"""Entry point for `python -m meterlake` and spark-submit."""

import sys

from meterlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
