"""CLI entry point for ``python -m trailset`` and ``spark-submit``."""

import sys

from trailset.cli import main

if __name__ == "__main__":
    sys.exit(main())
