"""CLI entry point for ``python -m hirehouse`` and ``spark-submit``."""

import sys

from hirehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
