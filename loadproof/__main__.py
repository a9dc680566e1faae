"""CLI entry point for ``python -m loadproof`` and ``spark-submit``."""

import sys

from loadproof.cli import main

if __name__ == "__main__":
    sys.exit(main())
