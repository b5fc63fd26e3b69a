"""CLI entry point for ``python -m staycast`` and ``spark-submit``."""

import sys

from staycast.cli import main

if __name__ == "__main__":
    sys.exit(main())
