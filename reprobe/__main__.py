"""Entry point for ``python -m reprobe`` and ``spark-submit``."""

import sys

from reprobe.cli import main

if __name__ == "__main__":
    sys.exit(main())
