"""Entry point for ``python -m dipwatch`` and ``spark-submit``."""

import sys

from dipwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
