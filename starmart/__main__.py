"""CLI entry point. Run ``python -m starmart`` or pass this file to ``spark-submit``."""

import sys

from starmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
