"""CLI entry point for ``python -m changewarden`` and ``spark-submit``."""

import sys

from changewarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
