"""Corpus CLI entry point for ``python -m changewarden.llm`` and ``spark-submit``."""

import sys

from changewarden.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
