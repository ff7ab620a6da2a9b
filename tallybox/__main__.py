"""CLI entry point for ``python -m tallybox`` and ``spark-submit``."""

import sys

from tallybox.cli import main

sys.exit(main())
