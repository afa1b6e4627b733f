"""CLI entry point for ``python -m shelflife`` and ``spark-submit``."""

import sys

from shelflife.cli import main

sys.exit(main())
