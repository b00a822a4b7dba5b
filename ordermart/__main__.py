"""CLI entry point for ``python -m ordermart`` and ``spark-submit``."""

import sys

from ordermart.cli import main

sys.exit(main())
