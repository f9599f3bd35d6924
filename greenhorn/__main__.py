"""CLI entry point for ``python -m greenhorn`` and ``spark-submit``."""

import sys

from greenhorn.cli import main

sys.exit(main())
