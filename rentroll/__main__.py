"""CLI entry point for ``python -m rentroll`` and ``spark-submit``."""

import sys

from rentroll.cli import main

sys.exit(main())
