"""CLI entry point for ``python -m roundcast`` and ``spark-submit``."""

import sys

from roundcast.cli import main

sys.exit(main())
