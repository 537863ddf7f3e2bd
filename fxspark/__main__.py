"""CLI entry point for ``python -m fxspark`` and ``spark-submit fxspark/__main__.py``."""

import sys

from fxspark.cli import main

sys.exit(main())
