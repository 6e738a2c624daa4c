"""Entry point for ``python -m aerostrata`` and ``spark-submit``."""

import sys

from aerostrata.cli import main

sys.exit(main())
