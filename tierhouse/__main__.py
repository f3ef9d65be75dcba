"""Entry point for ``python -m tierhouse`` and ``spark-submit``."""

import sys

from tierhouse.cli import main

sys.exit(main())
