"""Entry point for ``python -m votegaps`` and for ``spark-submit``."""

import sys

from votegaps.cli import main

sys.exit(main())
