"""Entry point for ``python -m touchpath`` and ``spark-submit``."""

import sys

from touchpath.cli import main

sys.exit(main())
