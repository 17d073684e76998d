"""Entry point for ``python -m stocktake`` and spark-submit."""

import sys

from stocktake.cli import main

sys.exit(main())
