"""Entry point for ``python -m tidegauge`` and spark-submit."""

import sys

from tidegauge.cli import main

sys.exit(main())
