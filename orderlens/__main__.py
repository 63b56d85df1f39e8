"""Entry point for `python -m orderlens` and for spark-submit."""

import sys

from orderlens.cli import main

sys.exit(main())
