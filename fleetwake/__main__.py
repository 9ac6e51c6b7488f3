"""CLI entry point for `python -m fleetwake` and `spark-submit fleetwake/__main__.py`."""

import sys

from fleetwake.cli import main

sys.exit(main())
