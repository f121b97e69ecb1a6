"""CLI entry point for `python -m namesake` and `spark-submit`."""

import sys

from namesake.cli import main

sys.exit(main())
