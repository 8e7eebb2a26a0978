"""CLI entry point. Run `python -m tillstream <command>`, or pass this file to spark-submit."""

import sys

from tillstream.cli import main

sys.exit(main())
