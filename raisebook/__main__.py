"""CLI entry point for `python -m raisebook` and `spark-submit raisebook/__main__.py`."""

import sys

from raisebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
