"""Entry point for running the corpus jobs with `python -m raisebook.llm` or spark-submit."""

import sys

from raisebook.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
