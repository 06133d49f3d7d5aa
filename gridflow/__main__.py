"""Entry point for `python -m gridflow` and `spark-submit`."""

import sys

from gridflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
