"""Entry point for `python -m leadloom` and `spark-submit`."""

import sys

from leadloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
