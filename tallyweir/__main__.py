"""Entry point for `python -m tallyweir` and `spark-submit`."""

import sys

from tallyweir.cli import main

if __name__ == "__main__":
    sys.exit(main())
