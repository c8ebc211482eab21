"""Entry point for ``python -m tallymill`` and for ``spark-submit``."""

import sys

from tallymill.cli import main

if __name__ == "__main__":
    sys.exit(main())
