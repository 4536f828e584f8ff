"""Entry point for ``python -m thermoload`` and ``spark-submit``."""

import sys

from thermoload.cli import main

if __name__ == "__main__":
    sys.exit(main())
