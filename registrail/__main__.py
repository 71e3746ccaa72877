"""Entry point for ``python -m registrail`` and ``spark-submit``."""

import sys

from registrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
