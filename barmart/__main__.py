"""Entry point for ``python -m barmart`` and for ``spark-submit``."""

import sys

from barmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
