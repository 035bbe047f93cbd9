"""Entry point for ``python -m doorstep`` and ``spark-submit``."""

import sys

from doorstep.cli import main

if __name__ == "__main__":
    sys.exit(main())
