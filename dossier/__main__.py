"""Run the CLI with ``python -m dossier``, or by passing this file to ``spark-submit``."""

import sys

from dossier.cli import main

if __name__ == "__main__":
    sys.exit(main())
