"""Entry point for ``python -m logloom``. This file can also be passed to ``spark-submit``."""

from logloom.cli import main

if __name__ == "__main__":
    main()
