"""CLI entry point for ``python -m baitwise`` and ``spark-submit``."""

from baitwise.cli import main

if __name__ == "__main__":
    main()
