"""CLI entry point for ``python -m gridtide`` and ``spark-submit``."""

from gridtide.cli import main

if __name__ == "__main__":
    main()
