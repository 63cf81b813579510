"""CLI entry point for ``python -m settlewatch`` and ``spark-submit``."""

from settlewatch.cli import main

if __name__ == "__main__":
    main()
