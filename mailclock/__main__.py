"""CLI entry point for ``python -m mailclock`` and ``spark-submit``."""

from mailclock.cli import main

if __name__ == "__main__":
    main()
