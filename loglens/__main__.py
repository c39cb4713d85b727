"""CLI entry point for ``python -m loglens`` and ``spark-submit``."""

from loglens.cli import main

if __name__ == "__main__":
    main()
