"""CLI entry point for ``python -m odowatch`` and ``spark-submit odowatch/__main__.py``."""

from odowatch.cli import main

if __name__ == "__main__":
    main()
