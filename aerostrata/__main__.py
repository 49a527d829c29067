"""CLI entry point for ``python -m aerostrata`` and ``spark-submit``."""

from aerostrata.cli import main

if __name__ == "__main__":
    main()
