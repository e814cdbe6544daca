"""CLI entry point for `python -m findaid` and spark-submit."""

from findaid.cli import main

if __name__ == "__main__":
    main()
