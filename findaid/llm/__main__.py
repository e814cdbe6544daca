"""Command-line entry point for the corpus jobs: `python -m findaid.llm --help`."""

from findaid.cli import main
from findaid.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
