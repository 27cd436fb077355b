"""CLI entry point for ``python -m rollbook`` and ``spark-submit``."""

from rollbook.cli import main

main()
