"""CLI entry point for ``python -m playerpulse`` and ``spark-submit``."""

from playerpulse.cli import main

main()
