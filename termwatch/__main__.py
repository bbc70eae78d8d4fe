"""Entry point for ``python -m termwatch`` and ``spark-submit``."""

from termwatch.cli import main

main()
