"""Entry point for `python -m taglens` and spark-submit."""

from taglens.cli import main

main()
