"""CLI entry point: ``python -m millwright --help``."""

from millwright.cli import main

main()
