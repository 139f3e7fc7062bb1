"""Entry point for `python -m quadflow`."""

from quadflow.cli import main

main()
