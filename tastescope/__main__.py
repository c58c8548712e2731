"""CLI entry point. Run ``python -m tastescope`` or pass this file to spark-submit."""

from tastescope.cli import main

main()
