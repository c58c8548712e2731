"""CLI entry point for the corpus operators: ``python -m tastescope.llm``."""

from tastescope.cli import build_parser, launch
from tastescope.llm import jobs, queries

launch(build_parser([jobs], [queries]).parse_args())
