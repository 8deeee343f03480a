"""Run a corpus query from the command line: ``python -m settlebook.llm NAME FOLDER``."""

import sys

from settlebook.cli import main
from settlebook.registry import discover_queries

sys.exit(main(queries=discover_queries(["llm"])))
