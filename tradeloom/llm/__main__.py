"""Run a corpus query from the command line: `python -m tradeloom.llm --help`."""

import sys

from tradeloom.cli import find_module_jobs, main
from tradeloom.llm import queries

sys.exit(main(offered=find_module_jobs(queries)))
