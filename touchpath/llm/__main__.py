"""Command-line entry point for the corpus jobs: ``python -m touchpath.llm JOB CORPUS``."""

import sys

from touchpath.cli import main
from touchpath.registry import discover_jobs

sys.exit(main(jobs=discover_jobs("llm").values()))
