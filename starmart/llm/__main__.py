"""Command-line entry point for the corpus queries: `python -m starmart.llm <query> <folder>`."""

from starmart.cli import discover_jobs, main
from starmart.llm import queries

main(jobs=discover_jobs([queries]))
