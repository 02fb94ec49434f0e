"""Command-line entry point for corpus jobs: ``python -m debutcast.llm JOB DATA_DIR [options]``."""

from debutcast.__main__ import main
from debutcast.jobs import discover_jobs
from debutcast.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
