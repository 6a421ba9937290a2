"""CLI entry point for the corpus operators: ``python -m batchyard.llm JOB --save PATH``."""

from batchyard.cli import main
from batchyard.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, reports=JOBS)
