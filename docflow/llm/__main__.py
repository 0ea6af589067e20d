"""CLI for the training data jobs: ``python -m docflow.llm JOB INPUT [--result DIR] [job options]``."""

from docflow.cli import main
from docflow.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
