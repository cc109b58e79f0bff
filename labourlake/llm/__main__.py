"""CLI entry point for the corpus jobs: `python -m labourlake.llm <job> <data_dir> [--save folder]`."""

from labourlake.cli import get_module_jobs, main
from labourlake.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
